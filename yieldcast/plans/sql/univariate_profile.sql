WITH modes AS (
    SELECT feature, x AS mode_value FROM {training_values} GROUP BY feature, x
    QUALIFY row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, x) = 1
)
SELECT feature, count(x) AS n_values, min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value,
       median(x) AS median_value, mode_value,
       CASE WHEN count(x) >= 3 AND min(x) = max(x) THEN 0 ELSE skewness(x - mode_value) END AS skew_value,
       CASE WHEN count(x) >= 4 AND min(x) = max(x) THEN 0 ELSE kurtosis(x - mode_value) END AS kurt_value
FROM {numeric_features} LEFT JOIN {training_values} USING (feature) LEFT JOIN modes USING (feature)
GROUP BY feature, mode_value
