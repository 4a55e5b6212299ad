WITH pairs AS (
    SELECT a.feature AS feature_x, b.feature AS feature_y
    FROM {numeric_features} a JOIN {numeric_features} b ON a.place < b.place
), points AS (
    SELECT a.feature AS feature_x, b.feature AS feature_y, a.x, b.x AS y
    FROM {training_values} a JOIN {training_values} b USING (row_id)
)
SELECT feature_x, feature_y, count(x) AS n_pairs,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept
FROM pairs LEFT JOIN points USING (feature_x, feature_y)
GROUP BY ALL
