WITH ranges AS (
    SELECT feature, min(x) - (min(x) = max(x))::INT / 2 AS low, max(x) + (min(x) = max(x))::INT / 2 AS high
    FROM {training_values} GROUP BY feature
), binned AS (
    SELECT feature, least(floor((x - low) / (high - low) * 250), 249) AS bin_no, x
    FROM {training_values} JOIN ranges USING (feature)
)
SELECT feature, bin_no::INT AS bin_no, low + bin_no * (high - low) / 250 AS bin_start,
       low + (bin_no + 1) * (high - low) / 250 AS bin_end, count(x) AS n_values
FROM (SELECT *, unnest(range(250)) AS bin_no FROM ranges) LEFT JOIN binned USING (feature, bin_no)
GROUP BY ALL
