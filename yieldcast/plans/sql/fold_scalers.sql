-- Per fold and feature, the figures of its training values.
SELECT fold_no, feature, min(x) AS low, avg(x) AS mean,
       CASE WHEN min(x) = max(x) THEN 1 ELSE max(x) - min(x) END AS span,
       CASE WHEN min(x) = max(x) THEN 1 ELSE stddev_pop(x) END AS deviation
FROM {fold_cells} WHERE fold_role = 'train' GROUP BY ALL
