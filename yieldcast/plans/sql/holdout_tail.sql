WITH ranked AS (
    SELECT *, count(*) OVER () // 5 AS size,
           count(*) OVER () - row_number() OVER (ORDER BY obs_date, capacity NULLS LAST, plant_id) AS n_later
    FROM {training_reports}
)
SELECT row_id, plant_id, obs_date,
       CASE WHEN n_later < size THEN 1 WHEN n_later < 2 * size THEN 0 ELSE -1 END AS holdout_fold
FROM ranked
