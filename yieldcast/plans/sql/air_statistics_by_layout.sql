-- The 42 daily statistics, over the long samples alone and over those of both layouts.
WITH samples AS (
    SELECT unnest(['long', 'both']) AS layout, * EXCLUDE (reading_ts) FROM {air_hourly_pivot}
    UNION ALL BY NAME
    SELECT 'both' AS layout, * FROM {air_wide_clean}
), deviations AS (
    SELECT *, x - avg(x) OVER (PARTITION BY layout, station, obs_date, item) AS d
    FROM samples UNPIVOT INCLUDE NULLS (x FOR item IN (co, no2, o3, pm10, pm25, so2))
), moments AS (
    SELECT layout, station, obs_date, item, count(*) AS n_samples, count(x) AS n,
           avg(x) AS x_mean, min(x) AS x_min, max(x) AS x_max, median(x) AS x_median,
           avg(d * d) AS m2, avg(d * d * d) AS m3, avg(d * d * d * d) AS m4
    FROM deviations GROUP BY ALL
), statistics AS (
    SELECT * EXCLUDE (n, m2, m3, m4),
           CASE WHEN n < 2 THEN NULL WHEN x_min = x_max THEN 0 ELSE sqrt(m2 * n / (n - 1)) END AS x_std,
           CASE WHEN n < 3 THEN NULL WHEN x_min = x_max THEN 0
                ELSE m3 / pow(m2, 1.5) * sqrt(n * (n - 1)) / (n - 2) END AS x_skew,
           CASE WHEN n = n_samples AND x_min < x_max THEN m4 / (m2 * m2) - 3 END AS x_kurt
    FROM moments
)
SELECT * FROM statistics PIVOT (
    first(x_mean) AS "mean",
    first(x_min) AS "min",
    first(x_max) AS "max",
    first(x_median) AS "median",
    first(x_std) AS "std",
    first(x_skew) AS "skew",
    first(x_kurt) AS "kurt"
    FOR item IN ('co', 'no2', 'o3', 'pm10', 'pm25', 'so2')
    GROUP BY layout, station, obs_date, n_samples
)
