WITH deliveries AS (
    SELECT station, reading_ts::DATE AS obs_date,
           max(CASE WHEN file_name < '2021-10' THEN 1 WHEN file_name < '2021-11' THEN 2 ELSE 3 END)
               AS last_delivery
    FROM {typed_air_readings} GROUP BY ALL
)
SELECT station, obs_date, n_samples, last_delivery,
       days.* EXCLUDE (layout, station, obs_date, n_samples)
FROM {air_statistics_by_layout} days JOIN deliveries USING (station, obs_date)
WHERE layout = 'long'
