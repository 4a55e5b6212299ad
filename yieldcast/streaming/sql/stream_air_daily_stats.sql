SELECT station, reading_ts::DATE AS obs_date, item_name, count(*) AS n_cells, count(value) AS n_values,
       avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value,
       stddev_samp(value) AS std_value
FROM {air_cell_values}
WHERE item_name IN ('CO', 'NO2', 'O3', 'PM10', 'PM2.5', 'SO2')
GROUP BY ALL
