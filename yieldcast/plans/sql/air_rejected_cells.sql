SELECT station, reading_time, item_name,
       CASE WHEN max(reading_ts) IS NULL THEN 'bad_time'
            WHEN item_name IS NULL THEN 'no_item'
            WHEN count(DISTINCT [reading]) > 1 THEN 'conflict'
            WHEN max(reading) NOT IN ('', 'x') AND max(reading_value) IS NULL THEN 'junk' END AS reason,
       count(*) AS n_rows, count(DISTINCT [reading]) AS n_readings, count(DISTINCT file_name) AS n_files
FROM {typed_air_readings}
GROUP BY station, reading_time, item_name
HAVING reason IS NOT NULL
