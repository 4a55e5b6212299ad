-- One row per station, time and item; its value is null unless all its readings agree.
SELECT station, reading_ts, item_name, CASE WHEN count(*) = 1 THEN max(reading_value) END AS value
FROM (SELECT DISTINCT station, reading_ts, item_name, reading, reading_value FROM {typed_air_readings})
WHERE reading_ts IS NOT NULL
GROUP BY ALL
