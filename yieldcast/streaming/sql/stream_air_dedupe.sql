SELECT DISTINCT station, reading_ts, item_name, reading AS reading_text, reading_value
FROM {typed_air_readings}
WHERE reading_ts IS NOT NULL AND item_name IN ('CO', 'NO2', 'O3', 'PM10', 'PM2.5', 'SO2')
