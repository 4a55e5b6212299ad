-- The readings of usable files, with their time and number where those can be read.
SELECT station, file_name, item_name, reading_time, reading,
       CASE WHEN regexp_full_match(reading_time,
                '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN try_strptime(reading_time, '%Y-%m-%d %H:%M:%S') END AS reading_ts,
       CASE WHEN regexp_full_match(reading, ' *[+-]?[0-9]+(\.[0-9]+)? *')
            THEN reading::DOUBLE END AS reading_value
FROM air_readings
WHERE file_name LIKE '%csv' AND file_name <> '2021-12.csv'
