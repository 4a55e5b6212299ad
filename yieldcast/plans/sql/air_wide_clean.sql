SELECT station, try_strptime(obs_day, '%Y-%m-%d')::DATE AS obs_date,
       CASE WHEN regexp_full_match(obs_hour, '[01][0-9]|2[0-3]') THEN obs_hour::INT END AS obs_hour,
       try_cast(regexp_extract(COLUMNS('^(co|no2|o3|pm10|pm25|so2)$'),
                               '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE)
FROM air_wide
WHERE regexp_full_match(obs_day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND obs_date >= DATE '2021-12-01'
