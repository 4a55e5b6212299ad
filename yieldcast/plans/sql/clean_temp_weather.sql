WITH dated AS (
    SELECT sta_name AS station, try_strptime(obs_month || '-' || obs_time, '%Y-%m-%d')::DATE AS obs_date,
           stn_pres, stn_pres_max, stn_pres_min, temp_avg, temp_max, temp_min, rh, rh_min,
           ws, wd, ws_gust, wd_gust, precp
    FROM temp_weather
    WHERE sta_name IS NOT NULL AND obs_date IS NOT NULL
      AND regexp_full_match(obs_month, '[0-9]{4}-[0-9]{2}')
      AND regexp_full_match(obs_time, '[0-9]{1,2}')
    QUALIFY row_number() OVER (PARTITION BY station, obs_date ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT station, obs_date,
       try_cast(regexp_extract(COLUMNS(* EXCLUDE (station, obs_date)),
                               '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE)
FROM dated
