WITH lines AS (
    SELECT file_name, line_no, string_split(line_text, ',') AS fields FROM irrad_weather_lines
), cells AS (
    SELECT line.file_name, line.line_no, unnest(header.fields) AS heading, unnest(line.fields) AS cell,
           generate_subscripts(line.fields, 1) AS place
    FROM lines line JOIN lines header ON header.file_name = line.file_name AND header.line_no = 2
    WHERE line.line_no > 2 AND len(line.fields) = len(header.fields)
), gathered AS (
    SELECT file_name, line_no,
           list(cell) FILTER (heading = 'Date') AS dates,
           list(CASE WHEN regexp_full_match(cell, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN cell::DOUBLE END
                ORDER BY place) FILTER (heading <> 'Date') AS measures
    FROM cells
    WHERE heading NOT IN ('StaCode', 'month', 'EvapA') AND heading NOT LIKE '%Time'
    GROUP BY ALL
)
SELECT regexp_replace(file_name, '\.csv$', '') AS station,
       try_strptime(dates[1], '%Y/%m/%d')::DATE AS obs_date,
       measures[1] AS stn_pres,
       measures[2] AS sea_pres,
       measures[3] AS stn_pres_max,
       measures[4] AS stn_pres_min,
       measures[5] AS temp_avg,
       measures[6] AS temp_max,
       measures[7] AS temp_min,
       measures[8] AS td_dew_point,
       measures[9] AS rh,
       measures[10] AS rh_min,
       measures[11] AS ws,
       measures[12] AS wd,
       measures[13] AS ws_gust,
       measures[14] AS wd_gust,
       measures[15] AS precp,
       measures[16] AS precp_max10,
       measures[17] AS precp_max60,
       measures[18] AS sun_shine,
       measures[19] AS irradiance
FROM gathered
WHERE len(dates) = 1 AND len(measures) = 19 AND obs_date IS NOT NULL
  AND regexp_full_match(dates[1], '[0-9]{4}/[0-9]{2}/[0-9]{2}')
QUALIFY row_number() OVER (PARTITION BY station, obs_date ORDER BY file_name DESC, line_no DESC) = 1
