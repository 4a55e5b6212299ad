WITH cells AS (
    SELECT file_name, line_no, measure_name,
           coalesce(regexp_full_match(cell, ' *[+-]?[0-9]+(\.[0-9]+)? *'), false) AS is_number,
           coalesce(cell IN ('...' || chr(160), 'X' || chr(160)), false) AS is_marked,
           coalesce(cell = 'T' || chr(160), false) AS is_trace,
           coalesce(cell, '') = '' AS is_empty,
           NOT (is_number OR is_marked OR is_trace OR is_empty) AS is_junk
    FROM temp_weather UNPIVOT INCLUDE NULLS (cell FOR measure_name
          IN (stn_pres, stn_pres_max, stn_pres_min, temp_avg, temp_max, temp_min, rh, rh_min,
              ws, wd, ws_gust, wd_gust, precp))
)
SELECT file_name, measure_name,
       count(*) FILTER (is_number) AS n_number,
       count(*) FILTER (is_marked) AS n_marked,
       count(*) FILTER (is_trace) AS n_trace,
       count(*) FILTER (is_empty) AS n_empty,
       count(*) FILTER (is_junk) AS n_junk,
       min(line_no) FILTER (is_junk) AS first_junk_line
FROM cells GROUP BY ALL
