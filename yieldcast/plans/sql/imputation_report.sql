WITH stages AS (
    SELECT 'merged' AS stage, * FROM {merge_sources} WHERE cluster_name IN ('N', 'S')
    UNION ALL BY NAME SELECT 'filled' AS stage, * FROM {station_filled_panel}
), cells AS (
    SELECT data_split, cluster_name, row_id, measure_name,
           max(x) FILTER (stage = 'merged') AS own,
           max(temp_avg_t) FILTER (measure_name = 'temp_avg') AS at_station,
           max(x) FILTER (stage = 'filled') AS filled
    FROM stages UNPIVOT INCLUDE NULLS (x FOR measure_name
          IN (stn_pres, stn_pres_max, stn_pres_min, temp_avg, temp_max, temp_min, rh, rh_min,
              ws, wd, ws_gust, wd_gust, precp, irradiance))
    GROUP BY ALL
)
SELECT data_split, cluster_name, measure_name, count(*) AS n_rows, count(own) AS n_own,
       count(at_station) FILTER (own IS NULL) AS n_from_t,
       count(filled) FILTER (own IS NULL AND at_station IS NULL) AS n_from_i,
       count(*) - count(filled) AS n_missing,
       count(*) FILTER (data_split = 'train' AND filled <> at_station
                        AND (filled - at_station) / (at_station + 0.0) > 0.01::DOUBLE) AS n_corrected
FROM cells GROUP BY ALL
