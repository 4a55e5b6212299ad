-- The merged rows of clusters N and S, converted and filled from their stations.
SELECT * REPLACE (
           irradiance_m / 1000 * 3.6::DOUBLE AS irradiance_m,
           coalesce(irradiance, CASE WHEN data_split = 'train' THEN irradiance_i END) AS irradiance,
           coalesce(stn_pres, CASE WHEN data_split = 'test' OR cluster_name = 'S' THEN stn_pres_i END) AS stn_pres,
           coalesce(stn_pres_max, stn_pres_max_i) AS stn_pres_max,
           coalesce(stn_pres_min, stn_pres_min_i) AS stn_pres_min,
           coalesce(temp_avg, temp_avg_t, temp_avg_i) AS temp_avg,
           coalesce(temp_max, temp_max_i) AS temp_max,
           coalesce(temp_min, temp_min_i) AS temp_min,
           coalesce(rh, rh_i) AS rh,
           coalesce(rh_min, rh_min_i) AS rh_min,
           coalesce(ws, CASE WHEN data_split = 'test' OR cluster_name = 'S' THEN ws_i END) AS ws,
           coalesce(wd, CASE WHEN data_split = 'test' OR cluster_name = 'S' THEN wd_i END) AS wd,
           coalesce(ws_gust, ws_gust_i) AS ws_gust,
           coalesce(wd_gust, wd_gust_i) AS wd_gust,
           coalesce(precp, CASE WHEN data_split = 'test' OR cluster_name = 'S' THEN precp_i END) AS precp
       ),
       (lat + 0.0)::VARCHAR || '-' || (lon + 0.0)::VARCHAR AS location_key
FROM {merge_sources}
WHERE cluster_name IN ('N', 'S')
