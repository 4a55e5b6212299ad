-- Both panels, with null in place of NaN and the infinities.
SELECT data_split, row_id, plant_id, obs_date,
       CASE WHEN isfinite(lat) THEN lat END AS lat,
       CASE WHEN isfinite(lon) THEN lon END AS lon,
       CASE WHEN isfinite(irradiance) THEN irradiance END AS irradiance,
       CASE WHEN isfinite(temp_avg) THEN temp_avg END AS temp_avg,
       module_name,
       CASE WHEN isfinite(capacity) THEN capacity END AS capacity,
       CASE WHEN isfinite(angle) THEN angle END AS angle,
       CASE WHEN isfinite(irradiance_m) THEN irradiance_m END AS irradiance_m,
       CASE WHEN isfinite(temp_m) THEN temp_m END AS temp_m,
       CASE WHEN isfinite(generation) THEN generation END AS generation
FROM (SELECT 'train' AS data_split, * FROM panel_train
      UNION ALL BY NAME
      SELECT 'test' AS data_split, * FROM panel_test)
