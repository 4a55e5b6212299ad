-- One row per fold, panel row in it and numeric feature.
SELECT fold_no, row_id, fold_role, feature, x
FROM (SELECT * FROM {time_series_folds} JOIN {training_reports} USING (row_id, plant_id, obs_date))
UNPIVOT INCLUDE NULLS (x FOR feature IN (lat, lon, capacity, angle, irradiance, irradiance_m, temp_avg, temp_m))
