-- One row per value in the numeric columns of the training panel.
SELECT row_id, feature, x FROM {training_reports}
UNPIVOT (x FOR feature IN (lat, lon, capacity, angle, irradiance, irradiance_m, temp_avg, temp_m, generation))
