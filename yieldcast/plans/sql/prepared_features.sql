-- The prepared rows with the seven features of the generation models.
SELECT data_split, row_id, plant_id, obs_date, capacity,
       irradiance_m, sea_pres, irradiance, sun_set, rh_min,
       (temp_m - temp_avg) / (abs(temp_avg) + 1e-7) AS temp_m2temp_ratio,
       (irradiance_m - irradiance) / (abs(irradiance) + 1e-7) AS irrad_m2irrad_ratio,
       generation
FROM {impute_panel}
