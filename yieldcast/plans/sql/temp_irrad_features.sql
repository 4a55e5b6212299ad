SELECT row_id, plant_id, panel.obs_date,
       temp_max - temp_min AS temp_range,
       temp_max - panel.temp_avg AS temp_max2avg,
       panel.temp_avg - temp_min AS temp_avg2min,
       temp_m - panel.temp_avg AS temp_m2temp,
       irradiance_m / 1000 * 3.6::DOUBLE - irradiance AS irrad_m2irrad,
       temp_range / (abs(temp_min) + 1e-7) AS temp_range_ratio,
       temp_max2avg / (abs(panel.temp_avg) + 1e-7) AS temp_max2avg_ratio,
       temp_avg2min / (abs(temp_min) + 1e-7) AS temp_avg2min_ratio,
       temp_m2temp / (abs(panel.temp_avg) + 1e-7) AS temp_m2temp_ratio,
       irrad_m2irrad / (abs(irradiance) + 1e-7) AS irrad_m2irrad_ratio
FROM {training_reports} panel
LEFT JOIN plants USING (plant_id)
LEFT JOIN {clean_temp_weather} t ON t.station = temp_station AND t.obs_date = panel.obs_date
