SELECT row_id, plant_id, panel.obs_date,
       coalesce(panel.temp_avg, t.temp_avg, i.temp_avg) AS temp_avg,
       CASE WHEN panel.temp_avg IS NOT NULL THEN 'own' WHEN t.temp_avg IS NOT NULL THEN 'temp_station'
            WHEN i.temp_avg IS NOT NULL THEN 'irrad_station' ELSE 'none' END AS temp_source,
       coalesce(panel.irradiance, i.irradiance) AS irradiance,
       CASE WHEN panel.irradiance IS NOT NULL THEN 'own'
            WHEN i.irradiance IS NOT NULL THEN 'irrad_station' ELSE 'none' END AS irradiance_source,
       irradiance_m / 1000 * 3.6::DOUBLE AS irradiance_m
FROM {training_reports} panel
LEFT JOIN plants USING (plant_id)
LEFT JOIN {clean_temp_weather} t ON t.station = temp_station AND t.obs_date = panel.obs_date
LEFT JOIN {clean_irrad_weather} i ON i.station = irrad_station AND i.obs_date = panel.obs_date
