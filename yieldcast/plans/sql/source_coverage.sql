SELECT data_split, panel.plant_id, count(plants.plant_id) > 0 AS is_listed, count(*) AS n_days,
       count(t.station) AS n_temp, count(i.station) AS n_irrad, count(air.station) AS n_air,
       count(sun.plant_id) AS n_solar,
       count(t.station || i.station || air.station || sun.plant_id) AS n_complete
FROM {finite_panels} panel
LEFT JOIN plants ON plants.plant_id = panel.plant_id
LEFT JOIN {clean_temp_weather} t ON t.station = temp_station AND t.obs_date = panel.obs_date
LEFT JOIN {clean_irrad_weather} i ON i.station = irrad_station AND i.obs_date = panel.obs_date
LEFT JOIN {air_daily_stats} air ON air.station = air_station AND air.obs_date = panel.obs_date
LEFT JOIN {solar_page_extract} sun ON sun.plant_id = panel.plant_id AND sun.obs_date = panel.obs_date
GROUP BY ALL
