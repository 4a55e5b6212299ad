SELECT panel.*, temp_station, irrad_station, air_station, cluster_name,
       t.* EXCLUDE (station, obs_date) RENAME (temp_avg AS temp_avg_t),
       i.stn_pres AS stn_pres_i,
       i.sea_pres,
       i.stn_pres_max AS stn_pres_max_i,
       i.stn_pres_min AS stn_pres_min_i,
       i.temp_avg AS temp_avg_i,
       i.temp_max AS temp_max_i,
       i.temp_min AS temp_min_i,
       i.td_dew_point,
       i.rh AS rh_i,
       i.rh_min AS rh_min_i,
       i.ws AS ws_i,
       i.wd AS wd_i,
       i.ws_gust AS ws_gust_i,
       i.wd_gust AS wd_gust_i,
       i.precp AS precp_i,
       i.precp_max10,
       i.precp_max60,
       i.sun_shine,
       i.irradiance AS irradiance_i,
       air.* EXCLUDE (station, obs_date),
       sun.* EXCLUDE (plant_id, obs_date)
FROM {finite_panels} panel
LEFT JOIN plants ON plants.plant_id = panel.plant_id
LEFT JOIN {clean_temp_weather} t ON t.station = temp_station AND t.obs_date = panel.obs_date
LEFT JOIN {clean_irrad_weather} i ON i.station = irrad_station AND i.obs_date = panel.obs_date
LEFT JOIN {air_daily_stats} air ON air.station = air_station AND air.obs_date = panel.obs_date
LEFT JOIN {solar_page_extract} sun ON sun.plant_id = panel.plant_id AND sun.obs_date = panel.obs_date
