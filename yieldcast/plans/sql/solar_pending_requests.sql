SELECT data_split, row_id, plant_id, obs_date, lat, lon,
       year(obs_date)::INT AS year_no, month(obs_date)::INT AS month_no, day(obs_date)::INT AS day_no,
       lat + 15 AS tilt_angle, angle + 180 AS azimuth_angle, count(fetch_id) AS n_failed
FROM {finite_panels}
ANTI JOIN {solar_page_extract} USING (plant_id, obs_date)
LEFT JOIN solar_pages USING (plant_id, obs_date)
GROUP BY ALL
