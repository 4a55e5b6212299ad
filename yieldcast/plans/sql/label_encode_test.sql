SELECT row_id, plant_id, obs_date,
       m.label_code AS module_code, a.label_code AS angle_code, l.label_code AS location_code,
       (module_name IS NOT NULL AND module_code IS NULL) OR (angle IS NOT NULL AND angle_code IS NULL)
           OR (lat + lon IS NOT NULL AND location_code IS NULL) AS has_unseen
FROM {finite_panels}
LEFT JOIN {label_inventory} m ON m.feature = 'module_name' AND m.label_text = module_name
LEFT JOIN {label_inventory} a ON a.feature = 'angle' AND a.label_number = angle
LEFT JOIN {label_inventory} l
       ON l.feature = 'location_key' AND l.label_text = (lat + 0.0)::VARCHAR || '-' || (lon + 0.0)::VARCHAR
WHERE data_split = 'test'
