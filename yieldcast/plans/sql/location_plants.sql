SELECT (lat + 0.0)::VARCHAR || '-' || (lon + 0.0)::VARCHAR AS location_key, lat + 0.0 AS lat, lon + 0.0 AS lon,
       list_sort(list_distinct(list(capacity))) AS capacities, count(DISTINCT plant_id) AS n_plants
FROM {finite_panels} WHERE lat IS NOT NULL AND lon IS NOT NULL
GROUP BY ALL
