SELECT row_id, plant_id, obs_date, capacity, generation
FROM {training_reports}
QUALIFY generation IS NULL OR generation NOT IN (6752, 3765, 3187)
     OR row_number() OVER (PARTITION BY generation ORDER BY obs_date, capacity, plant_id) > 1
