SELECT row_id, plant_id, obs_date, capacity, generation
FROM {training_reports}
WHERE capacity IS DISTINCT FROM 438.3::DOUBLE OR obs_date NOT BETWEEN '2021-09-09' AND '2021-10-07'
