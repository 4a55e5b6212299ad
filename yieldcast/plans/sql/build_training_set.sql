WITH kept AS (
    SELECT * FROM {prepared_features}
    WHERE data_split = 'train' AND generation IS NOT NULL
    QUALIFY generation NOT IN (6752, 3765, 3187)
         OR row_number() OVER (PARTITION BY generation ORDER BY obs_date, capacity, plant_id) > 1
)
SELECT * EXCLUDE (data_split, capacity),
       greatest(2 - (dense_rank() OVER (ORDER BY obs_date DESC) - 1) // 112, -1)::INT AS val_fold
FROM kept
