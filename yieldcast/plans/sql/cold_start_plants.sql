SELECT fold_no, plant_id,
       count(*) FILTER (fold_role = 'train') AS n_train,
       count(*) FILTER (fold_role = 'val') AS n_val,
       max(obs_date) FILTER (fold_role = 'train') AS last_train_date,
       min(obs_date) FILTER (fold_role = 'val') AS first_val_date,
       n_train = 0 AS is_cold
FROM {time_series_folds} GROUP BY fold_no, plant_id
