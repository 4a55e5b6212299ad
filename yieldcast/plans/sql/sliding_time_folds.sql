SELECT * FROM {time_series_folds}
QUALIFY dense_rank() OVER (PARTITION BY fold_no, fold_role ORDER BY obs_date DESC) <= 168
