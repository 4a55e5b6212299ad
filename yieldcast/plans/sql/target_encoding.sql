SELECT row_id, plant_id, obs_date, fold_no,
       avg(generation) FILTER (fold_role = 'train') OVER (PARTITION BY fold_no, plant_id) AS gen_mean,
       avg(generation) FILTER (fold_role = 'train')
           OVER (PARTITION BY fold_no, plant_id, month(obs_date)) AS gen_month_mean
FROM {time_series_folds} JOIN {training_reports} USING (row_id, plant_id, obs_date)
QUALIFY fold_role = 'val'
