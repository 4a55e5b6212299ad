SELECT exp_id, plant_id, date_trunc('month', obs_date)::DATE AS month_start, count(*) AS n_rows,
       sqrt(avg(error * error)) AS rmse, avg(error) AS mean_error,
       sum(error * error) / nullif(sum(sum(error * error)) OVER (PARTITION BY exp_id), 0) AS error_share
FROM {out_of_fold_errors} GROUP BY exp_id, plant_id, month_start
