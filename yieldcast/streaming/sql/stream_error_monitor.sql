SELECT exp_id, obs_date, count(*) AS n_rows, sqrt(avg(error * error)) AS rmse, avg(error) AS mean_error
FROM {out_of_fold_errors} GROUP BY ALL
