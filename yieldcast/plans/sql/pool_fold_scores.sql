WITH scored AS (
    SELECT * FROM {out_of_fold_errors} JOIN {time_series_folds} USING (row_id) WHERE fold_role = 'val'
), folds AS (
    SELECT exp_id, fold_no, count(*) AS n_rows, sqrt(avg(error * error)) AS rmse FROM scored GROUP BY ALL
), pooled AS (
    SELECT exp_id, sqrt(avg(error * error)) AS pooled_rmse FROM scored GROUP BY ALL
), ranked AS (
    SELECT exp_id, avg(rmse) AS mean_rmse, row_number() OVER (ORDER BY avg(rmse), exp_id)::INT AS exp_rank
    FROM folds GROUP BY exp_id
)
SELECT folds.*, mean_rmse, pooled_rmse, exp_rank
FROM folds JOIN pooled USING (exp_id) JOIN ranked USING (exp_id)
