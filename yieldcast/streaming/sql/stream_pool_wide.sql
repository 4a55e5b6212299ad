SELECT pred_kind, plant_id, obs_date,
       max(pred) FILTER (exp_id = 'exp_a') AS exp_a,
       max(pred) FILTER (exp_id = 'exp_b') AS exp_b,
       max(pred) FILTER (exp_id = 'exp_c') AS exp_c,
       max(pred) FILTER (exp_id = 'exp_d') AS exp_d,
       max(written_at) AS last_written_at
FROM {meta_pool_upsert}
WHERE exp_id IN ('exp_a', 'exp_b', 'exp_c', 'exp_d')
GROUP BY ALL
