SELECT data_split, row_id, panel.plant_id, panel.obs_date,
       max(pred) FILTER (exp_id = 'exp_a') AS exp_a,
       max(pred) FILTER (exp_id = 'exp_b') AS exp_b,
       max(pred) FILTER (exp_id = 'exp_c') AS exp_c
FROM {finite_panels} panel
LEFT JOIN {meta_pool_upsert} pool
       ON pool.plant_id = panel.plant_id AND pool.obs_date = panel.obs_date
      AND pred_kind = CASE data_split WHEN 'train' THEN 'oof' ELSE 'test' END
GROUP BY ALL
