SELECT data_split, row_id, panel.plant_id, panel.obs_date,
       max(pred) FILTER (exp_id = 'exp_a' AND neighbour_no = 0) AS exp_a_n0,
       max(pred) FILTER (exp_id = 'exp_a' AND neighbour_no = 1) AS exp_a_n1,
       max(pred) FILTER (exp_id = 'exp_a' AND neighbour_no = 2) AS exp_a_n2,
       max(pred) FILTER (exp_id = 'exp_b' AND neighbour_no = 0) AS exp_b_n0,
       max(pred) FILTER (exp_id = 'exp_b' AND neighbour_no = 1) AS exp_b_n1,
       max(pred) FILTER (exp_id = 'exp_b' AND neighbour_no = 2) AS exp_b_n2,
       max(pred) FILTER (exp_id = 'exp_c' AND neighbour_no = 0) AS exp_c_n0,
       max(pred) FILTER (exp_id = 'exp_c' AND neighbour_no = 1) AS exp_c_n1,
       max(pred) FILTER (exp_id = 'exp_c' AND neighbour_no = 2) AS exp_c_n2
FROM {finite_panels} panel
LEFT JOIN {plant_neighbours} near ON near.plant_id = panel.plant_id
LEFT JOIN {meta_pool_upsert} pool
       ON pool.plant_id = neighbour_id AND pool.obs_date = panel.obs_date
      AND pred_kind = CASE data_split WHEN 'train' THEN 'oof' ELSE 'test' END
GROUP BY ALL
