SELECT row_id, plant_id, obs_date,
       CASE WHEN obs_date BETWEEN '2021-09-28' AND '2021-10-28' THEN 1
            WHEN obs_date BETWEEN '2021-08-28' AND '2021-09-28' THEN 0 ELSE -1 END AS holdout_fold
FROM panel_train
