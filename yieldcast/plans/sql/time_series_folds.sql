WITH blocks AS (
    SELECT row_id, plant_id, obs_date,
           greatest(2 - (dense_rank() OVER (ORDER BY obs_date DESC) - 1) // 112, -1)::INT AS val_fold
    FROM panel_train
), copies AS (
    SELECT unnest([0, 1, 2]) AS fold_no, * FROM blocks
)
SELECT * EXCLUDE (val_fold), CASE WHEN val_fold = fold_no THEN 'val' ELSE 'train' END AS fold_role
FROM copies WHERE val_fold <= fold_no
