-- What each stored generation model predicts for each prepared test row.
WITH RECURSIVE cells AS (
    SELECT * FROM (
        SELECT data_split, row_id,
               COLUMNS(* EXCLUDE (data_split, row_id, plant_id, obs_date, capacity, generation))::DOUBLE
        FROM {prepared_features} WHERE data_split = 'test'
    ) UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (data_split, row_id))))
), walk AS (
    SELECT data_split, row_id, node.*
    FROM (SELECT DISTINCT data_split, row_id FROM cells)
    JOIN model_trees node ON node_no = 1 AND model_name = 'generation'
    UNION ALL
    SELECT walk.data_split, walk.row_id, node.*
    FROM walk
    LEFT JOIN cells USING (data_split, row_id, feature)
    JOIN model_trees node
      ON node.model_name = walk.model_name AND node.model_type = walk.model_type
     AND node.model_no = walk.model_no AND node.tree_no = walk.tree_no
     AND node.node_no = 2 * walk.node_no + (NOT coalesce(x <= walk.threshold, walk.missing_left))::INT
    WHERE walk.feature IS NOT NULL
)
SELECT data_split, row_id, model_name, model_type, model_no,
       coalesce(sum(leaf_value) FILTER (feature IS NULL), 0) AS output
FROM walk GROUP BY ALL
