WITH RECURSIVE queue AS (
    SELECT plant_id, count(*) AS size, row_number() OVER (ORDER BY count(*) DESC, plant_id DESC) AS turn
    FROM panel_train GROUP BY plant_id
), dealt (turn, plant_id, fold_no, loads) AS (
    SELECT 0::BIGINT, NULL::BIGINT, NULL::INT, [0, 0, 0]::BIGINT[]
    UNION ALL
    SELECT queue.turn, queue.plant_id, list_position(loads, list_min(loads)) - 1,
           list_transform(loads, lambda held, i: held + size * (i = list_position(loads, list_min(loads)))::INT)
    FROM dealt JOIN queue ON queue.turn = dealt.turn + 1
)
SELECT row_id, plant_id, obs_date, fold_no FROM panel_train JOIN dealt USING (plant_id)
