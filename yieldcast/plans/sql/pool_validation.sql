WITH expected AS (
    SELECT CASE data_split WHEN 'train' THEN 'oof' ELSE 'test' END AS pred_kind, plant_id, obs_date, row_id
    FROM {finite_panels}
), logged AS (
    SELECT exp_id, pred_kind, plant_id, obs_date, count(*) AS n_rows, count(DISTINCT entry_id) AS n_entries
    FROM prediction_log WHERE pred_kind IN ('oof', 'test') GROUP BY ALL
)
SELECT exp_id, pred_kind, sum(n_rows)::BIGINT AS n_rows, sum(n_entries)::BIGINT AS n_entries,
       count(*) AS n_keys, count(*) FILTER (logged.n_entries > 1) AS n_rewritten,
       count(*) FILTER (row_id IS NULL) AS n_orphan,
       (SELECT count(*) FROM expected e WHERE e.pred_kind = logged.pred_kind) - count(row_id) AS n_missing,
       count(*) FILTER (pred IS NULL) AS n_null,
       count(*) = count(row_id + pred)
           AND count(*) = (SELECT count(*) FROM expected e WHERE e.pred_kind = logged.pred_kind) AS is_complete
FROM logged
JOIN {meta_pool_upsert} USING (exp_id, pred_kind, plant_id, obs_date)
LEFT JOIN expected USING (pred_kind, plant_id, obs_date)
GROUP BY exp_id, logged.pred_kind
