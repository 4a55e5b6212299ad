SELECT exp_id, pred_kind, plant_id, obs_date, CASE WHEN isfinite(pred) THEN pred END AS pred,
       written_at, entry_id
FROM prediction_log
QUALIFY row_number() OVER (PARTITION BY exp_id, pred_kind, plant_id, obs_date
                           ORDER BY written_at DESC, entry_id DESC) = 1
