-- Prediction minus generation, wherever an experiment's current prediction can be scored.
SELECT exp_id, row_id, plant_id, obs_date, pred - generation AS error
FROM {meta_pool_upsert} JOIN {training_reports} USING (plant_id, obs_date)
WHERE pred_kind = 'oof' AND pred - generation IS NOT NULL
