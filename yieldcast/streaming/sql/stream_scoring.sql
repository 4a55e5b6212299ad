SELECT row_id, plant_id, obs_date, avg(output) AS generation,
       min(output) AS pred_min, max(output) AS pred_max
FROM {generation_model_outputs} JOIN panel_test USING (row_id)
WHERE model_type = 'whole'
GROUP BY ALL
