SELECT row_id, plant_id, obs_date, avg(output) AS generation
FROM {generation_model_outputs} JOIN panel_test USING (row_id)
WHERE model_type = 'fold' AND model_no IN (0, 1, 2)
GROUP BY ALL
