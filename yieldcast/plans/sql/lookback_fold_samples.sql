SELECT fold_no, fold_role, row_id, plant_id, obs_date,
       list(irradiance) OVER recent AS irradiance_seq,
       list(irradiance_m) OVER recent AS irradiance_m_seq,
       list(temp_avg) OVER recent AS temp_avg_seq,
       list(temp_m) OVER recent AS temp_m_seq,
       generation
FROM {scale_standard}
JOIN (SELECT row_id, plant_id, obs_date, generation FROM {training_reports}) USING (row_id)
WINDOW recent AS (PARTITION BY fold_no, fold_role, plant_id ORDER BY obs_date ROWS 27 PRECEDING)
QUALIFY count(*) OVER recent = 28
