WITH history AS (
    SELECT * FROM {finite_panels}
    QUALIFY row_number() OVER (PARTITION BY plant_id, obs_date ORDER BY data_split = 'train') = 1
)
SELECT row_id, plant_id, obs_date, min(obs_date) OVER recent AS start_date,
       (count(*) FILTER (data_split = 'train') OVER recent)::INT AS n_context,
       list(irradiance) OVER recent AS irradiance_seq,
       list(irradiance_m) OVER recent AS irradiance_m_seq,
       list(temp_avg) OVER recent AS temp_avg_seq,
       list(temp_m) OVER recent AS temp_m_seq,
       capacity
FROM history
WINDOW recent AS (PARTITION BY plant_id ORDER BY obs_date ROWS 27 PRECEDING)
QUALIFY count(*) OVER recent = 28 AND data_split = 'test'
