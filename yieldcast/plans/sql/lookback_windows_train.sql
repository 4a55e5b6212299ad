WITH samples AS (
    SELECT row_id, plant_id, obs_date, min(obs_date) OVER recent AS start_date,
           list(irradiance) OVER recent AS irradiance_seq,
           list(irradiance_m) OVER recent AS irradiance_m_seq,
           list(temp_avg) OVER recent AS temp_avg_seq,
           list(temp_m) OVER recent AS temp_m_seq,
           capacity, generation
    FROM {training_reports}
    WINDOW recent AS (PARTITION BY plant_id ORDER BY obs_date ROWS 27 PRECEDING)
    QUALIFY count(*) OVER recent = 28
)
SELECT row_number() OVER (ORDER BY plant_id, obs_date) - 1 AS sample_no, * FROM samples
