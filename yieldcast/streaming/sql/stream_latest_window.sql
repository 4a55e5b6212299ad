WITH recent AS (
    SELECT * FROM {training_reports}
    QUALIFY row_number() OVER (PARTITION BY plant_id ORDER BY obs_date DESC) <= 28
)
SELECT plant_id, count(*)::INT AS n_rows, count(*) = 28 AS is_ready,
       min(obs_date) AS start_date, max(obs_date) AS end_date,
       list(irradiance ORDER BY obs_date) AS irradiance_seq,
       list(irradiance_m ORDER BY obs_date) AS irradiance_m_seq,
       list(temp_avg ORDER BY obs_date) AS temp_avg_seq,
       list(temp_m ORDER BY obs_date) AS temp_m_seq
FROM recent GROUP BY plant_id
