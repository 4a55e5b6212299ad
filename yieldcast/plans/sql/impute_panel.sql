WITH predicted AS (
    SELECT data_split, row_id,
           avg(output) FILTER (model_name = 'temp_m') AS new_temp_m,
           avg(output) FILTER (model_name = 'irradiance_m') AS new_irradiance_m
    FROM {sensor_model_outputs} GROUP BY ALL
)
SELECT panel.* REPLACE (
    CASE WHEN cluster_name = 'N' THEN new_temp_m ELSE temp_m END AS temp_m,
    CASE WHEN cluster_name = 'N' THEN new_irradiance_m ELSE irradiance_m END AS irradiance_m,
    CASE WHEN data_split = 'train' AND temp_avg <> temp_avg_t
          AND (temp_avg - temp_avg_t) / (temp_avg_t + 0.0) > 0.01::DOUBLE
         THEN (temp_avg + temp_avg_t) / 2 ELSE temp_avg END AS temp_avg
)
FROM {station_filled_panel} panel LEFT JOIN predicted USING (data_split, row_id)
