WITH labels (feature, label_text, label_number) AS (
    SELECT 'module_name', module_name, NULL::DOUBLE FROM {training_reports}
    UNION ALL SELECT 'angle', NULL, angle + 0.0 FROM {training_reports}
    UNION ALL SELECT 'location_key', (lat + 0.0)::VARCHAR || '-' || (lon + 0.0)::VARCHAR, NULL
              FROM {training_reports}
)
SELECT feature,
       (row_number() OVER (PARTITION BY feature ORDER BY label_text, label_number) - 1)::INT AS label_code,
       label_text, label_number, count(*) AS n_rows
FROM labels
WHERE label_text IS NOT NULL OR label_number IS NOT NULL
GROUP BY feature, label_text, label_number
