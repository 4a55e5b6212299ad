SELECT * FROM (
    SELECT fold_no, row_id, fold_role, feature, coalesce((x - low) / span, 0) AS z
    FROM {fold_cells} JOIN {fold_scalers} USING (fold_no, feature)
)
PIVOT (first(z) FOR feature
       IN ('lat', 'lon', 'capacity', 'angle', 'irradiance', 'irradiance_m', 'temp_avg', 'temp_m'))
