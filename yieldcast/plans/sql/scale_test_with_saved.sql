SELECT * FROM (
    SELECT fold_no, row_id, feature, coalesce((x - mean) / deviation, 0) AS z
    FROM {finite_panels}
    UNPIVOT INCLUDE NULLS (x FOR feature IN (lat, lon, capacity, angle, irradiance, irradiance_m, temp_avg, temp_m))
    JOIN {fold_scalers} USING (feature)
    WHERE data_split = 'test'
)
PIVOT (first(z) FOR feature
       IN ('lat', 'lon', 'capacity', 'angle', 'irradiance', 'irradiance_m', 'temp_avg', 'temp_m'))
