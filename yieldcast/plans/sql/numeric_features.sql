-- The numeric columns of a panel, in the order in which they are profiled.
SELECT * FROM unnest([
    'lat', 'lon', 'capacity', 'angle', 'irradiance', 'irradiance_m', 'temp_avg', 'temp_m', 'generation'
]) WITH ORDINALITY features (feature, place)
