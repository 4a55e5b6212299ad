SELECT 1 AS stage_no, 'weather_temp' AS table_name, count(*) AS n_rows,
       min(obs_date) AS first_date, max(obs_date) AS last_date,
       coalesce(sum(len([UNPACK(COLUMNS(*)::VARCHAR)])
                    - list_count([UNPACK(COLUMNS(*)::VARCHAR)])), 0)::BIGINT AS null_cells
FROM {clean_temp_weather}
UNION ALL
SELECT 1 AS stage_no, 'weather_irrad' AS table_name, count(*) AS n_rows,
       min(obs_date) AS first_date, max(obs_date) AS last_date,
       coalesce(sum(len([UNPACK(COLUMNS(*)::VARCHAR)])
                    - list_count([UNPACK(COLUMNS(*)::VARCHAR)])), 0)::BIGINT AS null_cells
FROM {clean_irrad_weather}
UNION ALL
SELECT 2 AS stage_no, 'air_daily' AS table_name, count(*) AS n_rows,
       min(obs_date) AS first_date, max(obs_date) AS last_date,
       coalesce(sum(len([UNPACK(COLUMNS(*)::VARCHAR)])
                    - list_count([UNPACK(COLUMNS(*)::VARCHAR)])), 0)::BIGINT AS null_cells
FROM {air_daily_stats}
UNION ALL
SELECT 3 AS stage_no, 'solar' AS table_name, count(*) AS n_rows,
       min(obs_date) AS first_date, max(obs_date) AS last_date,
       coalesce(sum(len([UNPACK(COLUMNS(*)::VARCHAR)])
                    - list_count([UNPACK(COLUMNS(*)::VARCHAR)])), 0)::BIGINT AS null_cells
FROM {solar_page_extract}
UNION ALL
SELECT 4 AS stage_no, 'merged_train' AS table_name, count(*) AS n_rows,
       min(obs_date) AS first_date, max(obs_date) AS last_date,
       coalesce(sum(len([UNPACK(COLUMNS(*)::VARCHAR)])
                    - list_count([UNPACK(COLUMNS(*)::VARCHAR)])), 0)::BIGINT AS null_cells
FROM {merge_sources} WHERE data_split = 'train'
UNION ALL
SELECT 4 AS stage_no, 'merged_test' AS table_name, count(*) AS n_rows,
       min(obs_date) AS first_date, max(obs_date) AS last_date,
       coalesce(sum(len([UNPACK(COLUMNS(*)::VARCHAR)])
                    - list_count([UNPACK(COLUMNS(*)::VARCHAR)])), 0)::BIGINT AS null_cells
FROM {merge_sources} WHERE data_split = 'test'
UNION ALL
SELECT 5 AS stage_no, 'prepared_train' AS table_name, count(*) AS n_rows,
       min(obs_date) AS first_date, max(obs_date) AS last_date,
       coalesce(sum(len([UNPACK(COLUMNS(*)::VARCHAR)])
                    - list_count([UNPACK(COLUMNS(*)::VARCHAR)])), 0)::BIGINT AS null_cells
FROM {impute_panel} WHERE data_split = 'train'
UNION ALL
SELECT 5 AS stage_no, 'prepared_test' AS table_name, count(*) AS n_rows,
       min(obs_date) AS first_date, max(obs_date) AS last_date,
       coalesce(sum(len([UNPACK(COLUMNS(*)::VARCHAR)])
                    - list_count([UNPACK(COLUMNS(*)::VARCHAR)])), 0)::BIGINT AS null_cells
FROM {impute_panel} WHERE data_split = 'test'
