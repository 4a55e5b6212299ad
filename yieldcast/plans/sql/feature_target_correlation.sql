WITH numbers AS (
    SELECT COLUMNS(* EXCLUDE (data_split, row_id, plant_id, obs_date, module_name, temp_station,
                              irrad_station, air_station, cluster_name))::DOUBLE
    FROM {merge_sources} WHERE data_split = 'train' AND generation IS NOT NULL
)
SELECT feature, count(x) AS n_pairs, 100 * (count(*) - count(x)) / count(*) AS null_pct,
       CASE WHEN isfinite(corr(x, generation)) THEN corr(x, generation) END AS correlation
FROM numbers UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (generation))))
GROUP BY feature
