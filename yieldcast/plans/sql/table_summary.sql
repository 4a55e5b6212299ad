WITH cells AS (
    SELECT * FROM (
        SELECT COLUMNS(*)::VARCHAR, row_id AS counted
        FROM (VALUES ('train'), ('test')) splits (data_split)
        LEFT JOIN {finite_panels} USING (data_split)
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (data_split, counted))))
), shares AS (
    SELECT 'panel_' || data_split AS table_name, column_name,
           count(counted) AS n_rows, 13 AS n_columns,
           100 * count(counted) FILTER (cell IS NULL) / nullif(n_rows, 0) AS null_pct,
           100 * count(counted) FILTER (column_name <> 'module_name' AND try_cast(cell AS DOUBLE) = 0)
               / nullif(n_rows, 0) AS zero_pct
    FROM cells GROUP BY data_split, column_name
)
SELECT *,
       row_number() OVER (PARTITION BY table_name ORDER BY null_pct DESC, column_name)::INT AS null_rank,
       row_number() OVER (PARTITION BY table_name ORDER BY zero_pct DESC, column_name)::INT AS zero_rank
FROM shares
