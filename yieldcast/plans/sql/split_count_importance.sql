WITH counts AS (
    SELECT model_name, model_type, model_no, used.feature,
        count(*) FILTER (own.feature = used.feature) AS n_splits
    FROM model_trees own
    JOIN (SELECT DISTINCT model_name, model_type, feature FROM model_trees WHERE feature IS NOT NULL)
        used USING (model_name, model_type)
    GROUP BY ALL
), shares AS (
    SELECT *, n_splits / greatest(sum(n_splits) OVER model, 1) AS split_share,
        (row_number() OVER (model ORDER BY n_splits DESC, feature))::INT AS split_rank
    FROM counts
    WINDOW model AS (PARTITION BY model_name, model_type, model_no)
)
SELECT *, avg(split_share) OVER (PARTITION BY model_name, model_type, feature) AS mean_share
FROM shares
