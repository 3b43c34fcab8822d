-- uses: prediction_populations
WITH ranked AS (
    SELECT *,
        rank() OVER rising + (count(*) OVER (PARTITION BY model_name, population, score) - 1) / 2 AS mean_rank,
        avg(y_true) OVER (PARTITION BY model_name, population ORDER BY score DESC) AS precision_from_here
    FROM prediction_populations
    WINDOW rising AS (PARTITION BY model_name, population ORDER BY score)
)
SELECT model_name, population, count(*) AS n, sum(y_true)::BIGINT AS n_positive,
    (sum(mean_rank * y_true) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * (n - n_positive), 0) AS auc,
    avg(precision_from_here) FILTER (y_true = 1) AS average_precision,
    avg((score - y_true) ** 2) AS brier
FROM ranked
GROUP BY model_name, population
