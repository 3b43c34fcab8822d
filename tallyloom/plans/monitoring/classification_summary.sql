-- uses: usable_predictions
WITH judged AS (
    SELECT model_name, y_true, (score >= 0.5)::INT AS predicted FROM usable_predictions
), classes AS (
    SELECT model_name, class::VARCHAR AS entry, count(*) FILTER (y_true = class) AS support,
        count(*) FILTER (y_true = class AND predicted = class) AS n_correct, support - n_correct AS n_wrong,
        coalesce(n_correct / nullif(count(*) FILTER (predicted = class), 0), 0) AS "precision",
        coalesce(n_correct / nullif(support, 0), 0) AS recall,
        coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
        avg((y_true = predicted)::INT) AS accuracy
    FROM judged, range(2) AS labels(class)
    GROUP BY model_name, class
)
SELECT * FROM classes
UNION ALL
SELECT model_name, 'macro', sum(support)::BIGINT, sum(n_correct)::BIGINT, sum(n_wrong)::BIGINT,
    avg("precision"), avg(recall), avg(f1), max(accuracy)
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted', sum(support)::BIGINT, sum(n_correct)::BIGINT, sum(n_wrong)::BIGINT,
    sum("precision" * support) / sum(support), sum(recall * support) / sum(support), sum(f1 * support) / sum(support),
    max(accuracy)
FROM classes GROUP BY model_name
