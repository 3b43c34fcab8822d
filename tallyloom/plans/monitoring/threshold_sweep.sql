-- uses: usable_predictions
SELECT model_name, threshold, count(*) FILTER (score >= threshold) AS positives_flagged,
    coalesce(avg(y_true) FILTER (score >= threshold), 0) AS "precision",
    coalesce(avg((score >= threshold)::INT) FILTER (y_true = 1), 0) AS recall,
    coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1
FROM usable_predictions, (SELECT step / 100 AS threshold FROM range(5, 81, 5) AS steps(step))
GROUP BY model_name, threshold
