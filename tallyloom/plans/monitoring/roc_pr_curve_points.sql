-- uses: usable_predictions
SELECT DISTINCT model_name, score AS threshold,
    (sum(y_true) OVER falling)::BIGINT AS tp, (sum(1 - y_true) OVER falling)::BIGINT AS fp,
    tp / nullif(sum(y_true) OVER (PARTITION BY model_name), 0) AS tpr,
    fp / nullif(sum(1 - y_true) OVER (PARTITION BY model_name), 0) AS fpr,
    tp / (tp + fp) AS "precision"
FROM usable_predictions
WINDOW falling AS (PARTITION BY model_name ORDER BY score DESC)
