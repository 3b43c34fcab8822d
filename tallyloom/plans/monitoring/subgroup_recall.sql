-- uses: usable_predictions
WITH recalls AS (
    SELECT model_name, threshold, attribute, subgroup, count(*) AS n_cases, avg((score >= threshold)::INT) AS recall
    FROM usable_predictions UNPIVOT (subgroup FOR attribute IN (sex, age_group)),
        unnest([0.5::DOUBLE, 0.3::DOUBLE]) AS thresholds(threshold)
    WHERE y_true = 1
    GROUP BY model_name, threshold, attribute, subgroup
)
SELECT *, max(recall) OVER compared - min(recall) OVER compared AS recall_gap
FROM recalls
WINDOW compared AS (PARTITION BY model_name, threshold, attribute)
