-- uses: usable_predictions
WITH rates AS (
    SELECT model_name, attribute, subgroup, count(*) AS n, avg((flag = y_true)::INT) AS accuracy,
        coalesce(avg(y_true) FILTER (flag = 1), 0) AS "precision", coalesce(avg(flag) FILTER (y_true = 1), 0) AS recall,
        avg(flag) AS selection_rate, coalesce(avg(flag) FILTER (y_true = 0), 0) AS false_positive_rate
    FROM (SELECT *, (score >= 0.5)::INT AS flag, sex || '|' || age_group AS sex_age FROM usable_predictions)
    UNPIVOT (subgroup FOR attribute IN (sex, age_group, sex_age))
    GROUP BY model_name, attribute, subgroup
)
SELECT model_name, attribute, subgroup, metric, n, metric_value,
    max(metric_value) OVER compared - min(metric_value) OVER compared AS gap
FROM rates UNPIVOT (metric_value FOR metric IN (accuracy, "precision", recall, selection_rate, false_positive_rate))
WINDOW compared AS (PARTITION BY model_name, attribute, metric)
