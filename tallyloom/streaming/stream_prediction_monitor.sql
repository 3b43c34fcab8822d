WITH predictions AS (
    SELECT DISTINCT *, coalesce(y_true IN (0, 1) AND score BETWEEN 0 AND 1, false) AS usable FROM screening_log
)
SELECT model_name, scored_at::DATE AS scored_on, coalesce(sex, 'missing') AS sex,
    count(*) FILTER (usable AND score >= 0.5 AND y_true = 1) AS tp,
    count(*) FILTER (usable AND score >= 0.5 AND y_true = 0) AS fp,
    count(*) FILTER (usable AND score < 0.5 AND y_true = 1) AS fn,
    count(*) FILTER (usable AND score < 0.5 AND y_true = 0) AS tn,
    count(*) FILTER (NOT usable) AS n_unusable,
    tp / nullif(tp + fn, 0) AS recall,
    avg((score - y_true) ** 2) FILTER (usable) AS brier
FROM predictions
GROUP BY 1, 2, 3
