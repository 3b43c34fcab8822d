SELECT DISTINCT * REPLACE (coalesce(sex, 'missing') AS sex, coalesce(age_group, 'missing') AS age_group)
FROM screening_log
WHERE y_true IN (0, 1) AND score BETWEEN 0 AND 1
