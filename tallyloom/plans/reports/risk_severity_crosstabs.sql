-- uses: health_harmonise
SELECT dimension, category,
    count(*) FILTER (pgsi_3cat = 'No risk') AS no_risk_n, count(*) FILTER (pgsi_3cat = 'Low risk') AS low_risk_n,
    count(*) FILTER (pgsi_3cat = 'At-risk gambling') AS at_risk_n, count(*) FILTER (pgsi_3cat = 'missing') AS missing_n,
    100 * no_risk_n / count(*) AS no_risk_pct, 100 * low_risk_n / count(*) AS low_risk_pct,
    100 * at_risk_n / count(*) AS at_risk_pct, 100 * missing_n / count(*) AS missing_pct,
    100 * at_risk_n / nullif(count(*) - missing_n, 0) AS at_risk_pct_known
FROM (
    SELECT pgsi_3cat, sex_harmonised AS sex, age_group_harmonised AS age, income_quintile_harmonised AS income,
        coalesce(age16g5_clean, 'missing') AS age5
    FROM health_harmonise JOIN health_model_ready ON participant_id = seriala
) UNPIVOT (category FOR dimension IN (sex, age, income, age5))
GROUP BY dimension, category
