-- uses: panel_analytic_values
WITH variables(variable) AS (
    SELECT unnest([
        'age_years', 'urban_status', 'household_type', 'household_size', 'ethnicity', 'anxiety_level',
        'employment_status', 'job_social_class', 'hours_worked_weekly', 'net_monthly_income',
        'physical_health_score', 'mental_health_score', 'num_children'
    ])
), measured AS (
    SELECT a.variable AS variable_1, b.variable AS variable_2, count(*) AS n,
        CASE WHEN count(DISTINCT a.value) > 1 AND count(DISTINCT b.value) > 1 THEN corr(a.value, b.value) END AS r
    FROM panel_analytic_values AS a JOIN panel_analytic_values AS b USING (participant_id, survey_wave)
    WHERE a.variable < b.variable AND a.value IS NOT NULL AND b.value IS NOT NULL
    GROUP BY 1, 2
)
SELECT a.variable AS variable_1, b.variable AS variable_2, coalesce(n, 0) AS n, r, coalesce(abs(r) > 0.3, false) AS strong
FROM variables AS a
JOIN variables AS b ON a.variable < b.variable
LEFT JOIN measured ON variable_1 = a.variable AND variable_2 = b.variable
