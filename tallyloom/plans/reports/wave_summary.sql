-- uses: panel_analytic_values
SELECT survey_wave AS wave, variable, avg(value) AS mean, stddev_samp(value) AS std,
    100 * (count(*) - count(value)) / count(*) AS missing_pct
FROM panel_analytic_values
WHERE variable IN (
    'mental_health_score', 'physical_health_score', 'anxiety_level', 'net_monthly_income', 'hours_worked_weekly',
    'age_years'
)
GROUP BY ALL
