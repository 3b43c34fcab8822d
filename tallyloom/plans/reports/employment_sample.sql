-- uses: panel_harmonise
SELECT participant_id, mental_health_score, age_years, sex_harmonised AS sex, income_quintile_harmonised AS income_quintile,
    CASE employment_status WHEN 1 THEN 'Employed' WHEN 2 THEN 'Unemployed' ELSE 'Not in labour force' END AS employment
FROM panel_harmonise
WHERE mental_health_score IS NOT NULL AND age_years IS NOT NULL AND sex <> 'missing' AND income_quintile <> 'missing'
