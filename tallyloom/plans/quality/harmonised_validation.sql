-- uses: combined_individuals, participation_harmonise
WITH everything AS (
    SELECT 'health_harmonise' AS checked, * FROM health_harmonise
    UNION ALL BY NAME SELECT 'panel_harmonise' AS checked, * FROM panel_harmonise
    UNION ALL BY NAME SELECT 'participation_harmonise' AS checked, * FROM participation_harmonise
    UNION ALL BY NAME SELECT 'combined_individuals' AS checked, * FROM combined_individuals
)
SELECT name AS dataset, count(checked) AS n_rows,
    min(survey_year_harmonised) AS year_min, max(survey_year_harmonised) AS year_max,
    count(checked) - count(survey_year_harmonised) AS year_missing,
    count(*) FILTER (sex_harmonised = 'missing') AS sex_missing,
    count(*) FILTER (age_group_harmonised = 'missing') AS age_missing,
    if(name = 'participation_harmonise', NULL, count(*) FILTER (income_quintile_harmonised = 'missing')) AS income_missing,
    count(*) FILTER (sex_harmonised NOT IN ('male', 'female', 'missing'))
        + count(*) FILTER (
            age_group_harmonised NOT IN ('18–24', '25–34', '35–44', '45–54', '55–64', '65–74', '75+', 'missing')
        )
        + count(*) FILTER (income_quintile_harmonised NOT IN ('1', '2', '3', '4', '5', 'missing')) AS invalid_values,
    count(checked) - (SELECT count(*) FROM (SELECT DISTINCT * FROM everything) WHERE checked = name) AS repeated_rows
FROM unnest(['health_harmonise', 'panel_harmonise', 'participation_harmonise', 'combined_individuals']) AS names(name)
LEFT JOIN everything ON checked = name
GROUP BY name
