-- uses: panel_analysis_ready
WITH incomes AS (
    SELECT net_monthly_income AS income, row_number() OVER (ORDER BY income) - 1 AS place, count(*) OVER () AS n
    FROM panel_analysis_ready WHERE income IS NOT NULL
), cuts AS (
    SELECT DISTINCT min(income) + (max(income) - min(income)) * any_value((n - 1) * fifth % 5) / 5 AS cut
    FROM incomes, range(1, 5) AS fifths(fifth)
    WHERE place BETWEEN (n - 1) * fifth // 5 AND ((n - 1) * fifth + 4) // 5
    GROUP BY fifth
)
SELECT
    participant_id, survey_wave, coalesce(sex, 'missing') AS sex_harmonised,
    CASE
        WHEN age_years IS NULL OR age_years < 18 THEN 'missing'
        WHEN age_years < 25 THEN '18–24' WHEN age_years < 35 THEN '25–34' WHEN age_years < 45 THEN '35–44'
        WHEN age_years < 55 THEN '45–54' WHEN age_years < 65 THEN '55–64' WHEN age_years < 75 THEN '65–74'
        ELSE '75+'
    END AS age_group_harmonised,
    interview_year AS survey_year_harmonised,
    CASE
        WHEN net_monthly_income IS NULL THEN 'missing'
        ELSE (1 + (SELECT count(*) FROM cuts WHERE cut < net_monthly_income))::VARCHAR
    END AS income_quintile_harmonised,
    age_years, employment_status, net_monthly_income, mental_health_score, anxiety_level
FROM panel_analysis_ready
