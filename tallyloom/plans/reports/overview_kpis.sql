-- uses: health_analysis_ready, panel_analysis_ready
SELECT health_rows + panel_rows AS records_analysed, *
FROM (
    SELECT count(*) AS health_rows, count(ghq12_score) AS health_with_ghq12, count(pgsi_score) AS health_with_pgsi,
        count(ghq12_score + pgsi_score) AS health_with_both, count(*) FILTER (pgsi_score >= 8) AS high_risk_cases,
        (
            SELECT pgsi_3cat FROM health_analysis_ready WHERE pgsi_3cat IS NOT NULL
            GROUP BY pgsi_3cat ORDER BY count(*) DESC, pgsi_3cat LIMIT 1
        ) AS largest_risk_segment
    FROM health_analysis_ready
), (
    SELECT count(*) AS panel_rows, count(DISTINCT participant_id) AS panel_people,
        count(*) FILTER (age_years >= 18) AS panel_adult_rows, count(mental_health_score) AS panel_with_mental_health,
        count(net_monthly_income) AS panel_with_income
    FROM panel_analysis_ready
)
