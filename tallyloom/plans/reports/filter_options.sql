-- uses: health_analysis_ready, panel_analysis_ready
WITH choices AS (
    SELECT 'health' AS dataset, field, choice FROM health_analysis_ready
    UNPIVOT (choice FOR field IN (sex, age_group, pgsi_3cat))
    UNION ALL
    SELECT 'panel', field, choice FROM panel_analysis_ready
    UNPIVOT (choice FOR field IN (sex, country, region, survey_wave))
)
SELECT dataset, field, choice, (row_number() OVER (PARTITION BY dataset, field ORDER BY choice))::INT AS choice_no,
    count(*) AS n, choice_no <= 10 AS in_preview
FROM choices
GROUP BY dataset, field, choice
