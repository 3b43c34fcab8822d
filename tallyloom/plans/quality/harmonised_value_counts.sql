-- uses: combined_individuals, participation_harmonise
WITH categories AS (
    SELECT dataset, sex_harmonised, age_group_harmonised,
        coalesce(survey_year_harmonised::VARCHAR, 'missing') AS survey_year_harmonised, income_quintile_harmonised
    FROM combined_individuals
    UNION ALL
    SELECT 'GSGB', sex_harmonised, age_group_harmonised, survey_year_harmonised::VARCHAR, NULL
    FROM participation_harmonise
)
SELECT dataset, variable, category, count(*) AS n,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY dataset, variable) AS pct
FROM categories UNPIVOT (category FOR variable IN (COLUMNS(* EXCLUDE (dataset))))
GROUP BY dataset, variable, category
