-- uses: combined_individuals
WITH counts AS (
    SELECT scope, dimension, category, count(*) AS n
    FROM (
        SELECT unnest(['all', nullif(sex_harmonised, 'missing')]) AS scope, dataset, sex_harmonised AS sex,
            age_group_harmonised AS age, coalesce(survey_year_harmonised::VARCHAR, 'missing') AS year,
            income_quintile_harmonised AS income
        FROM combined_individuals
    ) UNPIVOT (category FOR dimension IN (dataset, sex, age, year, income))
    WHERE scope IS NOT NULL
    GROUP BY ALL
)
SELECT *, 100 * n / sum(n) OVER breakdown AS total_pct,
    CASE WHEN category <> 'missing' THEN 100 * n / sum(n) FILTER (category <> 'missing') OVER breakdown END AS valid_pct
FROM counts
WINDOW breakdown AS (PARTITION BY scope, dimension)
