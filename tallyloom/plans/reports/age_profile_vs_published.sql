-- uses: combined_individuals, participation_harmonise
WITH profile AS (
    SELECT 'HSE + UKHLS' AS source, age_group_harmonised AS age_group, count(*)::DOUBLE AS people
    FROM combined_individuals GROUP BY 2
    UNION ALL
    SELECT 'GSGB', age_group_harmonised, sum(unweighted_n)
    FROM participation_harmonise WHERE group_type = 'age' AND unweighted_n IS NOT NULL GROUP BY 2
)
SELECT *, 100 * people / nullif(sum(people) OVER (PARTITION BY source), 0) AS pct FROM profile
