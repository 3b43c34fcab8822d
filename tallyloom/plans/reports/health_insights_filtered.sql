-- uses: health_analysis_ready
SELECT
    if(grouping(sex) = 1, 'all', age_group) AS age_group, if(grouping(sex) = 1, 'all', sex) AS sex, count(*) AS n,
    100 * avg(problem_gambling) AS problem_pct, avg(ghq12_score) AS mean_ghq12,
    100 * avg((ghq12_score >= 4)::INT) AS distress_pct,
    100 * (1 - (count(ghq12_score) + count(pgsi_score) + count(problem_gambling)) / nullif(3 * count(*), 0)) AS missing_pct
FROM health_analysis_ready AS respondents
WHERE respondents.sex IS NOT NULL AND pgsi_3cat IN ('Low risk', 'At-risk gambling')
GROUP BY GROUPING SETS ((respondents.age_group, respondents.sex), ())
HAVING grouping(respondents.sex) = 1 OR respondents.age_group IS NOT NULL
