-- uses: health_analysis_ready
SELECT dimension, category, count(*) AS n, count(*) FILTER (ghq12_score < 4) AS low_n,
    count(*) FILTER (ghq12_score >= 4 AND ghq12_score < 8) AS moderate_n, count(*) FILTER (ghq12_score >= 8) AS high_n,
    100 * (moderate_n + high_n) / n AS distress_pct
FROM (SELECT ghq12_score, pgsi_3cat, age_group FROM health_analysis_ready WHERE age_group IS DISTINCT FROM '16–19')
UNPIVOT (category FOR dimension IN (pgsi_3cat, age_group))
GROUP BY dimension, category
