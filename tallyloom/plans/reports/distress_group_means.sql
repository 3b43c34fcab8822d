-- uses: health_harmonise
SELECT dimension, category, count(*) AS n, 100 * count(*) FILTER (score >= 4) / count(*) AS distressed_pct,
    avg(score) AS mean, stddev_samp(score) AS sd, mean - 1.96 * sd / sqrt(n) AS ci_low,
    mean + 1.96 * sd / sqrt(n) AS ci_high
FROM (
    SELECT ghq12_score AS score, sex_harmonised AS sex, age_group_harmonised AS age,
        income_quintile_harmonised AS income, pgsi_3cat AS risk
    FROM health_harmonise
) UNPIVOT (category FOR dimension IN (sex, age, income, risk))
WHERE score IS NOT NULL AND category <> 'missing'
GROUP BY dimension, category
