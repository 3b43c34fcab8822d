-- uses: employment_sample
SELECT employment, income_quintile, count(*) AS n, count(DISTINCT participant_id) AS n_people,
    avg(mental_health_score) AS mean, median(mental_health_score) AS median
FROM employment_sample
GROUP BY ALL
