WITH counts AS (
    SELECT code::INT AS age_order, count(*) FILTER (sex = 1) AS male_n, count(*) FILTER (sex = 2) AS female_n
    FROM range(1, 16) AS codes(code) LEFT JOIN health_survey ON age16g5 = code
    GROUP BY code
)
SELECT age_order,
    CASE age_order WHEN 1 THEN '16–19' WHEN 15 THEN '85+' ELSE (5 * age_order + 10) || '–' || (5 * age_order + 14) END
        AS age_group,
    male_n, 100 * male_n / nullif(male_n + female_n, 0) AS male_pct,
    female_n, 100 * female_n / nullif(male_n + female_n, 0) AS female_pct,
    male_n + female_n AS total_n
FROM counts
