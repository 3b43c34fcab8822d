-- uses: health_model_ready
SELECT dimension, category, status, count(*) AS n,
    (sum(count(*)) OVER (PARTITION BY dimension, category))::BIGINT AS category_n, 100 * n / category_n AS pct
FROM (
    SELECT sex_clean AS sex, age16g5_clean AS age_group, if(pgsisc >= 8, 'Problem gambling', 'Not problem gambling') AS status
    FROM health_model_ready
    WHERE coalesce(probgam NOT IN (-9, -8, -1), true) AND pgsisc NOT IN (-9, -8, -1)
) UNPIVOT (category FOR dimension IN (sex, age_group))
GROUP BY dimension, category, status
