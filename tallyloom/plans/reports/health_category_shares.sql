-- uses: health_model_ready
WITH answers AS (
    SELECT unnest([
        {'variable': 'sex', 'category': sex_clean, 'place': sex},
        {'variable': 'age_group', 'category': age16g5_clean, 'place': age16g5},
        {'variable': 'ethnicity', 'category': origin2_clean, 'place': origin2},
        {'variable': 'income_group', 'category': hhinc3_clean, 'place': hhinc3},
        {'variable': 'social_class', 'category': nssec8_clean, 'place': least(nssec8, 9)},
        {'variable': 'online_gambling', 'category': onlinegam_clean, 'place': onlinegam + 1},
        {
            'variable': 'pgsi_category', 'category': pgsi_category,
            'place': 1 + (pgsisc >= 1)::INT + (pgsisc >= 3)::INT + (pgsisc >= 8)::INT
        }
    ], recursive := true)
    FROM health_model_ready
)
SELECT variable, category, place AS category_order, count(*) AS n,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY variable) AS pct
FROM answers
WHERE category IS NOT NULL
GROUP BY variable, category, place
