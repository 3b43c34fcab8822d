-- uses: health_harmonise
WITH respondents AS (
    SELECT * FROM health_harmonise WHERE pgsi_3cat <> 'missing' AND social_class IS NOT NULL
), levels AS (
    SELECT
        list_sort(list(DISTINCT sex_harmonised))[2:] AS sexes, list_sort(list(DISTINCT age_group_harmonised))[2:] AS ages,
        list_sort(list(DISTINCT income_quintile_harmonised))[2:] AS incomes,
        list_sort(list(DISTINCT social_class))[2:] AS classes
    FROM respondents
)
SELECT participant_id, (pgsi_score > 0)::INT AS label,
    [(level = sex_harmonised)::INT FOR level IN sexes] || [(level = age_group_harmonised)::INT FOR level IN ages]
        || [(level = income_quintile_harmonised)::INT FOR level IN incomes]
        || [(level = social_class)::INT FOR level IN classes] AS features
FROM respondents, levels
