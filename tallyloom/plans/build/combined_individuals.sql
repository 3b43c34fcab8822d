-- uses: health_harmonise, panel_harmonise
SELECT age_group_harmonised, dataset, dataset || '_' || participant_id AS global_id, income_quintile_harmonised,
    participant_id, sex_harmonised, survey_year_harmonised
FROM (
    SELECT 'HSE' AS dataset, * FROM health_harmonise
    UNION ALL BY NAME
    SELECT 'UKHLS' AS dataset, * FROM panel_harmonise
)
