-- uses: health_harmonise, panel_harmonise
WITH scores AS (
    SELECT 'HSE' AS dataset, participant_id, '' AS wave, sex_harmonised, age_group_harmonised, ghq12_score AS mh_raw
    FROM health_harmonise
    UNION ALL
    SELECT 'UKHLS', participant_id, survey_wave, sex_harmonised, age_group_harmonised, mental_health_score
    FROM panel_harmonise
)
SELECT *,
    CASE
        WHEN min(mh_raw) OVER same_source < max(mh_raw) OVER same_source
        THEN (mh_raw - avg(mh_raw) OVER same_source) / stddev_samp(mh_raw) OVER same_source
    END AS mh_z
FROM scores
WHERE mh_raw IS NOT NULL AND sex_harmonised <> 'missing'
WINDOW same_source AS (PARTITION BY dataset)
