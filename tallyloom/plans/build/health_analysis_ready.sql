-- uses: health_model_ready
SELECT
    seriala AS participant_id, hseyr AS survey_year, sex_clean AS sex, sex_label,
    age16g5_clean AS age_group, age16g5_label AS age_group_label,
    origin2_clean AS ethnicity, origin2_label AS ethnicity_label,
    hhinc3_clean AS income_group, hhinc3_label AS income_group_label,
    nssec8_clean AS social_class, nssec8_label AS social_class_label,
    ghq12scr_clean AS ghq12_score, ghq12scr_label AS ghq12_label,
    pgsisc_clean AS pgsi_score, pgsi_category, pgsisc_label AS pgsi_code_label,
    problem_gambling, probgam_label AS problem_gambling_label,
    onlinegam_clean AS online_gambling, onlinegam_label AS online_gambling_label, bmi_clean AS bmi, bmi_label,
    CASE WHEN pgsi_category IN ('Moderate risk', 'Problem gambling') THEN 'At-risk gambling' ELSE pgsi_category END
        AS pgsi_3cat
FROM health_model_ready
