-- uses: panel_first_records
SELECT
    pidp AS participant_id, wave AS survey_wave, wave_num AS wave_number,
    CASE sex_dv WHEN 1 THEN 'male' WHEN 2 THEN 'female' END AS sex,
    age_dv AS age_years, gor_dv AS region, fimnnet_dv AS net_monthly_income, scghq1_dv AS mental_health_score,
    mhgad AS anxiety_level
FROM panel_first_records
