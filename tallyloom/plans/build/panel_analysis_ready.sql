-- uses: panel_balanced_records
SELECT
    pidp AS participant_id, wave AS survey_wave, wave_num AS wave_number,
    hrpid AS household_reference_id, ppid AS household_parent_id,
    ind5mus_xw AS individual_crosssectional_weight, indinui_lw AS individual_longitudinal_weight,
    intdaty_dv AS interview_year, age_dv AS age_years, sex_dv AS sex, gov_region AS region, country,
    urban_dv AS urban_status, hhtype_dv AS household_type, hhsize AS household_size, ethn_dv AS ethnicity,
    anxiety_raw AS anxiety_level, jbft_dv AS employment_status, jbnssec_dv AS job_social_class,
    jbhrs AS hours_worked_weekly, fimnnet_dv AS net_monthly_income, sf12pcs_dv AS physical_health_score,
    scghq1_dv AS mental_health_score, nchild_dv AS num_children
FROM panel_balanced_records
