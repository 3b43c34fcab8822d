-- uses: panel_analysis_ready
-- One row per interview and analytic variable, nulls included.
SELECT participant_id, survey_wave, variable, value
FROM (
    SELECT participant_id, survey_wave,
        COLUMNS([
            'age_years', 'urban_status', 'household_type', 'household_size', 'ethnicity', 'anxiety_level',
            'employment_status', 'job_social_class', 'hours_worked_weekly', 'net_monthly_income',
            'physical_health_score', 'mental_health_score', 'num_children'
        ])::DOUBLE AS '\0'
    FROM panel_analysis_ready
) UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS(* EXCLUDE (participant_id, survey_wave))))
