-- uses: panel_balanced_records
WITH labels AS (
    SELECT
        hrpid_label AS household_reference_id, ppid_label AS household_parent_id,
        ind5mus_xw_label AS individual_crosssectional_weight, indinui_lw_label AS individual_longitudinal_weight,
        intdaty_dv_label AS interview_year, age_dv_label AS age_years, urban_dv_label AS urban_status,
        hhtype_dv_label AS household_type, hhsize_label AS household_size, ethn_dv_label AS ethnicity,
        anxiety_raw_label AS anxiety_level, jbft_dv_label AS employment_status, jbnssec_dv_label AS job_social_class,
        jbhrs_label AS hours_worked_weekly, fimnnet_dv_label AS net_monthly_income,
        sf12pcs_dv_label AS physical_health_score, scghq1_dv_label AS mental_health_score,
        nchild_dv_label AS num_children
    FROM panel_balanced_records
)
SELECT variable, coalesce(reason, 'NA') AS label, count(*) AS n, 100 * count(*) / (SELECT count(*) FROM labels) AS pct
FROM labels UNPIVOT INCLUDE NULLS (reason FOR variable IN (COLUMNS(*)))
GROUP BY 1, 2
