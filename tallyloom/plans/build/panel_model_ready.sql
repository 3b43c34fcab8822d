-- uses: panel_standardise
WITH coded AS (
    SELECT pidp, wave, wave_num, record_no, sex_dv, gov_region, country,
        COLUMNS(* EXCLUDE (pidp, wave, wave_num, record_no, sex_dv, gov_region, country)) AS 'raw_\0'
    FROM panel_standardise
), labelled AS (
    SELECT pidp, wave, wave_num, record_no, sex_dv, gov_region, country,
        CASE WHEN COLUMNS('^raw_(.*)') NOT IN (-9, -8, -7, -2, -1) THEN COLUMNS('^raw_(.*)') END AS '\1',
        CASE
            WHEN NOT bool_or(COLUMNS('^raw_(.*)') IN (-9, -8, -7, -2, -1)) OVER (PARTITION BY wave) THEN NULL
            WHEN COLUMNS('^raw_(.*)') = -9 THEN 'missing'
            WHEN COLUMNS('^raw_(.*)') = -8 THEN 'inapplicable'
            WHEN COLUMNS('^raw_(.*)') = -7 THEN 'proxy/partial'
            WHEN COLUMNS('^raw_(.*)') = -2 THEN 'refusal'
            WHEN COLUMNS('^raw_(.*)') = -1 THEN 'don''t know'
            WHEN COLUMNS('^raw_(.*)') IS NOT NULL THEN 'observed'
        END AS '\1_label'
    FROM coded
)
SELECT
    pidp, wave, wave_num, record_no, hrpid, hrpid_label, ppid, ppid_label, ind5mus_xw, ind5mus_xw_label,
    indinui_lw, indinui_lw_label, intdaty_dv, intdaty_dv_label, age_dv, age_dv_label, sex_dv, gov_region,
    country, urban_dv, urban_dv_label, hhtype_dv, hhtype_dv_label, hhsize, hhsize_label, ethn_dv, ethn_dv_label,
    anxiety_raw, anxiety_raw_label, jbft_dv, jbft_dv_label, jbnssec_dv, jbnssec_dv_label, jbhrs, jbhrs_label,
    fimnnet_dv, fimnnet_dv_label, sf12pcs_dv, sf12pcs_dv_label, scghq1_dv, scghq1_dv_label, nchild_dv,
    nchild_dv_label
FROM labelled
