-- uses: panel_records
SELECT
    pidp, wave, wave_num, record_no, hrpid, ppid, ind5mus_xw, indinui_lw, intdaty_dv, age_dv,
    CASE sex_dv WHEN 1 THEN 'male' WHEN 2 THEN 'female' END AS sex_dv,
    CASE WHEN gor_dv BETWEEN 1 AND 12 THEN [
        'North East', 'North West', 'Yorkshire & Humber', 'East Midlands', 'West Midlands', 'East of England',
        'London', 'South East', 'South West', 'Wales', 'Scotland', 'Northern Ireland'
    ][gor_dv] END AS gov_region,
    CASE WHEN gor_dv BETWEEN 1 AND 9 THEN 'England' ELSE gov_region END AS country,
    urban_dv, hhtype_dv, hhsize, ethn_dv,
    CASE WHEN wave = 'N' THEN mhgad ELSE mhealthtyp1 END AS anxiety_raw,
    jbft_dv, jbnssec_dv, jbhrs, fimnnet_dv, sf12pcs_dv, scghq1_dv, nchild_dv
FROM panel_records
