-- The three raw waves under one set of names, with NaN as null.
WITH waves AS (
    SELECT 'K' AS wave, 11 AS wave_num, pidp, record_no, interviewed_at, COLUMNS('^k_(.*)') AS '\1' FROM panel_wave_k
    UNION ALL BY NAME
    SELECT 'L' AS wave, 12 AS wave_num, pidp, record_no, interviewed_at, COLUMNS('^l_(.*)') AS '\1' FROM panel_wave_l
    UNION ALL BY NAME
    SELECT 'N' AS wave, 14 AS wave_num, pidp, record_no, interviewed_at, COLUMNS('^n_(.*)') AS '\1' FROM panel_wave_n
)
SELECT * REPLACE (
    if(isnan(ind5mus_xw), NULL, ind5mus_xw) AS ind5mus_xw,
    if(isnan(indinui_lw), NULL, indinui_lw) AS indinui_lw,
    if(isnan(jbhrs), NULL, jbhrs) AS jbhrs,
    if(isnan(fimnnet_dv), NULL, fimnnet_dv) AS fimnnet_dv,
    if(isnan(sf12pcs_dv), NULL, sf12pcs_dv) AS sf12pcs_dv,
    if(isnan(scghq1_dv), NULL, scghq1_dv) AS scghq1_dv
)
FROM waves
