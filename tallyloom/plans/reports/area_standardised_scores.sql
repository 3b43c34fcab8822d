-- uses: panel_first_records
SELECT pidp, wave, psu, scghq1_dv AS score, count(*) OVER area AS area_n, avg(scghq1_dv) OVER area AS area_mean,
    scghq1_dv - avg(scghq1_dv) OVER area AS centred,
    CASE
        WHEN min(scghq1_dv) OVER area < max(scghq1_dv) OVER area
        THEN (scghq1_dv - avg(scghq1_dv) OVER area) / stddev_samp(scghq1_dv) OVER area
    END AS z
FROM panel_first_records
WHERE scghq1_dv NOT IN (-9, -8, -7, -2, -1)
WINDOW area AS (PARTITION BY psu)
