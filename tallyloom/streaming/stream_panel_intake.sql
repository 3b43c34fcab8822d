-- uses: panel_first_records
SELECT pidp, string_agg(wave, '' ORDER BY wave) AS waves, waves = 'KLN' AS balanced,
    max(score) FILTER (wave = 'K') AS score_k, max(score) FILTER (wave = 'L') AS score_l,
    max(score) FILTER (wave = 'N') AS score_n
FROM (SELECT pidp, wave, if(scghq1_dv IN (-9, -8, -7, -2, -1), NULL, scghq1_dv) AS score FROM panel_first_records)
GROUP BY pidp
