-- uses: panel_first_records
SELECT waves, count(*) AS n_people, 100 * count(*) / sum(count(*)) OVER () AS pct, waves = 'KLN' AS balanced
FROM (SELECT string_agg(wave, '' ORDER BY wave) AS waves FROM panel_first_records GROUP BY pidp)
GROUP BY waves
