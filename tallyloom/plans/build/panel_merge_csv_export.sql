-- uses: panel_records
SELECT pidp, sex_dv AS sex, age_dv AS age, gor_dv AS region, NULL::DOUBLE AS pgsi, scghq1_dv AS ghq12, lower(wave) AS wave
FROM panel_records
