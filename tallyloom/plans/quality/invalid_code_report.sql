-- uses: panel_records
WITH cells AS (
    SELECT 'panel_wave_' || lower(wave) AS table_name, variable, bad_value
    FROM (SELECT wave, sex_dv::DOUBLE AS sex_dv, gor_dv::DOUBLE AS gor_dv FROM panel_records)
    UNPIVOT (bad_value FOR variable IN (sex_dv, gor_dv))
    WHERE bad_value NOT IN (-9, -8, -7, -2, -1)
    UNION ALL
    SELECT 'health_survey', variable, bad_value
    FROM (SELECT COLUMNS(* EXCLUDE (seriala, hseyr, bmi))::DOUBLE AS '\0' FROM health_survey)
    UNPIVOT (bad_value FOR variable IN (COLUMNS(*)))
    WHERE bad_value NOT IN (-9, -8, -1) AND NOT isnan(bad_value) AND NOT (variable = 'nssec8' AND bad_value = 99)
), ranges(variable, lowest, highest) AS (
    VALUES ('sex_dv', 1, 2), ('gor_dv', 1, 12), ('sex', 1, 2), ('age16g5', 1, 15), ('origin2', 1, 5), ('hhinc3', 1, 3),
        ('nssec8', 1, 8), ('probgam', 0, 1), ('onlinegam', 0, 1), ('ghq12scr', 0, 12), ('pgsisc', 0, 27)
)
SELECT table_name, variable, bad_value, count(*) AS n
FROM cells JOIN ranges USING (variable)
WHERE bad_value NOT BETWEEN lowest AND highest OR bad_value <> floor(bad_value)
GROUP BY ALL
