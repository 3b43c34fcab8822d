WITH raw AS (
    SELECT * REPLACE (
        if(isnan(ghq12scr), NULL, ghq12scr) AS ghq12scr, if(isnan(pgsisc), NULL, pgsisc) AS pgsisc,
        if(isnan(bmi), NULL, bmi) AS bmi
    )
    FROM health_survey
), labelled AS (
    SELECT *,
        CASE COLUMNS(* EXCLUDE (seriala, hseyr))
            WHEN -9 THEN 'refused' WHEN -8 THEN 'don''t know' WHEN -1 THEN 'not applicable' ELSE 'observed'
        END AS '\0_label'
    FROM raw
)
SELECT
    seriala, hseyr,
    sex, CASE sex WHEN 1 THEN 'male' WHEN 2 THEN 'female' END AS sex_clean, sex_label,
    age16g5,
    CASE WHEN age16g5 > 0 THEN [
        '16–19', '20–24', '25–29', '30–34', '35–39', '40–44', '45–49', '50–54', '55–59', '60–64', '65–69', '70–74',
        '75–79', '80–84', '85+'
    ][age16g5] END AS age16g5_clean,
    age16g5_label,
    origin2, CASE WHEN origin2 > 0 THEN ['White', 'Mixed', 'Asian', 'Black', 'Other'][origin2] END AS origin2_clean,
    origin2_label,
    hhinc3, CASE WHEN hhinc3 > 0 THEN ['low', 'medium', 'high'][hhinc3] END AS hhinc3_clean, hhinc3_label,
    nssec8,
    CASE WHEN nssec8 = 99 THEN 'other' WHEN nssec8 > 0 THEN [
        'higher_managerial', 'lower_managerial', 'intermediate', 'small_employers', 'lower_supervisory',
        'semi_routine', 'routine', 'never_worked'
    ][nssec8] END AS nssec8_clean,
    nssec8_label,
    ghq12scr, CASE WHEN ghq12scr_label = 'observed' THEN ghq12scr END AS ghq12scr_clean, ghq12scr_label,
    pgsisc, CASE WHEN pgsisc_label = 'observed' THEN pgsisc END AS pgsisc_clean, pgsisc_label,
    probgam, CASE probgam WHEN 0 THEN 'not_problem_gambler' WHEN 1 THEN 'problem_gambler' END AS probgam_clean,
    probgam_label,
    onlinegam, CASE onlinegam WHEN 0 THEN 'no' WHEN 1 THEN 'yes' END AS onlinegam_clean, onlinegam_label,
    bmi, CASE WHEN bmi_label = 'observed' THEN bmi END AS bmi_clean, bmi_label,
    CASE
        WHEN pgsisc = 0 THEN 'No risk' WHEN pgsisc BETWEEN 1 AND 2 THEN 'Low risk'
        WHEN pgsisc BETWEEN 3 AND 7 THEN 'Moderate risk' WHEN pgsisc >= 8 THEN 'Problem gambling'
    END AS pgsi_category,
    (pgsisc_clean >= 8)::INT AS problem_gambling
FROM labelled
