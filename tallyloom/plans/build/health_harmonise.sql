-- uses: health_model_ready
SELECT
    seriala AS participant_id, coalesce(sex_clean, 'missing') AS sex_harmonised,
    CASE
        WHEN age16g5 IN (1, 2) THEN '18–24' WHEN age16g5 IN (3, 4) THEN '25–34' WHEN age16g5 IN (5, 6) THEN '35–44'
        WHEN age16g5 IN (7, 8) THEN '45–54' WHEN age16g5 IN (9, 10) THEN '55–64' WHEN age16g5 IN (11, 12) THEN '65–74'
        WHEN age16g5 IN (13, 14, 15) THEN '75+' ELSE 'missing'
    END AS age_group_harmonised,
    hseyr AS survey_year_harmonised,
    CASE hhinc3 WHEN 1 THEN '1' WHEN 2 THEN '3' WHEN 3 THEN '5' ELSE 'missing' END AS income_quintile_harmonised,
    CASE
        WHEN pgsisc = 0 THEN 'No risk' WHEN pgsisc BETWEEN 1 AND 2 THEN 'Low risk'
        WHEN pgsisc BETWEEN 3 AND 7 OR pgsisc >= 8 THEN 'At-risk gambling' ELSE 'missing'
    END AS pgsi_3cat,
    nssec8_clean AS social_class, ghq12scr_clean AS ghq12_score, pgsisc_clean AS pgsi_score, problem_gambling
FROM health_model_ready
