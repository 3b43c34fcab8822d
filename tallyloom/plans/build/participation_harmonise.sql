-- uses: participation_sheet_clean
WITH lines AS (
    SELECT *, try_cast(regexp_extract(age_group, '[0-9]+') AS DOUBLE) AS age FROM participation_sheet_clean
)
SELECT release_id, row_no, group_type, coalesce(sex, 'missing') AS sex_harmonised,
    CASE
        WHEN age IS NULL THEN 'missing' WHEN age < 25 THEN '18–24' WHEN age < 35 THEN '25–34'
        WHEN age < 45 THEN '35–44' WHEN age < 55 THEN '45–54' WHEN age < 65 THEN '55–64' WHEN age < 75 THEN '65–74'
        ELSE '75+'
    END AS age_group_harmonised,
    2023 AS survey_year_harmonised,
    pct_all / if(max(pct_all) OVER same_release > 1.5, 100, 1) AS share_all,
    pct_no_lottery / if(max(pct_no_lottery) OVER same_release > 1.5, 100, 1) AS share_no_lottery,
    unweighted_n
FROM lines
WINDOW same_release AS (PARTITION BY release_id)
