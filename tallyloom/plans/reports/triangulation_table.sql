-- uses: health_harmonise, panel_harmonise, participation_harmonise
WITH health AS (
    SELECT sex_harmonised AS sex, age_group_harmonised AS age_group, income_quintile_harmonised AS income_quintile,
        count(*) AS n_hse, avg(pgsi_score) AS pgsi_mean, avg(ghq12_score) AS ghq12_mean,
        avg(problem_gambling) AS problem_rate
    FROM health_harmonise GROUP BY ALL
), panel AS (
    SELECT sex_harmonised AS sex, age_group_harmonised AS age_group, income_quintile_harmonised AS income_quintile,
        count(*) AS n_ukhls, avg(anxiety_level) AS anxiety_mean, avg(mental_health_score) AS mh_score_mean
    FROM panel_harmonise GROUP BY ALL
), published AS (
    SELECT sex_harmonised AS sex, age_group_harmonised AS age_group, count(*) AS gsgb_rows,
        avg(share_all) AS gsgb_pct_all_mean, avg(share_no_lottery) AS gsgb_pct_nolot_mean
    FROM participation_harmonise
    WHERE group_type = if(EXISTS (SELECT 1 FROM participation_harmonise WHERE group_type = 'sex_age'), 'sex_age', 'age')
    GROUP BY ALL
), cells AS (
    SELECT * FROM health FULL JOIN panel USING (sex, age_group, income_quintile)
)
SELECT *,
    concat_ws(
        ' • ',
        CASE WHEN gsgb_pct_all_mean > median(gsgb_pct_all_mean) OVER () THEN 'Higher GSGB participation' END,
        CASE WHEN ghq12_mean > median(ghq12_mean) OVER () THEN 'Higher HSE GHQ-12' END,
        CASE WHEN anxiety_mean > median(anxiety_mean) OVER () THEN 'Higher UKHLS anxiety' END,
        CASE WHEN problem_rate > median(problem_rate) OVER () THEN '↑ problem-gambling rate' END
    ) AS notes
FROM cells LEFT JOIN published USING (sex, age_group)
WHERE age_group <> 'missing'
