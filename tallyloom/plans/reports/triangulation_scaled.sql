-- uses: triangulation_table
WITH rolled_up AS (
    SELECT sex, age_group, coalesce(sum(n_hse), 0)::BIGINT AS n_hse, coalesce(sum(n_ukhls), 0)::BIGINT AS n_ukhls,
        avg(gsgb_pct_all_mean) AS participation, avg(ghq12_mean) AS ghq, avg(anxiety_mean) AS anxiety
    FROM triangulation_table GROUP BY sex, age_group
)
SELECT *,
    CASE
        WHEN count(COLUMNS('participation|ghq|anxiety')) OVER () < 2 THEN COLUMNS('participation|ghq|anxiety')
        ELSE (COLUMNS('participation|ghq|anxiety') - min(COLUMNS('participation|ghq|anxiety')) OVER ()) / nullif(
            max(COLUMNS('participation|ghq|anxiety')) OVER () - min(COLUMNS('participation|ghq|anxiety')) OVER (), 0
        )
    END AS '\0_scaled'
FROM rolled_up
