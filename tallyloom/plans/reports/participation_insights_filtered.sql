-- uses: participation_sheet_clean, feelings_sheet_clean, reasons_sheet_long
WITH lines AS (
    SELECT release_id, row_no, group_type, sex, age_group,
        coalesce(age_group IN ('16 to 24', '18 to 24', '75 plus'), true) AS selected,
        COLUMNS('^pct_.*') * if(max(COLUMNS('^pct_.*')) OVER (PARTITION BY release_id) <= 1.5, 100, 1) AS '\0'
    FROM participation_sheet_clean
),
headlines AS (
    SELECT * FROM lines WHERE group_type = 'all' QUALIFY row_no = min(row_no) OVER (PARTITION BY release_id)
),
feelings AS (
    SELECT feeling_score || ' ' || feeling_label AS feeling,
        COLUMNS('^pct_.*') * if(max(COLUMNS('^pct_.*')) OVER (PARTITION BY release_id) <= 1.5, 100, 1) AS '\0'
    FROM feelings_sheet_clean
),
shares AS (
    SELECT 'pct_all' AS figure, 'all' AS printed, 'all' AS series, pct_all AS pct FROM headlines
    UNION ALL SELECT 'pct_no_lottery', 'all', 'all', pct_no_lottery FROM headlines
    UNION ALL SELECT 'sex', sex, 'all', pct_all FROM lines WHERE selected AND group_type = 'sex'
    UNION ALL SELECT 'age', age_group, 'all', pct_all FROM lines WHERE selected AND group_type = 'age'
    UNION ALL SELECT 'feelings', feeling, 'pct_all_gamblers', pct_all_gamblers FROM feelings
    UNION ALL SELECT 'feelings', feeling, 'pct_excl_lottery_only', pct_excl_lottery_only FROM feelings
    UNION ALL SELECT 'reasons', reason, sex, pct * if(max(pct) OVER (PARTITION BY release_id, sex) <= 1.5, 100, 1)
    FROM reasons_sheet_long
)
SELECT figure AS "extract", trim(regexp_replace(printed, '[\t-\r\x85\pZ]+', ' ', 'g')) AS category, series,
    count(*) AS n, avg(pct) AS value
FROM shares
WHERE pct IS NOT NULL AND category <> ''
GROUP BY ALL
UNION ALL
SELECT 'rows', 'all', 'all', count(*), count(*) FROM lines WHERE selected
