-- uses: participation_sheet_clean, activities_sheet_clean, reasons_sheet_long, feelings_sheet_clean
WITH lines AS (
    SELECT 'participation' AS sheet, *, [pct_all, pct_no_lottery] AS shares FROM participation_sheet_clean
    UNION ALL BY NAME
    SELECT 'activities' AS sheet, *, [pct_all, pct_male, pct_female] AS shares FROM activities_sheet_clean
    UNION ALL BY NAME
    SELECT 'reasons' AS sheet, *, [pct] AS shares FROM reasons_sheet_long
    UNION ALL BY NAME
    SELECT 'feelings' AS sheet, *, [pct_all_gamblers, pct_excl_lottery_only] AS shares FROM feelings_sheet_clean
), variants AS (
    SELECT sheet, release_id, count(*) AS n_distinct FROM (SELECT DISTINCT * EXCLUDE (row_no) FROM lines) GROUP BY ALL
)
SELECT sheet, release_id, count(*) AS n_rows,
    sum(len(shares) - list_count(shares))::BIGINT AS n_missing,
    sum(len([share FOR share IN shares IF share < 0 OR share > 1]))::BIGINT AS n_out_of_range,
    count(*) - any_value(n_distinct) AS n_repeated,
    n_out_of_range = 0 AND n_repeated = 0 AS passed
FROM lines JOIN variants USING (sheet, release_id)
GROUP BY sheet, release_id
