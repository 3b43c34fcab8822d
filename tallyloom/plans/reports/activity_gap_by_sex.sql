-- uses: activities_sheet_clean
WITH scaled AS (
    SELECT trim(regexp_replace(activity, '[\t-\r\x85\pZ]+', ' ', 'g')) AS activity,
        COLUMNS('^pct_(.*)') * if(max(COLUMNS('^pct_(.*)')) OVER (PARTITION BY release_id) <= 1.5, 100, 1) AS '\1_pct'
    FROM activities_sheet_clean
)
SELECT activity, count(*) AS n_lines, avg(all_pct) AS all_pct, avg(male_pct) AS male_pct,
    avg(female_pct) AS female_pct, avg(male_pct - female_pct) AS gap_pct
FROM scaled
GROUP BY activity
