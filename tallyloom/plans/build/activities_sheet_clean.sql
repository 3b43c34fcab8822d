WITH lines AS (
    SELECT release_id, row_no, regexp_replace(activity, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS activity,
        try_cast(regexp_extract(
            regexp_replace(COLUMNS('^pct_.*'), '[%*]', '', 'g'),
            '^[\t-\r\x85\pZ]*([+-]?[0-9]+(\.[0-9]+)?)[\t-\r\x85\pZ]*$', 1
        ) AS DOUBLE) AS '\0'
    FROM sheet_activities
    WHERE activity NOT ILIKE '%base%' AND activity NOT ILIKE '%table a.11%'
)
SELECT *, 2023 AS survey_year FROM lines WHERE coalesce(pct_all, pct_male, pct_female) IS NOT NULL
