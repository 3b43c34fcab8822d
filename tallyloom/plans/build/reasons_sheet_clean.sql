WITH lines AS (
    SELECT release_id, row_no, regexp_replace(reason, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS reason,
        try_cast(regexp_extract(
            regexp_replace(COLUMNS('^pct_.*'), '[%*]', '', 'g'),
            '^[\t-\r\x85\pZ]*([+-]?[0-9]+(\.[0-9]+)?)[\t-\r\x85\pZ]*$', 1
        ) AS DOUBLE) AS '\0'
    FROM sheet_reasons
    WHERE reason NOT ILIKE '%base%' AND reason NOT ILIKE '%weighted%'
)
SELECT * FROM lines WHERE coalesce(pct_all, pct_male, pct_female) IS NOT NULL
