WITH folded AS (
    SELECT seriala,
        lower(regexp_replace(COLUMNS(* EXCLUDE (seriala)), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS '\0'
    FROM health_item_export
),
answers AS (
    SELECT seriala,
        CASE WHEN COLUMNS(* EXCLUDE (seriala)) NOT IN (
            '', 'na', 'n/a', '-', '--', 'none', 'null', 'nan', 'don''t know', 'dont know', 'refused', 'dk'
        ) THEN COLUMNS(* EXCLUDE (seriala)) END AS '\0'
    FROM folded
)
SELECT seriala, wt_int, * EXCLUDE (seriala, wt_int) FROM answers
