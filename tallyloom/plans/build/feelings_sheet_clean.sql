SELECT release_id, row_no,
    try_cast(regexp_extract(feeling, '[0-9]+') AS INT) AS feeling_score,
    regexp_extract(feeling, '(?s)\((.*)\)', 1) AS feeling_label,
    try_cast(regexp_extract(pct_all, '^[\t-\r\x85\pZ]*([+-]?[0-9]+(\.[0-9]+)?)[\t-\r\x85\pZ]*$', 1) AS DOUBLE)
        AS pct_all_gamblers,
    try_cast(regexp_extract(pct_excl_lottery, '^[\t-\r\x85\pZ]*([+-]?[0-9]+(\.[0-9]+)?)[\t-\r\x85\pZ]*$', 1) AS DOUBLE)
        AS pct_excl_lottery_only,
    2023 AS survey_year
FROM sheet_feelings
WHERE regexp_matches(feeling, '^[\t-\r\x85\pZ]*[0-9]')
