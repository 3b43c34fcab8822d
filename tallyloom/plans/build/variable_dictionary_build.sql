WITH named AS (
    SELECT *, lower(regexp_replace(var_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS name
    FROM variable_dictionary
), tidied AS (
    SELECT * EXCLUDE (name), regexp_replace(name, '[/\- \r\n]', '_', 'g') AS snake_name,
        regexp_matches(name, '^pct|percent|_pct$') AS is_percentage
    FROM named
)
SELECT *,
    EXISTS (
        SELECT 1 FROM tidied AS earlier
        WHERE earlier.source_name = tidied.source_name AND earlier.snake_name = tidied.snake_name
            AND earlier.column_no < tidied.column_no
    ) AS name_clash
FROM tidied
