WITH named AS (
    SELECT source_name, lower(regexp_replace(var_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS name
    FROM variable_dictionary
    WHERE source_name IN ('K', 'L', 'N', 'health')
)
SELECT
    if(source_name <> 'health' AND starts_with(name, lower(source_name) || '_'), name[3:], name) AS variable,
    bool_or(source_name = 'K') AS in_k, bool_or(source_name = 'L') AS in_l, bool_or(source_name = 'N') AS in_n,
    bool_or(source_name = 'health') AS in_health,
    count(DISTINCT source_name) FILTER (source_name <> 'health') = 3 AS in_all_waves
FROM named
GROUP BY 1
