WITH numbers AS (
    SELECT seriala,
        try_cast(regexp_extract(
            COLUMNS('^(ghq|pgsi).*'), '^[\t-\r\x85\pZ]*([+-]?[0-9]+(\.[0-9]+)?)[\t-\r\x85\pZ]*$', 1
        ) AS DOUBLE)
            AS '\0'
    FROM health_item_export
), items AS (
    SELECT seriala, list_value(*COLUMNS('^ghq')) AS ghq, list_value(*COLUMNS('^pgsi')) AS pgsi FROM numbers
), scores AS (
    SELECT seriala,
        list_sum([item FOR item IN ghq IF item NOT IN (-9, -8, -1)]) AS ghq12_score,
        list_sum([item FOR item IN pgsi IF item NOT IN (-9, -8, -1)]) AS pgsi_score
    FROM items
)
SELECT *, (ghq12_score >= 4)::INT AS ghq12_distress, (pgsi_score >= 8)::INT AS problem_gambling,
    CASE
        WHEN pgsi_score <= 0 THEN 'Non-problem gambler' WHEN pgsi_score BETWEEN 1 AND 2 THEN 'Low-risk gambler'
        WHEN pgsi_score BETWEEN 3 AND 7 THEN 'Moderate-risk gambler' WHEN pgsi_score >= 8 THEN 'Problem gambler'
    END AS pgsi_category
FROM scores
