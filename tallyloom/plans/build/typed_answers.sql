-- The item export's typed cells, trimmed and read.
WITH cells AS (
    SELECT seriala,
        regexp_replace(
            COLUMNS(['sex', 'age_text', 'onlinegam', 'wt_int', 'remarks']), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'
        ) AS '\0'
    FROM health_item_export
)
SELECT seriala, remarks,
    CASE
        WHEN lower(sex) IN ('1', 'male', 'm') THEN 'male' WHEN lower(sex) IN ('2', 'female', 'f') THEN 'female'
        ELSE 'missing'
    END AS sex_clean,
    try_cast(regexp_extract(age_text, '[0-9]+') AS DOUBLE) AS age,
    CASE
        WHEN age IS NULL THEN 'missing' WHEN age < 25 THEN '18–24' WHEN age < 35 THEN '25–34'
        WHEN age < 45 THEN '35–44' WHEN age < 55 THEN '45–54' WHEN age < 65 THEN '55–64' WHEN age < 75 THEN '65–74'
        ELSE '75+'
    END AS age_band,
    CASE
        WHEN lower(onlinegam) IN ('yes', 'y', 'true', 'distressed') THEN 1
        WHEN lower(onlinegam) IN ('no', 'n', 'false', 'not distressed') THEN 0
        WHEN regexp_full_match(onlinegam, '[+-]?[0-9]+(\.[0-9]+)?') THEN try_cast(onlinegam AS DOUBLE)
    END AS online_flag,
    CASE WHEN regexp_full_match(wt_int, '[+-]?[0-9]+(\.[0-9]+)?') THEN try_cast(wt_int AS DOUBLE) END AS weight
FROM cells
