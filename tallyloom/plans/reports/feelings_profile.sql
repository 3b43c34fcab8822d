-- uses: feelings_sheet_clean
WITH scaled AS (
    SELECT feeling_score,
        COLUMNS('^pct_.*') * if(max(COLUMNS('^pct_.*')) OVER (PARTITION BY release_id) <= 1.5, 100, 1) AS '\0'
    FROM feelings_sheet_clean
),
labels AS (
    SELECT feeling_score, trim(regexp_replace(feeling_label, '[\t-\r\x85\pZ]+', ' ', 'g')) AS printed
    FROM feelings_sheet_clean
    WHERE printed <> ''
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY feeling_score ORDER BY count(*) DESC, printed) = 1
)
SELECT feeling_score, printed AS feeling_label, count(*) AS n_lines, avg(pct_all_gamblers) AS all_gamblers_pct,
    avg(pct_excl_lottery_only) AS excl_lottery_pct
FROM scaled LEFT JOIN labels USING (feeling_score)
WHERE feeling_score IS NOT NULL
GROUP BY 1, 2
