-- uses: reasons_sheet_clean
WITH scaled AS (
    SELECT release_id, row_no, reason,
        pct_male * if(max(pct_male) OVER same_release <= 1.5, 100, 1) AS male_pct,
        pct_female * if(max(pct_female) OVER same_release <= 1.5, 100, 1) AS female_pct
    FROM reasons_sheet_clean
    WINDOW same_release AS (PARTITION BY release_id)
), averaged AS (
    SELECT *, list_avg([male_pct, female_pct]) AS average_pct FROM scaled WHERE average_pct IS NOT NULL
)
SELECT release_id,
    (row_number() OVER (PARTITION BY release_id ORDER BY round(average_pct, 6) DESC, row_no))::INT AS reason_rank,
    row_no, reason, male_pct, female_pct, average_pct
FROM averaged
QUALIFY reason_rank <= 12
