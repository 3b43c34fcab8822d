-- uses: panel_records
WITH records AS (
    SELECT DISTINCT wave, record_no, date_trunc('month', interviewed_at)::DATE AS interview_month,
        if(scghq1_dv IN (-9, -8, -7, -2, -1), NULL, scghq1_dv) AS score
    FROM panel_records
    WHERE interviewed_at IS NOT NULL
)
SELECT wave, interview_month, count(*) AS n_records, count(score) AS n_scored, avg(score) AS mean,
    mean - 1.96 * stddev_samp(score) / sqrt(n_scored) AS ci_low, mean + 1.96 * stddev_samp(score) / sqrt(n_scored) AS ci_high
FROM records
GROUP BY wave, interview_month
