-- uses: health_analysis_ready, panel_analysis_ready
WITH scores(histogram, score) AS (
    SELECT 'ghq_unit', ghq12_score FROM health_analysis_ready
    UNION ALL SELECT unnest(['mental_width5', 'mental_auto']), mental_health_score FROM panel_analysis_ready
), figures AS (
    SELECT histogram, min(score) AS lowest, max(score) AS highest, count(*) AS n,
        quantile_cont(score, 0.75) - quantile_cont(score, 0.25) AS iqr
    FROM scores WHERE score IS NOT NULL GROUP BY histogram
), layouts(histogram, first_edge, last_edge, k) AS (
    SELECT histogram, floor(lowest) - 0.5, ceil(highest) + 0.5, ceil(highest) - floor(lowest) + 1
    FROM figures WHERE histogram = 'ghq_unit'
    UNION ALL
    SELECT histogram, 0, 5 * greatest(ceil(highest / 5), 1), greatest(ceil(highest / 5), 1)
    FROM figures WHERE histogram = 'mental_width5'
    UNION ALL
    SELECT histogram, lowest - if(lowest = highest, 0.5, 0), highest + if(lowest = highest, 0.5, 0),
        if(iqr = 0, 20, least(40, greatest(10, ceil((highest - lowest) * cbrt(n) / (2 * iqr)))))
    FROM figures WHERE histogram = 'mental_auto'
), bins AS (
    SELECT *, unnest(range(1, k::INT + 1))::INT AS bin_no FROM layouts
)
SELECT bins.histogram, bin_no,
    first_edge + (last_edge - first_edge) * (bin_no - 1) / k AS lower_edge,
    first_edge + (last_edge - first_edge) * bin_no / k AS upper_edge,
    count(score) AS n, 100 * count(score) / nullif(sum(count(score)) OVER (PARTITION BY bins.histogram), 0) AS pct
FROM bins
LEFT JOIN scores ON scores.histogram = bins.histogram
    AND (score - first_edge) * k >= (last_edge - first_edge) * (bin_no - 1)
    AND ((score - first_edge) * k < (last_edge - first_edge) * bin_no OR bin_no = k AND score = last_edge)
GROUP BY bins.histogram, bin_no, first_edge, last_edge, k
