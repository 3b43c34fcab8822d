WITH sizes(table_name, n_rows) AS (
    SELECT 'panel_wave_k', count(*) FROM panel_wave_k
    UNION ALL SELECT 'panel_wave_l', count(*) FROM panel_wave_l
    UNION ALL SELECT 'panel_wave_n', count(*) FROM panel_wave_n
    UNION ALL SELECT 'health_survey', count(*) FROM health_survey
    UNION ALL SELECT 'health_item_export', count(*) FROM health_item_export
), distinct_rows(table_name, person) AS (
    SELECT 'panel_wave_k', pidp FROM (SELECT DISTINCT * FROM panel_wave_k)
    UNION ALL SELECT 'panel_wave_l', pidp FROM (SELECT DISTINCT * FROM panel_wave_l)
    UNION ALL SELECT 'panel_wave_n', pidp FROM (SELECT DISTINCT * FROM panel_wave_n)
    UNION ALL SELECT 'health_survey', seriala FROM (SELECT DISTINCT * FROM health_survey)
    UNION ALL SELECT 'health_item_export', seriala FROM (SELECT DISTINCT * FROM health_item_export)
), people AS (
    SELECT table_name, person, count(*) AS variants FROM distinct_rows GROUP BY ALL
)
SELECT table_name, n_rows, (n_rows - coalesce(sum(variants), 0))::BIGINT AS repeated_rows,
    n_rows - count(variants) AS repeated_keys, count(*) FILTER (variants > 1) AS conflicting_keys
FROM sizes LEFT JOIN people USING (table_name)
GROUP BY table_name, n_rows
