-- uses: combined_individuals, health_analysis_ready, participation_harmonise
-- uses: activities_sheet_clean, reasons_sheet_long, feelings_sheet_clean
SELECT 'panel_standardise' AS layer, count(*) AS n_rows, count(DISTINCT pidp) AS n_units FROM panel_standardise
UNION ALL SELECT 'panel_model_ready', count(*), count(DISTINCT pidp) FROM panel_model_ready
UNION ALL SELECT 'panel_analysis_ready', count(*), count(DISTINCT participant_id) FROM panel_analysis_ready
UNION ALL SELECT 'panel_harmonise', count(*), count(DISTINCT participant_id) FROM panel_harmonise
UNION ALL SELECT 'health_model_ready', count(*), count(DISTINCT seriala) FROM health_model_ready
UNION ALL SELECT 'health_analysis_ready', count(*), count(DISTINCT participant_id) FROM health_analysis_ready
UNION ALL SELECT 'health_harmonise', count(*), count(DISTINCT participant_id) FROM health_harmonise
UNION ALL SELECT 'participation_harmonise', count(*), count(DISTINCT release_id) FROM participation_harmonise
UNION ALL SELECT 'activities_sheet_clean', count(*), count(DISTINCT release_id) FROM activities_sheet_clean
UNION ALL SELECT 'reasons_sheet_long', count(*), count(DISTINCT release_id) FROM reasons_sheet_long
UNION ALL SELECT 'feelings_sheet_clean', count(*), count(DISTINCT release_id) FROM feelings_sheet_clean
UNION ALL SELECT 'combined_individuals', count(*), count(DISTINCT global_id) FROM combined_individuals
