-- uses: health_analysis_ready, panel_analysis_ready, participation_harmonise
-- uses: activities_sheet_clean, reasons_sheet_clean, feelings_sheet_clean
SELECT * FROM (
    VALUES
        ('health', (SELECT count(*) FROM health_analysis_ready),
            (SELECT count(*) FROM health_analysis_ready WHERE COLUMNS(*) IS NOT NULL), 24, 6, 8, 10),
        ('panel', (SELECT count(*) FROM panel_analysis_ready),
            (SELECT count(*) FROM panel_analysis_ready WHERE COLUMNS(*) IS NOT NULL), 24, 20, 4, 0),
        ('participation', (SELECT count(*) FROM participation_harmonise),
            (SELECT count(*) FROM participation_harmonise WHERE COLUMNS(*) IS NOT NULL), 9, 6, 3, 0),
        ('activities', (SELECT count(*) FROM activities_sheet_clean),
            (SELECT count(*) FROM activities_sheet_clean WHERE COLUMNS(*) IS NOT NULL), 7, 6, 1, 0),
        ('reasons', (SELECT count(*) FROM reasons_sheet_clean),
            (SELECT count(*) FROM reasons_sheet_clean WHERE COLUMNS(*) IS NOT NULL), 6, 5, 1, 0),
        ('feelings', (SELECT count(*) FROM feelings_sheet_clean),
            (SELECT count(*) FROM feelings_sheet_clean WHERE COLUMNS(*) IS NOT NULL), 7, 6, 0, 1)
) AS shapes(dataset, n_rows, n_complete_rows, n_columns, n_numeric, n_categorical, n_label)
