-- uses: usable_predictions
SELECT model_name, 'all' AS population, y_true, score FROM usable_predictions
UNION ALL
SELECT model_name, sex, y_true, score FROM usable_predictions WHERE sex IN ('male', 'female')
