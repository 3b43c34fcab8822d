"""Statistical models and model explainability.

Survey predictors have low cardinality, so Spark first aggregates respondents into *cells*: distinct
combinations of predictor values with counts and sums. Fitting on cells is equivalent to fitting on rows,
and requires a single scan of the data regardless of the number of iterations or trees.
"""
