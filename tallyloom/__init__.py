"""Survey cleaning, harmonisation, statistics and risk models on Apache Spark.

Packages, from lowest to highest level:

``functions``  column expressions: missing-value codes, text parsing, bands, tail probabilities
``sources``    declared schemas, readers and a table store with atomic publishing
``operators``  generic DataFrame transformations that remain exact on skewed data
``models``     regressions, classifiers and Shapley values
``layers``     the cleaned and harmonised tables for each survey
``plans``      batch jobs, each taking a session and an input folder
``streaming``  jobs that update stored tables as records arrive
"""

__version__ = "0.1.0"
