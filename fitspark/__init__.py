"""fitspark: predictive analytics jobs on Spark DataFrames.

The package turns raw business tables (gym contest entrants, free trials, house
sales, subscriber snapshots and course views) into features, fits Spark MLlib
models on them, and reports coefficients, scores, metrics and rules as
DataFrames.

Layout:

* ``sources``   -- table, CSV and checked CSV readers.
* ``functions`` -- column expressions (country grouping, safe ratio, labels).
* ``operators`` -- reusable DataFrame operators: splits, encoders, statistics,
  metrics, model fitting and tuning, clustering and recommendation.
* ``plans``     -- the end-to-end jobs built from the operators, one module per
  dataset.
* ``streaming`` -- incremental ingestion of CSV files landing in a folder.
"""

__version__ = "0.1.0"
