"""demandcast: monthly demand forecasting and reporting for a ration-distribution network, on Spark.

Every operator takes DataFrames and returns DataFrames; nothing materialises data on the Spark driver
except scalars (a run id, a month bound, a model's coefficients).

Sub-packages:

* ``functions`` - column expressions: lenient number parsing, month arithmetic, code maps, accuracy metrics.
* ``sources``   - typed readers for the raw inputs, the forecast-run store and the report-view store.
* ``operators`` - panel construction, features, audits, reports, analyses and model fitting.
* ``plans``     - whole jobs over a data folder: ``(spark, data_dir) -> DataFrame``.
* ``streaming`` - Structured Streaming ingestion and incrementally maintained monthly tables.
* ``session``   - a SparkSession with the settings the jobs are planned for.

``python -m demandcast`` runs a forecast, the report or segment statistics from the command line.
"""

__version__ = "0.1.0"
