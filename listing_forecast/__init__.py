"""Days-on-sale forecasting for vehicle listings, built on Spark DataFrames and ``pyspark.ml``.

The package turns raw listing feeds into clean tables, trains tree-ensemble regressors that
predict how many days a listing stays on sale, scores active inventory with saved pipelines and
exports the predicted sale dates.

Subpackages:

* ``sources``   - readers: raw delimited line tables, the typed active inventory, layouts.
* ``functions`` - column expressions: lenient numbers, field trimming, dates, export text.
* ``operators`` - DataFrame-to-DataFrame building blocks: cleaning, features, models,
  evaluation, forecasts and reports.
* ``sinks``     - JSON Lines and key/value text writers with replace-on-rerun semantics.
* ``plans``     - end-to-end jobs and named queries over a folder of tables.
* ``streaming`` - Structured Streaming versions of ingest, summary and scoring.
"""

__all__ = ["sources", "functions", "operators", "sinks", "plans", "streaming"]
