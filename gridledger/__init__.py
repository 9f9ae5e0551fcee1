"""Electricity billing and settlement on Spark.

Hourly meter readings, market prices, utility rates and the grid operator's
monthly bills go in; per-account costs and bill allocations come out.  Every
step is a ``DataFrame -> DataFrame`` function built from Spark's own
operators, keyed by (year, month) so that one job settles many months.

Subpackages:

* ``sources``   -- input schemas, validated ingest and current-readings merge
* ``functions`` -- column expressions (rounding, safe ratios, UTC dates)
* ``operators`` -- settlement operators: periods, accounts, usage, capacity,
  pricing, allocation, and reports over readings
* ``plans``     -- the monthly statements and the batch settlement run
* ``streaming`` -- Structured Streaming ingest and live reports
* ``jobs``      -- one ``(spark, folder) -> DataFrame`` entry per query
"""
