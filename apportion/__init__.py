"""Hierarchical target allocation on Spark.

The package shares top-level (province) treatment targets among lower-level
units (districts) in proportion to unmet need, holds units whose need is
already met, splits the unit targets by partner branch, programme phase and
age/sex stratum, derives two-period plans with coverage and growth, and
reconciles every level against its inputs.

Layout:

* ``functions``  column expressions (sums with missing-value rules, safe
  ratios, label cleaning and decoding).
* ``sources``    declared input schemas, readers, workbook ingest, sinks.
* ``operators``  DataFrame -> DataFrame building blocks (allocation, splits,
  feed de-duplication, audits).
* ``plans``      named jobs over a folder of input tables; each takes
  ``(spark, data_dir)`` and returns a DataFrame.
* ``streaming``  the incremental result-feed job.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
