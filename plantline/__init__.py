"""plantline: preparing and analysing industrial sensor exports with Spark.

The package is a set of plain functions that take and return Spark
DataFrames, so they compose with ``DataFrame.transform`` and let Catalyst
plan the work:

* ``plantline.sources``   read raw exports (line tables, delimited text, Parquet)
* ``plantline.functions`` column expressions for cleaning cells
* ``plantline.operators`` table operators (series, gaps, stats, joins, matching)
* ``plantline.sinks``     CSV writers, per-machine output, size-bounded files
* ``plantline.plans``     end-to-end jobs over named tables in a folder
* ``plantline.streaming`` incremental versions of the ingestion and analyses
"""

__version__ = "0.1.0"
