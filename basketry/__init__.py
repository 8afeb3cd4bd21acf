"""basketry: retail analytics, loading and test-data jobs on Spark.

The library works on three flat tables -- customers, orders and order lines --
as delivered in numbered load batches, plus a few small lookup tables.  Every
job is a DataFrame plan built from Spark's own expressions, so Catalyst can
push filters and column pruning down to the Parquet scans and AQE can re-plan
joins and skewed keys at run time.

Sub-packages:

* ``sources``   -- reading delivered tables and the stored (loaded) tables.
* ``functions`` -- column expressions: keyed random draws, money rounding,
  date parsing, text edits.
* ``operators`` -- reports, validations, matching, approximate summaries,
  row transforms for building test data, learned jobs.
* ``plans``     -- multi-step jobs: batch loading, resumable loads, dataset
  generation.
* ``streaming`` -- Structured Streaming versions of the load and report jobs.
"""

__version__ = "0.1.0"
