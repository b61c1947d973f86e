"""tillroll: retail receipt analytics on Apache Spark.

Receipts uploaded by a receipt-scanning app arrive dirty: purchase times
in several layouts, stores identified by whichever of address, number or
phone was printed, repeated uploads and a separate feed of corrections.
This package turns those raw tables into typed tables and reports, using
only Spark's DataFrame API so that every job runs unchanged from a laptop
to a large cluster.

Layout:

* ``tillroll.functions`` - column expressions (purchase time, store key,
  leaf category, device name, ...).
* ``tillroll.sources``   - typed readers for the raw tables and report sinks.
* ``tillroll.operators`` - reusable skew-safe building blocks (latest row
  per key, top-k with ties, connected components, exact percentiles).
* ``tillroll.plans``     - the reports and batch jobs.
* ``tillroll.streaming`` - Structured Streaming versions of the jobs.
* ``tillroll.models``    - Spark ML jobs (category prediction, clustering,
  forecasting).
"""

__version__ = "0.1.0"
