"""ledgerflow: bank-transaction data work on Spark.

Raw transaction files are landed into a bronze table with audit columns,
profiled and cleaned into a silver table of one typed row per transaction,
and aggregated into a gold table of per-customer metrics with a credit-risk
label. Every step is a ``DataFrame -> DataFrame`` function built from Spark's
own operators, so Catalyst plans the whole job and it scales with the cluster.

Packages:

* ``functions`` - column expressions (parsing, white space, money, tiers).
* ``operators`` - DataFrame transforms (cleaning, relational exercises, risk,
  reports, profiling, data-quality checks, customer dimension).
* ``sources``   - reading landed tables and CSV, writing catalog tables safely.
* ``plans``     - the bronze -> silver -> gold run, resumable and incremental.
* ``streaming`` - Structured Streaming ingestion, deduplication and totals.
* ``jobs``      - one callable per named job, taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
