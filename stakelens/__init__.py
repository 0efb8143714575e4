"""Staking analytics on Spark.

Reports over proof-of-stake ledger tables (staking deposits, validator withdrawals and
plain transactions), written as lazy DataFrame functions so that one Spark job answers
for one address, a watchlist or every address at once.

Layout:

* ``sources``   - table schemas, readers, validating loaders and atomic publishing.
* ``functions`` - column expressions: unit conversion, rounding, day spans, classifiers.
* ``operators`` - table-level building blocks: scoping, rollups, windows, top-k, graph
  components and ledger-backed incremental tables.
* ``plans``     - the reports themselves, one function per report.
* ``streaming`` - Structured Streaming upkeep of the daily and validator rollups.
* ``jobs``      - ``(spark, source)`` entry points that read a folder of tables and run
  one report.
"""

__all__ = ["jobs"]
