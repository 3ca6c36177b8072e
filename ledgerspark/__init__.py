"""ledgerspark: a Spark-native ledger for Brazilian bank statements.

Statement pages from many accounts are parsed into typed, classified and
deduplicated transactions, balance snapshots are merged into a daily balance
series, hand-entered investment balances are resolved, and reports (daily and
monthly cash flow, opening balances, investment totals, balances as of any
date) are answered as DataFrame plans that Catalyst optimizes.

Layout:

* ``functions``  column expressions (parsing, normalization, formatting)
* ``operators``  DataFrame -> DataFrame transformations (the data work)
* ``sources``    reading the stored tables and statement files
* ``plans``      ready-to-run jobs of ``(spark, root)`` over a table folder
* ``streaming``  Structured Streaming ingest and investment-change streams
"""

__version__ = "0.1.0"
