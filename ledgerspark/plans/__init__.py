"""Ready-to-run jobs over a table folder.

Each job takes ``(spark, root)`` and optional parameters, reads the tables it
needs from ``root`` with their declared schemas, and returns a DataFrame (a
lazy plan; nothing is collected). Jobs that write a ledger write it under the
session's shared checkpoint folder.
"""
