"""Declared schemas of every table the ledger reads or writes.

Tables are always read with these schemas so that ``account_id`` values such
as ``0042-9999999-0`` keep their leading zeros and money stays an exact
``decimal(18,2)`` whatever the files claim.
"""

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

MONEY = DecimalType(18, 2)

#: Arrival key: a total order over statement lines (batch, then file name
#: compared byte-wise, then page, then line).
ARRIVAL = ["batch_seq", "source_file", "page_no", "line_no"]

STATEMENT_PAGES = StructType(
    [
        StructField("account_id", StringType(), False),
        StructField("batch_seq", LongType(), False),
        StructField("source_file", StringType(), False),
        StructField("page_no", IntegerType(), False),
        StructField("text", StringType(), False),
    ]
)

ENTRY_FIELDS = [
    StructField("account_id", StringType(), False),
    StructField("batch_seq", LongType(), False),
    StructField("source_file", StringType(), False),
    StructField("page_no", IntegerType(), False),
    StructField("line_no", IntegerType(), False),
    StructField("day", DateType(), False),
    StructField("description", StringType(), False),
    StructField("description_norm", StringType(), False),
    StructField("amount", MONEY, False),
    StructField("balance", MONEY, True),
    StructField("direction", StringType(), False),
    StructField("category", StringType(), True),
    StructField("category_detail", StringType(), True),
    StructField("fingerprint", StringType(), False),
]

ENTRIES = StructType(ENTRY_FIELDS)

TRANSACTIONS = StructType(ENTRY_FIELDS + [StructField("month", DateType(), False)])

DAILY_BALANCES = StructType(
    [
        StructField("account_id", StringType(), False),
        StructField("day", DateType(), False),
        StructField("balance", MONEY, False),
        StructField("batch_seq", LongType(), False),
        StructField("source_file", StringType(), False),
        StructField("page_no", IntegerType(), False),
        StructField("line_no", IntegerType(), False),
    ]
)

INVESTMENT_CHANGES = StructType(
    [
        StructField("account_id", StringType(), False),
        StructField("change_seq", LongType(), False),
        StructField("op", StringType(), False),
        StructField("product", StringType(), False),
        StructField("day", DateType(), False),
        StructField("balance", MONEY, True),
    ]
)

INVESTMENT_BALANCES = StructType(
    [
        StructField("account_id", StringType(), False),
        StructField("product", StringType(), False),
        StructField("day", DateType(), False),
        StructField("balance", MONEY, False),
    ]
)

BALANCE_PROBES = StructType(
    [
        StructField("account_id", StringType(), False),
        StructField("product", StringType(), False),
        StructField("day", DateType(), False),
    ]
)

REPORT_REQUESTS = StructType(
    [
        StructField("request_id", LongType(), False),
        StructField("account_id", StringType(), False),
        StructField("start_text", StringType(), True),
        StructField("end_text", StringType(), True),
        StructField("as_of", DateType(), False),
    ]
)

REJECTS = StructType(
    [
        StructField("account_id", StringType(), False),
        StructField("batch_seq", LongType(), False),
        StructField("source_file", StringType(), False),
        StructField("page_no", IntegerType(), False),
        StructField("line_no", IntegerType(), False),
        StructField("line", StringType(), False),
    ]
)

UNREADABLE_FILES = StructType(
    [
        StructField("account_id", StringType(), False),
        StructField("batch_seq", LongType(), False),
        StructField("source_file", StringType(), False),
        StructField("problem", StringType(), False),
    ]
)

#: Statement PDFs as uploaded, with their bytes.
STATEMENT_FILES = StructType(
    [
        StructField("upload_seq", LongType(), False),
        StructField("account_id", StringType(), False),
        StructField("file_name", StringType(), False),
        StructField("content", BinaryType(), False),
    ]
)

#: Schemas of the tables found in a table folder, by table name.
TABLES = {
    "statement_pages": STATEMENT_PAGES,
    "ledger_transactions": TRANSACTIONS,
    "ledger_daily_balances": DAILY_BALANCES,
    "investment_changes": INVESTMENT_CHANGES,
    "balance_probes": BALANCE_PROBES,
    "report_requests": REPORT_REQUESTS,
    "statement_files": STATEMENT_FILES,
}

__all__ = [
    "ARRIVAL",
    "BALANCE_PROBES",
    "DAILY_BALANCES",
    "ENTRIES",
    "INVESTMENT_BALANCES",
    "INVESTMENT_CHANGES",
    "MONEY",
    "REJECTS",
    "REPORT_REQUESTS",
    "STATEMENT_FILES",
    "STATEMENT_PAGES",
    "TABLES",
    "TRANSACTIONS",
    "UNREADABLE_FILES",
]
