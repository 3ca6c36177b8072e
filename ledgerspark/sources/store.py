"""The stored ledger: a folder of Parquet tables with declared schemas.

Layout (each ``<name>.parquet`` is a directory of Parquet files):

* ``opening_transactions``  rows imported from an earlier ledger, by ``month``.
* ``ledger_transactions``   rows read from statement pages, by ``month``; the first
  arrival per account and fingerprint wins.
* ``settled_transactions-<n>``  all such rows as the n-th compaction wrote them, each
  once, by ``month``; pages read since then add to ``ledger_transactions-<n>``.
* ``ledger_daily_balances`` balance snapshot change rows with their arrival,
  partitioned by ``batch_seq``; resolved to the latest per day when read.
* ``statement_rejects``     dated lines with impossible dates or amounts, by ``batch_seq``.
* ``unreadable_files``      statement files that could not be read, with the reason.
* ``investment_changes``    hand-entered balance change rows.
* ``investment_balances``   resolved current investment balances.

A store may be layered over a read-only *base*: a table folder with the
same table names (for example an export of earlier batches). Reads return the
base rows plus the store's own (a base holds each row once); writes touch only the store, so a large
existing ledger is never copied.

Parquet has no row-level update, so an ingest only appends, and tables are
resolved on read. Statements may arrive in any order and in any pieces: an
ingest adds the rows that the store lacks, whatever their batch, and a row that
arrived earlier than the one stored is added too and wins when read. Repeating an
ingest, or retrying one that failed between two tables, adds only what is missing.
Rows of the base and rows imported with ``seed_ledger`` count as stored before any
page, so they always stay.

``compact_ledger`` writes what many ingests appended as one table. It takes effect
with a marker file written last, so readers find a whole ledger at any moment, and
one that stopped midway is ignored. Afterwards only months with newer arrivals are
resolved on read. Tables that a compaction replaced are never deleted here; remove
them once nothing reads them any more.
"""

import datetime as dt
import re
from collections import namedtuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ledgerspark.operators.cashflow import balance_by_day
from ledgerspark.operators.investments import investment_totals
from ledgerspark.operators.ledger import (
    BALANCE_COLUMNS,
    TRANSACTION_COLUMNS,
    first_arrivals,
    latest_daily_balance,
    resolve_investment_balances,
    snapshot_change_rows,
    unseen_transactions,
)
from ledgerspark.operators.parsing import (
    LINE_KEY,
    collapse_copies,
    entries_from_parsed,
    explode_lines,
    parsed_lines,
    rejects_from_parsed,
    split_copies,
)
from ledgerspark.schemas import (
    DAILY_BALANCES,
    INVESTMENT_BALANCES,
    INVESTMENT_CHANGES,
    REJECTS,
    TRANSACTIONS,
    UNREADABLE_FILES,
)
from ledgerspark.functions.pdf_text import pdf_pages
from ledgerspark.functions.text import transaction_fingerprint
from ledgerspark.session import checkpoint_root
from ledgerspark.sources.statement_files import extract_pages
from ledgerspark.sources.tables import table_path

OPENING_TABLE = "opening_transactions"
TRANSACTIONS_TABLE = "ledger_transactions"
SETTLED_TABLE = "settled_transactions"
#: File that marks a compaction's table as whole; Spark's readers skip it.
WHOLE = "_WHOLE"
#: Files beside arrivals: they began behind all stored batches; some came before stored ones.
IN_ORDER, LATE = "_IN_ORDER", "_LATE"
BALANCES_TABLE = "ledger_daily_balances"
REJECTS_TABLE = "statement_rejects"
ENTRIES_TABLE = "statement_entries"
UNREADABLE_TABLE = "unreadable_files"
CHANGES_TABLE = "investment_changes"
INVESTMENT_BALANCES_TABLE = "investment_balances"

STORE_SCHEMAS = {
    OPENING_TABLE: TRANSACTIONS,
    TRANSACTIONS_TABLE: TRANSACTIONS,
    BALANCES_TABLE: DAILY_BALANCES,
    REJECTS_TABLE: REJECTS,
    UNREADABLE_TABLE: UNREADABLE_FILES,
    CHANGES_TABLE: INVESTMENT_CHANGES,
    INVESTMENT_BALANCES_TABLE: INVESTMENT_BALANCES,
}

Ledger = namedtuple("Ledger", ["transactions", "daily_balances", "investment_changes", "rejects"])


def _file_system(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _file_system(spark, path)
    return fs.exists(jpath)


def _names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies in a folder; none if it doesn't exist."""
    fs, jpath = _file_system(spark, folder)
    return [f.getPath().getName() for f in fs.listStatus(jpath)] if fs.exists(jpath) else []


def _compactions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of all compactions begun."""
    found = (re.fullmatch(rf"{SETTLED_TABLE}-([0-9]+)\.parquet", name) for name in _names(spark, root))
    return sorted(int(m[1]) for m in found if m)


def _transaction_tables(spark: SparkSession, root: str) -> tuple[str | None, str]:
    """The tables in force: the last whole compaction's, if any, and that of arrivals since."""
    for n in reversed(_compactions(spark, root)):
        if _exists(spark, f"{table_path(root, f'{SETTLED_TABLE}-{n}')}/{WHOLE}"):
            return f"{SETTLED_TABLE}-{n}", f"{TRANSACTIONS_TABLE}-{n}"
    return None, TRANSACTIONS_TABLE


def _schema(name: str) -> StructType:
    return STORE_SCHEMAS[TRANSACTIONS_TABLE if name.startswith((SETTLED_TABLE, TRANSACTIONS_TABLE)) else name]


def _read_one(spark: SparkSession, root: str, name: str):
    schema = _schema(name)
    path = table_path(root, name)
    if not _exists(spark, path):
        return None
    # Partition columns come back last; restore the declared column order.
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_store_table(spark: SparkSession, root: str, name: str, base: str | None = None) -> DataFrame:
    """A stored table with its declared schema, over the base when given; an
    absent table is empty but typed."""
    parts = [df for df in (_read_one(spark, root, name), base and _read_one(spark, base, name)) if df is not None]
    if not parts:
        # Columns read from files may hold nulls as far as Spark knows; an absent table says the same.
        return spark.createDataFrame([], StructType([StructField(f.name, f.dataType) for f in _schema(name)]))
    out = parts[0]
    for df in parts[1:]:
        out = out.unionByName(df)
    return out


def _fixed_transactions(spark: SparkSession, root: str, base: str | None) -> DataFrame:
    """Rows stored before any page: those of the base and imported ones."""
    opening = read_store_table(spark, root, OPENING_TABLE)
    given = base and _read_one(spark, base, TRANSACTIONS_TABLE)
    return opening.unionByName(given) if given else opening


def _note_order(spark: SparkSession, root: str, batches: list[int], numbered: bool) -> None:
    """Before an append, note whether the arrivals still hold each transaction once.

    They do while all rows are ``numbered`` and their ``batches`` later than those stored: then no new row can have
    arrived before a stored one of the same transaction. The notes are only ever added.
    """
    arrivals = table_path(root, _transaction_tables(spark, root)[1])
    last = _rows_from_pages(spark, root).agg(F.max("batch_seq")).first()[0]
    in_order = numbered and (last is None or min(batches, default=last + 1) > last)
    begun = any(n.startswith("month=") for n in _names(spark, arrivals))
    if not in_order or not begun:
        fs, marker = _file_system(spark, f"{arrivals}/{IN_ORDER if in_order else LATE}")
        fs.create(marker).close()


def _rows_from_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every stored row read from pages, with later arrivals of the same transaction."""
    settled, arrivals = _transaction_tables(spark, root)
    rows = read_store_table(spark, root, arrivals)
    return read_store_table(spark, root, settled).unionByName(rows) if settled else rows


def read_ingested_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The transactions that the store read from pages: the first arrivals.

    A filter on ``month`` or ``day`` reaches the files. Rows are grouped only if some batch
    came after a later one; of a compacted ledger, only months that pages have added to since.
    """
    settled, arrivals = _transaction_tables(spark, root)
    new = read_store_table(spark, root, arrivals).select(*TRANSACTION_COLUMNS)
    notes = _names(spark, table_path(root, arrivals))
    if IN_ORDER in notes and LATE not in notes:
        return read_store_table(spark, root, settled).select(*TRANSACTION_COLUMNS).unionByName(new) if settled else new
    if not settled:
        return first_arrivals(new, "day", "month")
    rows = read_store_table(spark, root, settled).select(*TRANSACTION_COLUMNS)
    months = [n.removeprefix("month=") for n in notes if n.startswith("month=")]
    if not months:
        return rows
    touched = F.col("month").isin([dt.date.fromisoformat(m) for m in months])
    return rows.filter(~touched).unionByName(first_arrivals(rows.filter(touched).unionByName(new), "day", "month"))


def compact_ledger(spark: SparkSession, root: str) -> None:
    """Write the transactions read from pages as one table by month, each once.

    Nothing changes for readers but the work: not for those that started before,
    and not if this stops midway. Don't run it beside an ingest.
    """
    number = max(_compactions(spark, root), default=0) + 1
    name = f"{SETTLED_TABLE}-{number}"
    _append(read_ingested_transactions(spark, root), root, name, "month", ["account_id", "day"])
    fs, marker = _file_system(spark, f"{table_path(root, name)}/{WHOLE}")
    fs.create(marker).close()


def read_transactions(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """The transactions table: one row per account and fingerprint.

    Only rows read from pages are grouped; imported and base rows pass as they are.
    """
    read = read_ingested_transactions(spark, root)
    if not base and not _exists(spark, table_path(root, OPENING_TABLE)):
        return read  # a plain scan after a compaction, whose files a join can prune
    return _fixed_transactions(spark, root, base).select(*TRANSACTION_COLUMNS).unionByName(read)


def open_ledger(
    spark: SparkSession, root: str, register_views: bool = True, base: str | None = None, create: bool = False
) -> Ledger:
    """Open the stored ledger and, optionally, register its SQL views.

    Views: ``transactions``, ``daily_balance_changes`` (stored snapshot rows),
    ``daily_balances`` (latest per day), ``investment_changes``,
    ``investment_balances`` (resolved), ``balance_by_day`` and
    ``investment_totals``. A missing ledger opens empty with the same types;
    ``create`` also writes its absent tables as empty ones.
    """
    if create:
        init_ledger(spark, root)
    tx = read_transactions(spark, root, base)
    db = read_store_table(spark, root, BALANCES_TABLE, base).select(*BALANCE_COLUMNS)
    changes = read_store_table(spark, root, CHANGES_TABLE, base)
    rejects = read_store_table(spark, root, REJECTS_TABLE, base)
    if register_views:
        tx.createOrReplaceTempView("transactions")
        db.createOrReplaceTempView("daily_balance_changes")
        latest_daily_balance(db).createOrReplaceTempView("daily_balances")
        changes.createOrReplaceTempView("investment_changes")
        resolve_investment_balances(changes).createOrReplaceTempView("investment_balances")
        balance_by_day(db, tx).createOrReplaceTempView("balance_by_day")
        investment_totals(tx).createOrReplaceTempView("investment_totals")
    return Ledger(tx, db, changes, rejects)


def init_ledger(spark: SparkSession, root: str) -> list[str]:
    """Create every absent table of a new ledger at ``root`` as an empty,
    typed Parquet table; existing tables are left as they are. Returns the
    names of the tables created."""
    created = []
    for name, schema in STORE_SCHEMAS.items():
        path = table_path(root, name)
        if not _exists(spark, path):
            spark.createDataFrame([], schema).write.parquet(path)
            created.append(name)
    return created


def _moved_transactions(rows: DataFrame, partition: str) -> DataFrame:
    """Transactions laid out by a column, without moving fingerprints that follow from the rest of their row.

    A fingerprint doesn't compress and takes more room than all else. One that says something else is moved as it is.
    """
    made = transaction_fingerprint("day", "description_norm", "amount")
    follows = F.col("fingerprint").eqNullSafe(made)
    moved = rows.withColumns({"follows": follows, "fingerprint": F.when(~follows, F.col("fingerprint"))}).hint("rebalance", partition)
    return moved.withColumn("fingerprint", F.when(F.col("follows"), made).otherwise(F.col("fingerprint"))).drop("follows")


def _append(df: DataFrame, root: str, name: str, partition: str, sort_cols: list[str], placed: bool = False) -> None:
    """Add rows to a table; ``placed`` ones already lie by its partition column."""
    rows = df.select(*_schema(name).fieldNames())
    move = _moved_transactions if "fingerprint" in rows.columns else lambda df, by: df.hint("rebalance", by)
    (
        (rows if placed else move(rows, partition))
        # Lead with the partition column so the writer keeps this order and
        # rows cluster by account and day inside each file.
        .sortWithinPartitions(partition, *sort_cols)
        .write.mode("append")
        .partitionBy(partition)
        .parquet(table_path(root, name))
    )


def _lacking(spark: SparkSession, rows: DataFrame, batches: list[int], root: str, name: str, base: str | None) -> DataFrame:
    """The lines that a table doesn't hold yet. Only its rows of the lines' own ``batches`` are read."""
    stored = read_store_table(spark, root, name, base).filter(F.col("batch_seq").isin(batches))
    return rows.join(stored.select(*LINE_KEY), LINE_KEY, "left_anti")


def append_daily_balances(spark: SparkSession, root: str, entries: DataFrame, batches: list[int], base: str | None = None) -> None:
    """Append the balance snapshots among parsed ``entries`` that the store lacks; ``batches`` are those of the entries."""
    snapshots = _lacking(spark, snapshot_change_rows(entries).distinct(), batches, root, BALANCES_TABLE, base)
    _append(snapshots, root, BALANCES_TABLE, "batch_seq", ["account_id", "day"])


def seed_ledger(
    spark: SparkSession,
    root: str,
    transactions: DataFrame | None = None,
    daily_balances: DataFrame | None = None,
    investment_changes: DataFrame | None = None,
) -> None:
    """Import an existing ledger (for example an export of earlier batches)
    into the store layout, so later ingests append to it."""
    if transactions is not None:
        _append(transactions, root, OPENING_TABLE, "month", ["account_id", "day"])
    if daily_balances is not None:
        _append(daily_balances, root, BALANCES_TABLE, "batch_seq", ["account_id", "day"])
    if investment_changes is not None:
        append_investment_changes(spark, root, investment_changes)


def _parsed_once(pages: DataFrame) -> DataFrame:
    """The parsed lines of pages, kept for several outputs until ``unpersist``."""
    parsed = parsed_lines(explode_lines(pages))
    # A line's text is needed either for an entry or for a reject: keep it once.
    texts = {"line": F.when(F.col("rejected"), F.col("line")), "rest": F.when(~F.col("rejected"), F.col("rest"))}
    return parsed.withColumns(texts).persist(StorageLevel.MEMORY_AND_DISK)


def write_entries(spark: SparkSession, root: str, pages: DataFrame) -> DataFrame:
    """Parse pages once, write their entries and rejected lines to tables at ``root`` and return the entries.

    The tables are ``statement_entries`` and ``statement_rejects``; neither may exist yet.
    """
    parsed = tuple(_parsed_once(part) for part in split_copies(pages))
    try:
        collapse_copies(parsed, rejects_from_parsed).write.parquet(table_path(root, REJECTS_TABLE))
        entries = collapse_copies(parsed, entries_from_parsed).drop("kind")
        entries.write.parquet(table_path(root, ENTRIES_TABLE))
    finally:
        for part in parsed:
            part.unpersist()
    return spark.read.schema(entries.schema).parquet(table_path(root, ENTRIES_TABLE))


def ingest_into_ledger(spark: SparkSession, root: str, pages: DataFrame, base: str | None = None) -> None:
    """Merge statement pages into the stored ledger.

    Pages may come in any order, a batch may be spread over several calls, and a
    call may be repeated. Pages are parsed once for the three sinks. Entries the
    ledger lacks are appended, as are every non-NULL snapshot balance with its
    arrival and, to the rejects table, lines with impossible dates or amounts.
    """
    parsed = _parsed_once(pages)
    try:
        # Months are bounded by the calendar, so collecting them is small at any
        # scale, and so are the batches. A fingerprint fixes its day: only rows of
        # these months can be equal.
        months, batches, numbered = parsed.agg(
            F.collect_set(F.trunc("day", "month")), F.collect_set("batch_seq"), F.count_if(F.col("batch_seq").isNull()) == 0
        ).first()
        touched = F.col("month").isin(months)
        entries = entries_from_parsed(parsed)
        new = unseen_transactions(
            _fixed_transactions(spark, root, base).filter(touched),
            _rows_from_pages(spark, root).filter(touched),
            parsed,
        )
        _note_order(spark, root, batches, numbered)
        _append(new, root, _transaction_tables(spark, root)[1], "month", ["account_id", "day"], placed=True)
        append_daily_balances(spark, root, entries, batches, base)
        rejects = _lacking(spark, rejects_from_parsed(parsed).distinct(), batches, root, REJECTS_TABLE, base)
        _append(rejects, root, REJECTS_TABLE, "batch_seq", LINE_KEY)
    finally:
        parsed.unpersist()


def import_statement_files(
    spark: SparkSession, root: str, files: DataFrame, base: str | None = None, extractor=pdf_pages
) -> None:
    """Merge statement files into the stored ledger, like ``ingest_into_ledger``.

    ``files`` has ``account_id, batch_seq, source_file`` and ``content``; the
    batch must tell apart files of one account that share a name. Files that
    can't be read go to the unreadable files table, once each.
    """
    checkpoint_root(spark)
    # Decoded once for both outputs, and not again when an executor is lost.
    extracted = extract_pages(files, extractor).checkpoint()
    key = ["account_id", "batch_seq", "source_file"]
    known = read_store_table(spark, root, UNREADABLE_TABLE, base).select(*key)
    unreadable = extracted.where("problem is not null").select(*key, "problem").distinct().join(known, key, "left_anti")
    unreadable.write.mode("append").parquet(table_path(root, UNREADABLE_TABLE))
    ingest_into_ledger(spark, root, extracted.where("problem is null").drop("problem"), base)


def append_investment_changes(spark: SparkSession, root: str, changes: DataFrame) -> None:
    """Append hand-entered balance change rows (the stored form)."""
    changes.select(*INVESTMENT_CHANGES.fieldNames()).write.mode("append").parquet(table_path(root, CHANGES_TABLE))


def write_investment_balances(spark: SparkSession, root: str) -> DataFrame:
    """Resolve the stored change rows and write the current balances table."""
    changes = read_store_table(spark, root, CHANGES_TABLE)
    resolved = resolve_investment_balances(changes)
    resolved.repartition("account_id").sortWithinPartitions("account_id", "product", "day").write.mode(
        "overwrite"
    ).parquet(table_path(root, INVESTMENT_BALANCES_TABLE))
    return read_store_table(spark, root, INVESTMENT_BALANCES_TABLE)
