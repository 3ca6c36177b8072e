"""Merging entries into the ledger: first arrival wins for transactions, last
arrival wins for balance snapshots and for hand-entered investment balances.

Every "first" and "last" is decided by a total order (the arrival key for
statement lines, ``change_seq`` for investment changes), never by partition
layout, and is computed with a grouped ``min``/``max`` over a struct so that
Spark pre-aggregates map-side: a hot key (one account, one repeated line)
shrinks to one row per map task before the shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.operators.parsing import ENTRY_COLUMNS, LINE_KEY, SNAPSHOT, enrich_entries, entry_lines, entry_values
from ledgerspark.schemas import ARRIVAL

BALANCE_COLUMNS = ["account_id", "day", "balance", "batch_seq", "source_file", "page_no", "line_no"]
TRANSACTION_COLUMNS = ENTRY_COLUMNS + ["month"]


def latest_daily_balance(daily_balances: DataFrame) -> DataFrame:
    """Current reported balance per account and day: the snapshot row that
    arrived last (batch, file, page, line) wins; earlier readings are ignored."""
    last = F.max(F.struct(*ARRIVAL, "balance")).alias("last")
    return (
        daily_balances.groupBy("account_id", "day")
        .agg(last)
        .select("account_id", "day", "last.balance", *[f"last.{c}" for c in ARRIVAL])
    )


def snapshot_change_rows(entries: DataFrame) -> DataFrame:
    """Balance change rows of parsed entries: snapshot-rule entries with a
    balance, with their arrival. Taken before fingerprint deduplication, so a
    snapshot repeated on a page or re-sent later still counts."""
    return entries.filter((F.col("kind") == SNAPSHOT) & F.col("balance").isNotNull()).select(*BALANCE_COLUMNS)


def upsert_daily_balances(stored: DataFrame, entries: DataFrame) -> DataFrame:
    """Stored snapshot rows plus the new ones, resolved to the latest per day."""
    return latest_daily_balance(stored.select(*BALANCE_COLUMNS).unionByName(snapshot_change_rows(entries)))


def first_arrivals(entries: DataFrame, *kept: str) -> DataFrame:
    """The earliest-arriving entry per account and fingerprint, with the ``kept`` columns added.

    Copies of a page carry identical rows and arrival keys, so they collapse
    here without a separate deduplication. A fingerprint fixes its day. Where the
    day and columns that follow from it (``month``) are ``kept``, they are grouped by
    as well, which lets a later filter on them reach the files. Without them the
    result lies as a join by account and fingerprint needs it.
    """
    keys = ["account_id", "fingerprint", *kept]
    payload = [c for c in ENTRY_COLUMNS if c not in ARRIVAL and c not in keys]
    first = F.min(F.struct(*ARRIVAL, *payload)).alias("first")
    return (
        entries.groupBy(*keys)
        .agg(first)
        .select(*keys, *[F.col(f"first.{c}").alias(c) for c in ARRIVAL + payload])
        .select(*ENTRY_COLUMNS, *[c for c in kept if c not in ENTRY_COLUMNS])
    )


def new_transactions(stored: DataFrame, entries: DataFrame) -> DataFrame:
    """Transactions to append: first arrivals whose fingerprint the account has
    not stored yet, with ``month`` set to the first day of the entry's month."""
    firsts = first_arrivals(entries).withColumn("month", F.trunc("day", "month"))
    known = stored.select("account_id", "fingerprint")
    return firsts.join(known, ["account_id", "fingerprint"], "left_anti").select(*TRANSACTION_COLUMNS)


def unseen_transactions(fixed: DataFrame, ingested: DataFrame, parsed: DataFrame) -> DataFrame:
    """Transactions a store lacks: first arrivals among the entries of ``parsed`` lines
    that neither the ``fixed`` rows know nor an equally early or earlier ``ingested`` row.

    Stored rows and lines meet in one shuffle by ranges of month and account, and the
    result lies by month, as it is written. Only what a line says is moved: neighbours
    in a range resemble each other, which compresses well, and all that follows from a
    line is worked out behind the shuffle. One task sees an account's month at most.
    """
    key = ["account_id", "month", "known"]
    known = lambda rows: rows.where("account_id is not null and fingerprint is not null").withColumn("known", F.col("fingerprint"))
    stored = known(fixed).select(*key, F.lit(0).alias("turn")).unionByName(
        known(ingested).select(*key, *ARRIVAL, F.lit(1).alias("turn")), allowMissingColumns=True
    )
    lines = entry_lines(parsed).select(*LINE_KEY, "day", "kind", "rest", "token", F.trunc("day", "month").alias("month"), F.lit(2).alias("turn"))
    placed = lines.unionByName(stored, allowMissingColumns=True).repartitionByRange("month", "account_id")
    entries = enrich_entries(entry_values(placed, "month", "turn", "known"))
    first = F.min(F.struct((F.col("turn") > 0).alias("read"), *ARRIVAL, "turn", "day", "kind", "description", "amount", "balance")).alias("first")
    return (
        entries.withColumn("fingerprint", F.coalesce("known", "fingerprint"))
        .groupBy("account_id", "month", "fingerprint")
        .agg(first)
        .where("first.turn = 2")
        .select("account_id", "month", F.col("fingerprint").alias("known"), "first.*")
        .transform(enrich_entries)
        .withColumn("fingerprint", F.col("known"))
        .select(*TRANSACTION_COLUMNS)
    )


def merge_transactions(stored: DataFrame, entries: DataFrame) -> DataFrame:
    """The whole transactions table after an ingest: stored rows unchanged plus
    the appended ones. Two real lines with equal day, normalized text and
    amount are one transaction, since the fingerprint has no position in it."""
    return stored.select(*TRANSACTION_COLUMNS).unionByName(new_transactions(stored, entries))


def arrival_position(rows: DataFrame, group: list[str], name: str) -> DataFrame:
    """Add ``name``: each row's position from 1 within ``group`` in arrival
    order (batch, file byte-wise, page, line).

    No task orders a whole group: rows are counted per page, and running totals
    over the batches of a group, the files of a batch and the pages of a file
    tell how many rows stand before each page; rows are then numbered within
    their page. So each window sees only the parts of one whole, all far fewer
    than a large account's rows.
    """
    levels = ["batch_seq", "source_file", "page_no"]
    page = group + levels
    before = per_page = rows.groupBy(*page).agg(F.count(F.lit(1)).alias("_n"))
    for k, level in enumerate(levels):
        whole, part = group + levels[:k], group + levels[: k + 1]
        totals = per_page.groupBy(*part).agg(F.sum("_n").alias("_total"))
        running = F.sum("_total").over(Window.partitionBy(*whole).orderBy(level)) - F.col("_total")
        before = before.join(totals.select(*part, running.alias(f"_before_{level}")), part)
    before = before.select(*page, sum((F.col(f"_before_{level}") for level in levels), F.lit(0)).alias("_before"))
    return (
        rows.withColumn("_k", F.row_number().over(Window.partitionBy(*page).orderBy("line_no")))
        .join(before, page)
        .withColumn(name, (F.col("_before") + F.col("_k")).cast("long"))
        .drop("_before", "_k")
    )


def number_transactions(tx: DataFrame) -> DataFrame:
    """``txn_no``: position of each row among its account's rows in arrival
    order, standing in for an insertion sequence (see ``arrival_position``)."""
    keyed = tx.select("account_id", "batch_seq", "source_file", "page_no", "line_no", "fingerprint")
    return arrival_position(keyed, ["account_id"], "txn_no").select("account_id", "fingerprint", "txn_no")


# Investment balances, entered by hand as change rows -----------------------

INVESTMENT_KEY = ["account_id", "product", "day"]


def current_investment_changes(changes: DataFrame) -> DataFrame:
    """The change row in force per account, product and day: the one with the
    highest ``change_seq``, unless it is a delete."""
    last = F.max(F.struct("change_seq", "op", "balance")).alias("last")
    return (
        changes.groupBy(*INVESTMENT_KEY)
        .agg(last)
        .filter(F.col("last.op") != "delete")
        .select(*INVESTMENT_KEY, "last.change_seq", "last.balance")
    )


def resolve_investment_balances(changes: DataFrame) -> DataFrame:
    """Current investment balance per account, product and day.

    The change with the highest ``change_seq`` decides each key; when it is a
    delete the key has no row. Products compare exactly, case and spaces
    included. Applying the same changes twice, in any order, gives the same
    result.
    """
    return current_investment_changes(changes).drop("change_seq")


def upsert_investment_balances(changes: DataFrame) -> DataFrame:
    """Last-write-wins over upserts only, before deletes are considered."""
    last = F.max(F.struct("change_seq", "balance")).alias("last")
    return (
        changes.filter(F.col("op") == "upsert")
        .groupBy(*INVESTMENT_KEY)
        .agg(last)
        .select(*INVESTMENT_KEY, F.col("last.balance").alias("balance"))
    )


def delete_investment_balances(changes: DataFrame) -> DataFrame:
    """Balances that deletes actually removed: the key's deciding change is a
    delete and an earlier upsert existed. Deletes of keys never upserted are
    not listed."""
    last = F.max(F.struct("change_seq", "op")).alias("last")
    last_upsert = F.max(F.when(F.col("op") == "upsert", F.struct("change_seq", "balance"))).alias("up")
    return (
        changes.groupBy(*INVESTMENT_KEY)
        .agg(last, last_upsert)
        .filter((F.col("last.op") == "delete") & F.col("up").isNotNull())
        .select(
            *INVESTMENT_KEY,
            F.col("up.balance").alias("removed_balance"),
            F.col("last.change_seq").alias("deleted_seq"),
        )
    )
