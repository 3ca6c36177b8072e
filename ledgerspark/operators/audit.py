"""Ingest audits: what each batch and file brought, which lines the
fingerprint collapses, and the ledger's growth batch by batch.

All counts come from grouped aggregations over parsed lines and first
arrivals; no entry is joined back against a per-fingerprint table, so a
fingerprint shared by very many lines cannot skew a join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.patterns import SNAPSHOT_DESCRIPTION
from ledgerspark.functions.text import clean_description, normalize_text, parse_money, transaction_fingerprint
from ledgerspark.operators.parsing import (
    SNAPSHOT,
    explode_lines,
    lines_once,
    parse_entries,
    parsed_lines,
)
from ledgerspark.schemas import MONEY
from ledgerspark.session import checkpoint_root

BATCH = ["account_id", "batch_seq"]
FILE = ["account_id", "batch_seq", "source_file"]


def line_facts(pages: DataFrame) -> DataFrame:
    """Each dated line once, flagged as entry, snapshot entry or reject, with
    the fingerprint of entries, written once to the shared checkpoint folder.

    Both branches of an audit (counts per batch or file, and first arrivals
    per fingerprint) read these narrow rows, so the pages are parsed once;
    the checkpoint also cuts the lineage, so a lost executor re-reads the
    facts instead of re-parsing pages.
    """
    valid = ~F.col("rejected")
    is_snap = F.col("kind") == SNAPSHOT
    is_entry = valid & (is_snap | F.col("token").isNotNull())
    amount = F.when(is_snap, F.lit(0).cast(MONEY)).otherwise(parse_money("token"))
    description = F.when(is_snap, F.lit(SNAPSHOT_DESCRIPTION)).otherwise(clean_description("rest"))
    norm = normalize_text(description, spaces_collapsed=True)
    columns = [
        *FILE,
        "page_no",
        "line_no",
        is_entry.alias("is_entry"),
        (valid & is_snap).alias("is_snapshot"),
        (~valid).alias("is_reject"),
        F.when(is_entry, transaction_fingerprint("day", norm, amount)).alias("fingerprint"),
    ]
    checkpoint_root(pages.sparkSession)
    return lines_once(pages, lambda p: parsed_lines(explode_lines(p)).select(*columns)).checkpoint(eager=True)


def _count_if(c):
    return F.count(F.when(F.col(c), F.lit(1)))


def _fresh(facts: DataFrame, stored: DataFrame) -> DataFrame:
    """Entries that are the first arrival of a fingerprint the ledger has not
    stored: the rows an ingest appends."""
    first = F.min(F.struct("batch_seq", "source_file", "page_no", "line_no")).alias("first")
    firsts = facts.filter("is_entry").groupBy("account_id", "fingerprint").agg(first)
    known = stored.select("account_id", "fingerprint")
    return firsts.join(known, ["account_id", "fingerprint"], "left_anti").select(
        "account_id", F.col("first.batch_seq").alias("batch_seq"), F.col("first.source_file").alias("source_file")
    )


def batch_ingest_stats(pages: DataFrame, stored: DataFrame) -> DataFrame:
    """Per account and arrival batch: pages read, entries parsed, rejected
    lines, snapshots, and transactions the ledger appends for that batch."""
    page_counts = (
        pages.select(*FILE, "page_no").distinct().groupBy(*BATCH).agg(F.count(F.lit(1)).alias("pages"))
    )
    facts = line_facts(pages)
    line_counts = facts.groupBy(*BATCH).agg(
        _count_if("is_entry").alias("entries"),
        _count_if("is_reject").alias("rejects"),
        _count_if("is_snapshot").alias("snapshots"),
    )
    appended = _fresh(facts, stored).groupBy(*BATCH).agg(F.count(F.lit(1)).alias("new_transactions"))
    out = page_counts.join(line_counts, BATCH, "left").join(appended, BATCH, "left")
    return out.select(
        *BATCH,
        "pages",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["entries", "rejects", "snapshots", "new_transactions"]],
    )


def reimport_overlap(pages: DataFrame, stored: DataFrame) -> DataFrame:
    """Per statement file: entries, how many were already known (stored, or
    on an earlier-arriving line of this or another file), the fresh rest and
    the known share. Spots re-sent and overlapping statements."""
    files = pages.select(*FILE).distinct()
    facts = line_facts(pages)
    entries = facts.filter("is_entry").groupBy(*FILE).agg(F.count(F.lit(1)).alias("entries"))
    fresh = _fresh(facts, stored).groupBy(*FILE).agg(F.count(F.lit(1)).alias("fresh"))
    out = files.join(entries, FILE, "left").join(fresh, FILE, "left")
    n = F.coalesce("entries", F.lit(0)).cast("long")
    f = F.coalesce("fresh", F.lit(0)).cast("long")
    return out.select(
        *FILE,
        n.alias("entries"),
        (n - f).alias("known"),
        f.alias("fresh"),
        F.when(n > 0, (n - f).cast("double") / n).alias("known_share"),
    )


def duplicate_collapse_audit(pages: DataFrame, stored: DataFrame) -> DataFrame:
    """Fingerprints carried by two or more lines (new entries and stored rows,
    each once), which the ledger keeps as one transaction and which may
    therefore understate spending. Shows the kept row's arrival."""
    cols = ["account_id", "fingerprint", "batch_seq", "source_file", "page_no", "line_no", "day", "description_norm", "amount"]
    # The entries feed both the union and the key filter below; write them
    # once so the pages are parsed once.
    checkpoint_root(pages.sparkSession)
    new = lines_once(pages, lambda p: parse_entries(p).select(*cols)).withColumn("prio", F.lit(1)).checkpoint(eager=True)
    # Stored rows are unique per fingerprint, so a stored row joins a group of
    # two or more only when a new entry shares its fingerprint: keep just
    # those before the shuffle. The month follows from the fingerprint's day
    # and lets a month-partitioned ledger skip whole partitions.
    new_keys = new.select("account_id", "fingerprint", F.trunc("day", "month").alias("month")).distinct()
    if "month" not in stored.columns:
        stored = stored.withColumn("month", F.trunc("day", "month"))
    old = (
        stored.join(new_keys, ["account_id", "fingerprint", "month"], "left_semi")
        .select(*cols, F.lit(0).alias("prio"))
    )
    kept = F.min(F.struct("prio", "batch_seq", "source_file", "page_no", "line_no")).alias("kept")
    grouped = (
        new.unionByName(old)
        # Counting distinct files would otherwise move all rows twice.
        .repartition("account_id", "fingerprint")
        .groupBy("account_id", "fingerprint")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("source_file").alias("files"),
            F.first("day").alias("day"),
            F.first("description_norm").alias("description_norm"),
            F.first("amount").alias("amount"),
            kept,
        )
    )
    return grouped.filter(F.col("lines") >= 2).select(
        "account_id",
        "fingerprint",
        "lines",
        F.col("files").cast("long").alias("files"),
        "day",
        "description_norm",
        "amount",
        F.col("kept.batch_seq").alias("kept_batch"),
        F.col("kept.source_file").alias("kept_file"),
    )


def replay_ingest_batches(pages: DataFrame, stored: DataFrame) -> DataFrame:
    """The ledger's growth when batches are imported one at a time in order.

    Importing batch by batch appends, in each batch, exactly the fingerprints
    whose first arrival over all pages falls in that batch, so the replay is
    computed in one pass: appended rows per batch, then a running total per
    account (one row per batch) on top of the stored row count.
    """
    batches = pages.select(*BATCH).distinct()
    # A batch without a number comes first, as in any other order of arrivals.
    first = F.when(F.count_if(F.col("batch_seq").isNull()) == 0, F.min("batch_seq")).alias("batch_seq")
    firsts = parse_entries(pages).groupBy("account_id", "fingerprint").agg(first)
    fresh = firsts.join(stored.select("account_id", "fingerprint"), ["account_id", "fingerprint"], "left_anti")
    appended = fresh.groupBy(*BATCH).agg(F.count(F.lit(1)).alias("appended"))
    stored_rows = stored.groupBy("account_id").agg(F.count(F.lit(1)).alias("stored_rows"))
    steps = batches.join(appended, BATCH, "left").withColumn("appended", F.coalesce("appended", F.lit(0)).cast("long"))
    w = Window.partitionBy("account_id").orderBy("batch_seq").rowsBetween(Window.unboundedPreceding, 0)
    return (
        steps.join(stored_rows, "account_id", "left")
        .select(
            *BATCH,
            "appended",
            (F.coalesce("stored_rows", F.lit(0)) + F.sum("appended").over(w)).cast("long").alias("ledger_rows"),
        )
    )


def statement_coverage(pages: DataFrame) -> DataFrame:
    """Per statement file: the days its entries cover and how many of those
    days other files of the same account also cover.

    A partial extract inside a full statement shows all its days shared; a
    statement sent again under a new name shows the same span as an earlier
    file. Days are counted per account and day first (bounded by the files
    of one day), so no file is compared with every other file.
    """
    entries = lines_once(pages, parse_entries).groupBy(*FILE, "day").agg(F.count(F.lit(1)).alias("entries"))
    files_on_day = F.count(F.lit(1)).over(Window.partitionBy("account_id", "day"))
    days = entries.withColumn("files_on_day", files_on_day).dropna(subset=FILE)
    spans = days.groupBy(*FILE).agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.sum("entries").alias("entries"),
        F.count(F.lit(1)).alias("days"),
        F.count(F.when(F.col("files_on_day") > 1, F.lit(1))).alias("shared_days"),
    )
    return spans.withColumn("fully_shared", F.col("shared_days") == F.col("days"))


def statement_lateness(pages: DataFrame, stored: DataFrame) -> DataFrame:
    """Per account and arrival batch: how old its entries are against the
    newest day the ledger already knew before the batch arrived.

    ``known_last_day`` is the latest day among stored rows and entries of
    earlier batches (a running maximum over the account's batches, one row
    per batch); ``late_entries`` counts entries dated before it and
    ``max_days_late`` is how far the oldest entry lies behind it (NULL when
    nothing was known yet). Entries are counted per day first, written once to the
    shared checkpoint folder, so that pages are parsed once and only days are compared.
    """
    checkpoint_root(pages.sparkSession)
    entries = lines_once(pages, parse_entries).groupBy(*BATCH, "day").agg(F.count(F.lit(1)).alias("entries")).checkpoint(eager=True)
    per_batch = entries.groupBy(*BATCH).agg(
        F.sum("entries").alias("entries"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    stored_last = stored.groupBy("account_id").agg(F.max("day").alias("stored_last_day"))
    earlier = Window.partitionBy("account_id").orderBy("batch_seq").rowsBetween(Window.unboundedPreceding, -1)
    known = per_batch.join(stored_last, "account_id", "left").withColumn(
        "known_last_day", F.greatest(F.max("last_day").over(earlier), F.col("stored_last_day"))
    )
    late = (
        entries.join(known.select(*BATCH, "known_last_day"), BATCH)
        .groupBy(*BATCH)
        .agg(F.sum(F.when(F.col("day") < F.col("known_last_day"), F.col("entries")).otherwise(0)).alias("late_entries"))
    )
    return known.join(late, BATCH).select(
        *BATCH,
        "entries",
        "first_day",
        "last_day",
        "known_last_day",
        "late_entries",
        F.when(
            F.col("known_last_day").isNotNull(), F.greatest(F.datediff("known_last_day", "first_day"), F.lit(0))
        ).alias("max_days_late"),
    )
