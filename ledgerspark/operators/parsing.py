"""Statement pages to ledger entries.

The chain is narrow (no shuffle) but for finding copies of pages: pages
are split into numbered lines, dated lines are kept, each becomes either a
balance snapshot or a money movement, and the entry is normalized, classified
and fingerprinted. Lines whose leading date is impossible, or whose amount is
larger than the money type holds, are routed to a rejects output instead of
failing the batch or counting as 0.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.patterns import DATE_TEXT_LENGTH, DATED_LINE, LINE_BREAK, SNAPSHOT_DESCRIPTION, SNAPSHOT_PHRASE
from ledgerspark.functions.text import (
    classify_category_columns,
    clean_description,
    direction_of,
    last_money_token,
    normalize_text,
    parse_money,
    parse_statement_date,
    strip_space,
    transaction_fingerprint,
)
from ledgerspark.schemas import MONEY
from ledgerspark.session import scratch_path

PAGE_KEY = ["account_id", "batch_seq", "source_file", "page_no"]
LINE_KEY = PAGE_KEY + ["line_no"]

#: Entry kinds, kept while parsing to tell snapshots from movements.
SNAPSHOT = "snapshot"
MOVEMENT = "movement"


def explode_lines(pages: DataFrame) -> DataFrame:
    """Numbered, stripped, non-blank lines of every page.

    Lines are numbered from 1 within the page counting blank ones; white space
    is removed at both ends only. Copies of a page are not collapsed here.
    """
    split = pages.select(
        *PAGE_KEY, F.posexplode(F.split(F.col("text"), LINE_BREAK)).alias("pos", "raw")
    )
    return split.select(
        *PAGE_KEY,
        (F.col("pos") + 1).cast("int").alias("line_no"),
        strip_space("raw").alias("line"),
    ).filter(F.col("line") != "")


def dated_lines(lines: DataFrame) -> DataFrame:
    """Lines that start with ``DD/MM/YYYY`` and white space, split into date text and rest."""
    return lines.filter(F.col("line").rlike(DATED_LINE)).select(
        *LINE_KEY,
        F.substring("line", 1, DATE_TEXT_LENGTH).alias("date_text"),
        strip_space(F.substring("line", DATE_TEXT_LENGTH + 1, 1 << 30)).alias("rest"),
        "line",
    )


def _is_snapshot(rest: Column) -> Column:
    return F.upper(rest).contains(SNAPSHOT_PHRASE)


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Dated lines with date, kind and money token, before any filtering: the
    common projection of snapshots, movements and rejects. ``rejected`` marks
    lines whose date or amount has no value of its type."""
    dated = dated_lines(lines)
    token = last_money_token("rest")
    snapshot = _is_snapshot(F.col("rest"))
    return dated.select(
        *LINE_KEY,
        "line",
        "date_text",
        "rest",
        parse_statement_date("date_text").alias("day"),
        F.when(snapshot, F.lit(SNAPSHOT)).otherwise(F.lit(MOVEMENT)).alias("kind"),
        token.alias("token"),
    ).withColumn("rejected", F.col("day").isNull() | (F.col("token").isNotNull() & parse_money("token").isNull()))


def raw_entries(lines: DataFrame) -> DataFrame:
    """Snapshots and movements with amounts as parsed: a snapshot's amount is
    NULL here and a movement's balance is NULL. One row per entry line."""
    return raw_entries_from_parsed(parsed_lines(lines))


def raw_entries_from_parsed(parsed: DataFrame) -> DataFrame:
    """``raw_entries`` of lines already run through ``parsed_lines``."""
    return entry_values(entry_lines(parsed))


def entry_lines(parsed: DataFrame) -> DataFrame:
    """The parsed lines that are entries."""
    return parsed.filter(~F.col("rejected")).filter((F.col("kind") == SNAPSHOT) | F.col("token").isNotNull())


def entry_values(lines: DataFrame, *kept: str) -> DataFrame:
    """Description, amount and balance of entry lines, with the ``kept`` columns added."""
    value = parse_money("token")
    is_snap = F.col("kind") == SNAPSHOT
    return lines.select(
        *LINE_KEY,
        "day",
        "kind",
        F.when(is_snap, F.lit(SNAPSHOT_DESCRIPTION)).otherwise(clean_description("rest")).alias("description"),
        F.when(is_snap, F.lit(None).cast(MONEY)).otherwise(value).alias("amount"),
        F.when(is_snap, value).otherwise(F.lit(None).cast(MONEY)).alias("balance"),
        *kept,
    )


def enrich_entries(raw: DataFrame) -> DataFrame:
    """Default amounts, then normalize, classify and fingerprint each entry."""
    category, detail = classify_category_columns("description_norm")
    return (
        raw.withColumn("amount", F.coalesce(F.col("amount"), F.lit(0).cast(MONEY)))
        .withColumn("description_norm", normalize_text("description", spaces_collapsed=True))
        .withColumns(
            {
                "direction": direction_of("amount"),
                "category": category,
                "category_detail": detail,
                "fingerprint": transaction_fingerprint("day", "description_norm", "amount"),
            }
        )
    )


ENTRY_COLUMNS = [
    "account_id",
    "batch_seq",
    "source_file",
    "page_no",
    "line_no",
    "day",
    "description",
    "description_norm",
    "amount",
    "balance",
    "direction",
    "category",
    "category_detail",
    "fingerprint",
]


def parse_entries(pages: DataFrame) -> DataFrame:
    """Entries of every page, keeping the ``kind`` column and any page copies.

    This is the shuffle-free form that the ledger merges use: they group by
    fingerprint or day, where copies of a page collapse on their own.
    """
    return entries_from_parsed(parsed_lines(explode_lines(pages)))


def entries_from_parsed(parsed: DataFrame) -> DataFrame:
    """``parse_entries`` of lines already run through ``parsed_lines``, so one
    parse can feed the entries and the rejects."""
    return enrich_entries(raw_entries_from_parsed(parsed)).select(*ENTRY_COLUMNS, "kind")


def rejects_from_parsed(parsed: DataFrame) -> DataFrame:
    """Lines that no entry can be made of, from lines already run through ``parsed_lines``."""
    return parsed.filter("rejected").select(*LINE_KEY, "line")


def split_copies(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The pages delivered once, and those that may share their batch, file and page number with others.

    Pages are counted by a hash of these, and the hashes found more than once are written to the
    shared checkpoint folder. Spark then knows their size, and while they are few it looks pages
    up where they are read: no text is moved or sorted but that of copies. A page whose hash
    equals another's by chance only counts as a copy too, which changes no result.
    """
    spark, path = pages.sparkSession, scratch_path(pages.sparkSession, "page-copies")
    hashed = pages.select(*PAGE_KEY, "text", F.xxhash64(*PAGE_KEY).alias("page"))
    hashed.groupBy("page").count().where("count > 1").select("page").write.parquet(path)
    shared = spark.read.schema("page long").parquet(path)
    once, copied = (hashed.join(shared, "page", how).drop("page") for how in ("left_anti", "left_semi"))
    return once, copied.repartition(*PAGE_KEY)


def collapse_copies(parts: tuple[DataFrame, DataFrame], rows_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``rows_of`` both parts that ``split_copies`` gives, with equal rows of the second one collapsed."""
    once, copied = parts
    return rows_of(once).unionByName(rows_of(copied).distinct())


def lines_once(pages: DataFrame, rows_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``rows_of`` makes of the lines of ``pages``, with copies of a line collapsed.

    Everything derived from a line is computed from the page alone, so copies of a
    line are identical rows, and only pages delivered more than once have any. So only
    their text is shuffled, by page, and no task holds the rows of other pages to compare them.
    """
    return collapse_copies(split_copies(pages), rows_of)


def ingest_statements(pages: DataFrame, keep_kind: bool = False) -> DataFrame:
    """Typed, normalized, classified and fingerprinted entries, one per entry line.

    A dated line is an entry when it reports the day's balance (``SALDO DO
    DIA`` in any case: amount 0, balance the last money token or NULL) or
    when it carries a money token (amount the last token, balance NULL).
    """
    entries = lines_once(pages, parse_entries)
    return entries if keep_kind else entries.drop("kind")


def statement_rejects(pages: DataFrame) -> DataFrame:
    """Dated lines whose leading date is valid neither day-first nor month-first."""
    return lines_once(pages, lambda p: parsed_lines(explode_lines(p)).filter(F.col("day").isNull()).select(*LINE_KEY, "line"))


def snapshot_entries(pages: DataFrame) -> DataFrame:
    """Balance snapshot lines: description ``SALDO DO DIA``, amount 0, balance or NULL."""
    columns = [*LINE_KEY, "day", "description", F.lit(0).cast(MONEY).alias("amount"), "balance"]
    return lines_once(pages, lambda p: raw_entries(explode_lines(p)).filter(F.col("kind") == SNAPSHOT).select(*columns))


def movement_entries(pages: DataFrame) -> DataFrame:
    """Money movements: amount is the last token, balance NULL, description cleaned."""
    columns = [*LINE_KEY, "day", "description", "amount", "balance"]
    return lines_once(pages, lambda p: raw_entries(explode_lines(p)).filter(F.col("kind") == MOVEMENT).select(*columns))


def repair_entries(pages: DataFrame) -> DataFrame:
    """Opt-in clean-up: where the description reads ``SALDO DO DIA`` the amount
    is cleared, everywhere else the balance is cleared."""
    raw = lines_once(pages, lambda p: raw_entries(explode_lines(p)))
    is_snap_text = F.col("description") == SNAPSHOT_DESCRIPTION
    return raw.select(
        *LINE_KEY,
        "description",
        F.when(is_snap_text, F.lit(None).cast(MONEY)).otherwise(F.col("amount")).alias("amount"),
        F.when(is_snap_text, F.col("balance")).otherwise(F.lit(None).cast(MONEY)).alias("balance"),
    )
