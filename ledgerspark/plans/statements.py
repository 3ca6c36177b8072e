"""Jobs over raw statement pages: parsing steps, rejects and ingest audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.text import (
    clean_description as clean_description_col,
    last_money_token as last_money_token_col,
    parse_money,
    parse_statement_date as parse_statement_date_col,
)
from ledgerspark.operators import audit, parsing
from ledgerspark.operators.ledger import latest_daily_balance
from ledgerspark.operators.parsing import LINE_KEY
from ledgerspark.schemas import MONEY
from ledgerspark.session import scratch_path
from ledgerspark.sources import store
from ledgerspark.sources.tables import read_table


def _pages(spark, root):
    return read_table(spark, root, "statement_pages")


def _stored_tx(spark, root):
    return read_table(spark, root, "ledger_transactions")


def ingest_statements(spark: SparkSession, root: str) -> DataFrame:
    """Every statement page parsed into typed, classified, fingerprinted entries.

    Entries and rejected lines are both written under the shared checkpoint
    folder; the entries are returned.
    """
    return store.write_entries(spark, scratch_path(spark, "statements"), _pages(spark, root))


def statement_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Dated lines whose date is impossible, quarantined per line."""
    return parsing.statement_rejects(_pages(spark, root))


def explode_lines(spark: SparkSession, root: str) -> DataFrame:
    """Numbered, stripped, non-blank lines of every distinct page."""
    return parsing.lines_once(_pages(spark, root), parsing.explode_lines)


def dated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines starting with a DD/MM/YYYY date, split into date text and rest."""
    dated = lambda pages: parsing.dated_lines(parsing.explode_lines(pages)).select(*LINE_KEY, "date_text", "rest")
    return parsing.lines_once(_pages(spark, root), dated)


def _dated(spark, root):
    return parsing.lines_once(_pages(spark, root), lambda pages: parsing.dated_lines(parsing.explode_lines(pages)))


def snapshot_entries(spark: SparkSession, root: str) -> DataFrame:
    """Balance snapshot lines as entries."""
    return parsing.snapshot_entries(_pages(spark, root))


def movement_entries(spark: SparkSession, root: str) -> DataFrame:
    """Money movement lines as entries."""
    return parsing.movement_entries(_pages(spark, root))


def repair_entries(spark: SparkSession, root: str) -> DataFrame:
    """Parsed entries with snapshot amounts and movement balances cleared."""
    return parsing.repair_entries(_pages(spark, root))


def classify_direction(spark: SparkSession, root: str) -> DataFrame:
    """Direction (credit or debit) of every entry."""
    return parsing.ingest_statements(_pages(spark, root)).select(*LINE_KEY, "amount", "direction")


def classify_category(spark: SparkSession, root: str) -> DataFrame:
    """Investment category and product detail of every entry."""
    return parsing.ingest_statements(_pages(spark, root)).select(*LINE_KEY, "description_norm", "category", "category_detail")


def normalize_text(spark: SparkSession, root: str) -> DataFrame:
    """Normalized description of every entry."""
    return parsing.ingest_statements(_pages(spark, root)).select(*LINE_KEY, "description", "description_norm")


def transaction_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    """Deduplication fingerprint of every entry."""
    return parsing.ingest_statements(_pages(spark, root)).select(*LINE_KEY, "day", "description_norm", "amount", "fingerprint")


def last_money_token(spark: SparkSession, root: str) -> DataFrame:
    """Last money token of each dated line's rest, or NULL."""
    return _dated(spark, root).select(*LINE_KEY, last_money_token_col("rest").alias("token"))


def clean_description(spark: SparkSession, root: str) -> DataFrame:
    """Each dated line's rest without money tokens, white space tidied."""
    return _dated(spark, root).select(*LINE_KEY, clean_description_col("rest").alias("description"))


def parse_amount(spark: SparkSession, root: str) -> DataFrame:
    """Exact decimal value of each dated line's last money token: 0 without one,
    NULL for one that is larger than the money type holds."""
    token = last_money_token_col("rest")
    return _dated(spark, root).select(
        *LINE_KEY,
        token.alias("token"),
        F.when(token.isNull(), F.lit(0).cast(MONEY)).otherwise(parse_money(token)).alias("amount"),
        parse_money(token).alias("balance_value"),
    )


def parse_statement_date(spark: SparkSession, root: str) -> DataFrame:
    """Leading date of each dated line, day first, else month first, else NULL."""
    return _dated(spark, root).select(*LINE_KEY, "date_text", parse_statement_date_col("date_text").alias("day"))


def upsert_daily_balances(spark: SparkSession, root: str) -> DataFrame:
    """Append the snapshots of new pages to the stored daily balances; the latest of each day.

    The stored balances of ``root`` are the read-only base of a new store.
    """
    path, pages = scratch_path(spark, "balances"), _pages(spark, root)
    batches = [r[0] for r in pages.select("batch_seq").distinct().collect()]
    store.append_daily_balances(spark, path, parsing.parse_entries(pages), batches, base=root)
    return latest_daily_balance(store.read_store_table(spark, path, store.BALANCES_TABLE, base=root))


def batch_ingest_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per account and batch: pages, entries, rejects, snapshots, new transactions."""
    return audit.batch_ingest_stats(_pages(spark, root), _stored_tx(spark, root))


def reimport_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per statement file: entries already known versus fresh ones."""
    return audit.reimport_overlap(_pages(spark, root), _stored_tx(spark, root))


def duplicate_collapse_audit(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints shared by several lines, which the ledger collapses."""
    return audit.duplicate_collapse_audit(_pages(spark, root), _stored_tx(spark, root))


def replay_ingest_batches(spark: SparkSession, root: str) -> DataFrame:
    """Ledger growth when new batches are imported one at a time in order."""
    return audit.replay_ingest_batches(_pages(spark, root), _stored_tx(spark, root))


def statement_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per statement file: days covered and days also covered by other files."""
    return audit.statement_coverage(_pages(spark, root))


def statement_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Per account and batch: entries dated before the newest day already known."""
    return audit.statement_lateness(_pages(spark, root), _stored_tx(spark, root))
