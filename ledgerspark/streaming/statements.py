"""Statement pages arriving as files, merged into the stored ledger.

Each micro-batch runs the same merge as a batch ingest (``foreachBatch``), and
that merge takes pages in any order and in any pieces, so results do not depend
on micro-batch boundaries or on how batches are spread over files. There is no
watermark: statements of any age are accepted, and the ledger itself is the
state that every line is deduplicated against. Progress lives in the checkpoint;
a micro-batch re-run after a failure adds only what the first run did not.

The daily and monthly cash flows are read from the ledger, so they are current
after every micro-batch and count each transaction once.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators import cashflow
from ledgerspark.schemas import STATEMENT_PAGES
from ledgerspark.sources import store


def _ingest_micro_batch(root: str, base: str | None):
    def run(batch: DataFrame, epoch_id: int) -> None:
        store.ingest_into_ledger(batch.sparkSession, root, batch.select(*STATEMENT_PAGES.fieldNames()), base=base)

    return run


def start_statement_stream(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    base: str | None = None,
):
    """Start the stream from the ``landing`` folder of statement-page Parquet
    files into the ledger at ``root`` (over ``base`` when given); returns the
    ``StreamingQuery``."""
    reader = spark.readStream.schema(STATEMENT_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    pages = reader.parquet(landing)
    writer = pages.writeStream.foreachBatch(_ingest_micro_batch(root, base)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def daily_flows_from_store(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Daily money out and in per account over the whole ledger."""
    return cashflow.daily_flows(store.read_transactions(spark, root, base))


def monthly_cashflow_from_store(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Monthly cash flow with opening balances over the whole ledger."""
    ledger = store.open_ledger(spark, root, register_views=False, base=base)
    return cashflow.monthly_cashflow(ledger.transactions, ledger.daily_balances)
