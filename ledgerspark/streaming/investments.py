"""Investment balance changes arriving as a stream.

A streaming aggregation keeps, per account, product and day, the change with
the highest ``change_seq`` (``max`` over a struct), so a change that arrives
after a higher one of the same key cannot override it. The state lives in the
checkpoint. Each trigger appends the deciding change of the keys it touched and
rewrites nothing, so readers always find a table; reading it takes the last
change per key, which makes a repeated trigger harmless.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators.ledger import INVESTMENT_KEY, resolve_investment_balances
from ledgerspark.schemas import INVESTMENT_CHANGES
from ledgerspark.sources.store import CHANGES_TABLE, append_investment_changes, read_store_table


def _append_deciding(root: str):
    def run(batch: DataFrame, epoch_id: int) -> None:
        append_investment_changes(batch.sparkSession, root, batch.select(*INVESTMENT_KEY, "last.*"))

    return run


def resolve_investment_stream(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the stream of change files in ``landing`` into the investment changes of the ledger at ``root``."""
    reader = spark.readStream.schema(INVESTMENT_CHANGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    changes = reader.parquet(landing)
    last = changes.groupBy(*INVESTMENT_KEY).agg(F.max(F.struct("change_seq", "op", "balance")).alias("last"))
    writer = (
        last.writeStream.outputMode("update")
        .foreachBatch(_append_deciding(root))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_resolved(spark: SparkSession, root: str) -> DataFrame:
    """The current balance per account, product and day."""
    return resolve_investment_balances(read_store_table(spark, root, CHANGES_TABLE))
