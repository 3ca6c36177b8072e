"""Shards of equal row counts that all match the mixture of sources.

The rows of each source are put in a seeded random order, and each gets its
fractional rank in it, between 0 and 1. A seeded offset per source, of less than
one row, keeps sources with few rows from all standing at the same ranks. Sorted by fractional rank, sources
interleave in proportion to their sizes, and cutting that order into equal
pieces gives every shard the mixture of the whole.

Ranks come from counts: rows fall into many small cells in the order of the
sort key, a running sum over the cells tells how many rows stand before each,
and only the rows of one cell are sorted together. So a source that holds most
of the rows, or all of them, is ranked by many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Rows that one cell holds on average.
CELL_ROWS = 2_000


def _ranked(df: DataFrame, by: list[str], position: Column, order: list[str], cells: int, rank: str) -> DataFrame:
    """Add the 0-based ``rank`` of each row among the rows that agree in ``by``.

    ``position`` is in [0, 1) and rises with ``order``; it decides the cell.
    """
    df = df.withColumn("_cell", F.floor(position * cells))
    counts = df.groupBy(*by, "_cell").agg(F.count("*").alias("_n"))
    # The running sum is taken in two steps, so no window holds more than about the root of all cells.
    block = F.floor(F.col("_cell") / int(cells**0.5 + 1))
    counts = counts.withColumn("_block", block)
    blocks = counts.groupBy(*by, "_block").agg(F.sum("_n").alias("_rows"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    of_blocks = before.partitionBy(*by) if by else before.partitionBy(F.lit(0))
    blocks = blocks.withColumn("_start", F.coalesce(F.sum("_rows").over(of_blocks.orderBy("_block")), F.lit(0)))
    starts = (
        counts.withColumn("_b", F.coalesce(F.sum("_n").over(before.partitionBy(*by, "_block").orderBy("_cell")), F.lit(0)))
        .join(blocks.select(*by, "_block", "_start"), [*by, "_block"])
        .select(*by, "_cell", (F.col("_b") + F.col("_start")).alias("_before"))
    )
    inside = F.row_number().over(Window.partitionBy(*by, "_cell").orderBy(*order)) - 1
    return (
        df.withColumn("_inside", inside)
        .join(starts, [*by, "_cell"])
        .withColumn(rank, F.col("_before") + F.col("_inside"))
        .drop("_cell", "_before", "_inside")
    )


def assign_shards(docs: DataFrame, n_shards: int = 8, seed: int = 17, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Give every row a ``shard`` (0 to ``n_shards`` - 1) and a gapless ``slot`` in it.

    ``docs`` needs ``doc_id`` and ``source``. Returns ``row`` (the input row as a
    struct, whatever its columns are called), ``shard`` and ``slot``. Shards
    differ by one row at most, and each holds each source's share up to a few
    rows. Nulls in ``source`` form a source of their own. The order is a hash of
    id and seed; repeated rows are equal in it, so it doesn't matter which of
    them goes first. An empty table gives no rows.
    """
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    rows = docs.select(
        F.struct("*").alias("row"),
        F.xxhash64(source).alias("_source"),
        F.xxhash64(F.lit(seed), F.col("doc_id")).alias("_hash"),
        F.xxhash64(F.lit(seed + 1), F.col("doc_id")).alias("_tie"),
    )
    sizes = rows.groupBy("_source").agg(F.count("*").alias("_size"))
    total = sizes.agg(F.sum("_size")).first()[0] or 0
    cells = max(1, total // cell_rows)
    uniform = F.col("_hash") / F.lit(2.0**64) + 0.5
    ranked = _ranked(rows, ["_source"], F.least(uniform, F.lit(1 - 2.0**-53)), ["_hash", "_tie"], cells, "_rank")
    # From 0 up to, but not including, 1.
    offset = F.shiftrightunsigned(F.xxhash64(F.lit(seed + 2), F.col("_source")), 11) / F.lit(2.0**53)
    at = F.least((F.col("_rank") + offset) / F.col("_size"), F.lit(1 - 2.0**-53))
    placed = ranked.join(sizes, "_source").withColumn("_at", at)
    placed = _ranked(placed, [], F.col("_at"), ["_at", "_source"], cells, "_place")
    # Whole-number arithmetic, so a place never lands on the wrong side of a cut.
    cut = placed.withColumn("_shard", F.expr(f"_place * {n_shards}L div {max(total, 1)}L"))
    first = F.expr(f"(_shard * {total}L + {n_shards - 1}L) div {n_shards}L")
    return cut.select("row", F.col("_shard").cast("int").alias("shard"), (F.col("_place") - first).alias("slot"))
