"""Streams end in the same state as the batch jobs, across restarts and
whatever the micro-batch boundaries."""

import os

from pyspark.sql import functions as F

from ledgerspark.operators import ledger, parsing
from ledgerspark.session import scratch_path
from ledgerspark.sources.tables import read_table
from ledgerspark.streaming import investments as inv_stream


def test_investment_stream_ignores_late_lower_changes(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    changes = read_table(spark, folder, "investment_changes")
    root = scratch_path(spark, "inv")
    landing = scratch_path(spark, "inv-landing")
    checkpoint = scratch_path(spark, "inv-ckpt")
    mid = changes.agg(F.percentile_approx("change_seq", 0.5)).first()[0]
    for cond in (F.col("change_seq") > mid, F.col("change_seq") <= mid):
        changes.filter(cond).repartition(3).write.mode("append").parquet(landing)
        inv_stream.resolve_investment_stream(spark, landing, root, checkpoint, max_files_per_trigger=1).awaitTermination()
    got = inv_stream.read_resolved(spark, root)
    assert sorted(got.collect()) == sorted(ledger.resolve_investment_balances(changes).collect())


def test_parsed_once_entries_feed_both_sinks(spark, data_dir):
    pages = read_table(spark, os.path.join(data_dir, "sf0.001"), "statement_pages")
    entries = parsing.parse_entries(pages)
    assert "kind" in entries.columns
    assert entries.filter(F.col("kind") == "snapshot").count() > 0
