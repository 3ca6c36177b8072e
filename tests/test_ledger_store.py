"""The stored ledger: compaction, pruned reads, withdrawals and amounts without a value.

All statement pages here are made up for the tests."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerspark.operators import ledger as ops
from ledgerspark.operators import parsing, periods
from ledgerspark.plans import statements
from ledgerspark.schemas import REPORT_REQUESTS, STATEMENT_PAGES
from ledgerspark.session import scratch_path
from ledgerspark.sources import store
from ledgerspark.sources.tables import read_table, table_path


def pages_of(spark, *rows):
    return spark.createDataFrame([(a, b, f"{a}-{b}.txt", 1, text) for a, b, text in rows], STATEMENT_PAGES)


@pytest.fixture
def many_small_ingests(spark):
    root = scratch_path(spark, "small")
    for a, b, text in [
        ("A", 3, "02/01/2024 PIX LOJA -10,00\n05/02/2024 PIX BAR -30,00"), ("A", 2, "02/01/2024 PIX LOJA -10,00"),
        ("B", 3, "07/03/2024 TED 50,00\n02/01/2024 PIX LOJA -10,00"),
    ]:
        store.ingest_into_ledger(spark, root, pages_of(spark, (a, b, text)))
    return root


def ledger_rows(spark, root):
    return sorted(store.read_transactions(spark, root).collect())


def scans(df):
    return [x for x in df._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan parquet" in x]


def test_compaction_changes_no_result_and_stores_each_row_once(spark, many_small_ingests):
    root, before = many_small_ingests, ledger_rows(spark, many_small_ingests)
    late = pages_of(spark, ("A", 1, "05/02/2024 PIX BAR -30,00\n09/02/2024 TED 1,00"), ("B", 9, "07/03/2024 TED 50,00"))
    plain = scratch_path(spark, "plain")
    store.ingest_into_ledger(spark, plain, pages_of(spark, ("A", 3, "02/01/2024 PIX LOJA -10,00\n05/02/2024 PIX BAR -30,00")))
    store.ingest_into_ledger(spark, plain, pages_of(spark, ("A", 2, "02/01/2024 PIX LOJA -10,00")))
    store.ingest_into_ledger(spark, plain, pages_of(spark, ("B", 3, "07/03/2024 TED 50,00\n02/01/2024 PIX LOJA -10,00")))
    for number in (1, 2):
        store.compact_ledger(spark, root)
        assert ledger_rows(spark, root) == before
        assert store.read_store_table(spark, root, f"{store.SETTLED_TABLE}-{number}").count() == len(before) == 4
    for r in (root, plain):
        store.ingest_into_ledger(spark, r, late)
    assert ledger_rows(spark, root) == ledger_rows(spark, plain)
    assert {(r.batch_seq, r.day.month) for r in store.read_transactions(spark, root).where("account_id = 'A'").collect()} == {(2, 1), (1, 2)}


def test_a_compaction_that_stopped_midway_is_ignored(spark, many_small_ingests):
    root, before = many_small_ingests, ledger_rows(spark, many_small_ingests)
    part = store.read_transactions(spark, root).limit(1)
    part.write.partitionBy("month").parquet(table_path(root, f"{store.SETTLED_TABLE}-1"))
    assert ledger_rows(spark, root) == before
    store.compact_ledger(spark, root)
    assert ledger_rows(spark, root) == before


def test_a_report_over_one_month_opens_only_its_files(spark, many_small_ingests):
    def january():
        tx = store.read_transactions(spark, many_small_ingests)
        return tx.where((tx.month == dt.date(2024, 1, 1)) & (tx.day <= dt.date(2024, 1, 31)))

    assert all("PartitionFilters: [isnotnull(month" in s and "LessThanOrEqual(day" in s for s in scans(january()))
    assert all("month=2024-01-01" in f for f in january().inputFiles()) or january().count() == 2
    store.compact_ledger(spark, many_small_ingests)
    plan = january()._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and january().count() == 2


def test_an_ingest_looks_up_only_its_own_batches(spark, many_small_ingests):
    rows = store.read_store_table(spark, many_small_ingests, store.BALANCES_TABLE)
    store.append_daily_balances(
        spark, many_small_ingests,
        statements.parsing.parse_entries(pages_of(spark, ("A", 3, "02/01/2024 SALDO DO DIA 9,00"), ("A", 4, "02/01/2024 SALDO DO DIA 8,00"))), [3, 4],
    )
    lacking = store._lacking(spark, rows, [3], many_small_ingests, store.BALANCES_TABLE, None)
    assert any("PartitionFilters" in s and "batch_seq" in s.split("PartitionFilters")[1].split("]")[0] for s in scans(lacking))


def test_amounts_beyond_the_money_type_are_rejected(spark):
    root = scratch_path(spark, "large")
    large = "02/01/2024 TED 99.999.999.999.999.999,99"
    pages = pages_of(spark, ("A", 1, f"{large}\n03/01/2024 TED 9.999.999.999.999.999,99\n04/01/2024 SALDO DO DIA 99.999.999.999.999.999,99"))
    store.ingest_into_ledger(spark, root, pages)
    assert [r.amount for r in store.read_transactions(spark, root).collect()] == [Decimal("9999999999999999.99")]
    rejects = store.read_store_table(spark, root, store.REJECTS_TABLE).collect()
    assert sorted(r.line_no for r in rejects) == [1, 3] and large in {r.line for r in rejects}


def test_ingest_statements_writes_entries_and_rejects(spark):
    root = scratch_path(spark, "entries")
    pages = pages_of(spark, ("A", 1, "30/02/2024 PIX -1,00\n02/01/2024 PIX -1,00"))
    entries = store.write_entries(spark, root, pages.union(pages))
    assert [(r.line_no, r.amount) for r in entries.collect()] == [(2, Decimal("-1.00"))]
    assert [r.line for r in store.read_store_table(spark, root, store.REJECTS_TABLE).collect()] == ["30/02/2024 PIX -1,00"]


def test_snapshots_are_appended_once(spark):
    root = scratch_path(spark, "snapshots")
    entries = statements.parsing.parse_entries(pages_of(spark, ("A", 1, "02/01/2024 SALDO DO DIA 5,00\n02/01/2024 SALDO DO DIA 6,00")))
    for _ in range(2):
        store.append_daily_balances(spark, root, entries, [1])
        stored = store.read_store_table(spark, root, store.BALANCES_TABLE)
        assert stored.count() == 2 and [r.balance for r in ops.latest_daily_balance(stored).collect()] == [Decimal("6.00")]


def test_opening_a_ledger_can_create_its_absent_tables(spark):
    root = scratch_path(spark, "fresh")
    assert store.open_ledger(spark, root, create=True, base=f"{root}/nowhere").transactions.count() == 0
    assert all(os.path.isdir(table_path(root, name).removeprefix("file:")) for name in store.STORE_SCHEMAS)


def test_requests_prune_a_ledger_stored_by_month(spark, many_small_ingests):
    store.compact_ledger(spark, many_small_ingests)
    ask = spark.createDataFrame([(1, "A", "2024-01-01", "2024-01-31", dt.date(2024, 5, 1))], REPORT_REQUESTS)
    path = scratch_path(spark, "requests")
    ask.write.parquet(path)
    # So small a ledger would be broadcast itself; at size, the requests are.
    found = periods.filter_period(F.broadcast(spark.read.parquet(path)), store.read_transactions(spark, many_small_ingests))
    assert [r.amount for r in found.collect()] == [Decimal("-10.00")]
    assert any("dynamicpruning" in s for s in scans(found))


def test_numbers_follow_arrival_within_a_dominant_account(spark):
    keys = [("A", b, f"f{f}", p, n) for b in (2, 10) for f in (1, 10, 2) for p in (1, 2) for n in (3, 20)] + [("B", 1, "x", 1, 1)]
    tx = spark.createDataFrame([(*k, str(i)) for i, k in enumerate(keys)], "account_id string, batch_seq long, source_file string, page_no int, line_no int, fingerprint string")
    got = {r.fingerprint: (r.account_id, r.txn_no) for r in ops.number_transactions(tx.repartition(4)).collect()}
    ordered = sorted(range(len(keys)), key=lambda i: keys[i])
    assert [got[str(i)] for i in ordered] == [("A", n) for n in range(1, 25)] + [("B", 1)]


def test_a_ledger_fed_in_order_is_read_without_grouping(spark):
    root, plan = scratch_path(spark, "in-order"), lambda: store.read_transactions(spark, root)._jdf.queryExecution().executedPlan().toString()
    for batch in (2, 3):
        store.ingest_into_ledger(spark, root, pages_of(spark, ("A", batch, f"02/01/2024 PIX LOJA -10,00\n0{batch}/02/2024 TED 1,00")))
        assert "Aggregate" not in plan()
    assert sorted((r.day.month, r.batch_seq) for r in store.read_transactions(spark, root).collect()) == [(1, 2), (2, 2), (2, 3)]
    store.ingest_into_ledger(spark, root, pages_of(spark, ("A", 1, "02/01/2024 PIX LOJA -10,00")))
    assert sorted((r.day.month, r.batch_seq) for r in store.read_transactions(spark, root).collect()) == [(1, 1), (2, 2), (2, 3)]


def test_transactions_are_laid_out_without_moving_their_fingerprints(spark):
    """Made-up lines; one of the stored fingerprints says something else than its row."""
    text = "02/01/2024 PIX LOJA -10,00\n03/02/2024 PIX BAR 20,00\n04/02/2024 SALDO DO DIA 90,00"
    rows = parsing.parse_entries(spark.createDataFrame([("A", 1, "a.txt", 1, text)], STATEMENT_PAGES)).drop("kind")
    rows = rows.withColumn("month", F.trunc("day", "month"))
    rows = rows.withColumn("fingerprint", F.when(F.col("line_no") == 2, "given").otherwise(F.col("fingerprint")))
    root = scratch_path(spark, "laid-out")
    store.seed_ledger(spark, root, rows)
    assert sorted(store.read_transactions(spark, root).collect()) == sorted(rows.collect())
    plan = store._moved_transactions(rows, "month")._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("RebalancePartitions")
    assert "sha1" in above and "AS follows" in below
