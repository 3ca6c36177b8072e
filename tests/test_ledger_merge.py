"""Merging new statement pages into the ledger, checked against a plain-Python
merge, plus the store's retry and re-import guarantees."""

import os
from collections import Counter, defaultdict

import pytest

from ledgerspark.operators import parsing
from ledgerspark.plans import statements
from ledgerspark.schemas import STATEMENT_PAGES
from ledgerspark.session import scratch_path
from ledgerspark.sources import store
from ledgerspark.sources.tables import read_table
from tests import brute
from tests.compare import assert_same_rows

TX_COLS = [
    "account_id", "batch_seq", "source_file", "page_no", "line_no", "day", "description",
    "description_norm", "amount", "balance", "direction", "category", "category_detail",
    "fingerprint", "month",
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    pages = brute.read_rows(folder, "statement_pages")
    stored = brute.read_rows(folder, "ledger_transactions")
    entries = brute.entries(pages)
    return folder, pages, stored, entries


def _with_month(e):
    return dict(e, month=e["day"].replace(day=1))


def test_upsert_daily_balances(spark, case):
    folder, pages, stored, entries = case
    cands = brute.read_rows(folder, "ledger_daily_balances") + [
        e for e in entries if e["kind"] == "snapshot" and e["balance"] is not None
    ]
    latest = {}
    for c in sorted(cands, key=brute.arrival):
        latest[(c["account_id"], c["day"])] = c
    cols = ["account_id", "day", "balance", "batch_seq", "source_file", "page_no", "line_no"]
    expected = [tuple(c[k] for k in cols) for c in latest.values()]
    actual = statements.upsert_daily_balances(spark, folder)
    assert_same_rows([tuple(r) for r in actual.collect()], expected)


def test_batch_ingest_stats(spark, case):
    folder, pages, stored, entries = case
    _, appended = brute.merged_ledger(stored, entries)
    batches = {(p["account_id"], p["batch_seq"]) for p in pages}
    npages = Counter((p["account_id"], p["batch_seq"]) for p in brute.distinct_pages(pages))
    nent = Counter((e["account_id"], e["batch_seq"]) for e in entries)
    nrej = Counter((r[0], r[1]) for r in brute.rejects(pages))
    nsnap = Counter((e["account_id"], e["batch_seq"]) for e in entries if e["kind"] == "snapshot")
    nnew = Counter((e["account_id"], e["batch_seq"]) for e in appended)
    expected = [(a, b, npages[(a, b)], nent[(a, b)], nrej[(a, b)], nsnap[(a, b)], nnew[(a, b)]) for a, b in batches]
    actual = statements.batch_ingest_stats(spark, folder)
    assert_same_rows([tuple(r) for r in actual.collect()], expected)


def test_reimport_overlap(spark, case):
    folder, pages, stored, entries = case
    keys = {(r["account_id"], r["fingerprint"]) for r in stored}
    seen = set()
    known = Counter()
    n = Counter()
    for e in sorted(entries, key=brute.arrival):
        f = (e["account_id"], e["batch_seq"], e["source_file"])
        k = (e["account_id"], e["fingerprint"])
        n[f] += 1
        if k in keys or k in seen:
            known[f] += 1
        seen.add(k)
    files = {(p["account_id"], p["batch_seq"], p["source_file"]) for p in pages}
    expected = [
        f + (n[f], known[f], n[f] - known[f], (known[f] / n[f]) if n[f] else None) for f in files
    ]
    actual = statements.reimport_overlap(spark, folder)
    assert_same_rows([tuple(r) for r in actual.collect()], expected)


def test_duplicate_collapse_audit(spark, case):
    folder, pages, stored, entries = case
    groups = defaultdict(list)
    for r in stored:
        groups[(r["account_id"], r["fingerprint"])].append((0, r))
    for e in entries:
        groups[(e["account_id"], e["fingerprint"])].append((1, e))
    expected = []
    for (acct, fp), rows in groups.items():
        if len(rows) < 2:
            continue
        prio, kept = min(rows, key=lambda pr: (pr[0],) + brute.arrival(pr[1]))
        r0 = rows[0][1]
        expected.append(
            (acct, fp, len(rows), len({r["source_file"] for _, r in rows}), r0["day"], r0["description_norm"],
             r0["amount"], kept["batch_seq"], kept["source_file"])
        )
    actual = statements.duplicate_collapse_audit(spark, folder)
    assert_same_rows([tuple(r) for r in actual.collect()], expected)


def test_replay_ingest_batches_matches_one_at_a_time(spark, case):
    folder, pages, stored, entries = case
    rows = Counter(r["account_id"] for r in stored)
    ledger = list(stored)
    expected = []
    for b in sorted({p["batch_seq"] for p in pages}):
        batch_entries = [e for e in entries if e["batch_seq"] == b]
        _, appended = brute.merged_ledger(ledger, batch_entries)
        ledger = ledger + appended
        got = Counter(e["account_id"] for e in appended)
        for acct in sorted({p["account_id"] for p in pages if p["batch_seq"] == b}):
            rows[acct] += got[acct]
            expected.append((acct, b, got[acct], rows[acct]))
    actual = statements.replay_ingest_batches(spark, folder)
    assert_same_rows([tuple(r) for r in actual.collect()], expected)


def test_missing_ledger_opens_empty_but_typed(spark):
    path = scratch_path(spark, "absent")
    opened = store.open_ledger(spark, path)
    assert opened.transactions.count() == 0
    assert opened.transactions.schema == store.read_store_table(spark, path, store.TRANSACTIONS_TABLE).schema
    assert [f.dataType.simpleString() for f in opened.transactions.schema][8] == "decimal(18,2)"
    assert spark.sql("SELECT count(*) FROM balance_by_day").first()[0] == 0


def test_statement_coverage(spark, case):
    folder, pages, stored, entries = case
    days = defaultdict(set)
    n = Counter()
    files_on = defaultdict(set)
    for e in entries:
        f = (e["account_id"], e["batch_seq"], e["source_file"])
        days[f].add(e["day"])
        n[f] += 1
        files_on[(e["account_id"], e["day"])].add(f)
    expected = []
    for f, ds in days.items():
        shared = sum(1 for d in ds if len(files_on[(f[0], d)]) > 1)
        expected.append(f + (min(ds), max(ds), n[f], len(ds), shared, shared == len(ds)))
    actual = statements.statement_coverage(spark, folder)
    assert_same_rows([tuple(r) for r in actual.collect()], expected)


def test_statement_lateness(spark, case):
    folder, pages, stored, entries = case
    known = {}
    for r in stored:
        known[r["account_id"]] = max(known.get(r["account_id"], r["day"]), r["day"])
    by_batch = defaultdict(list)
    for e in entries:
        by_batch[(e["account_id"], e["batch_seq"])].append(e["day"])
    expected = []
    for acct, b in sorted(by_batch):
        days = by_batch[(acct, b)]
        k = known.get(acct)
        late = sum(1 for d in days if k is not None and d < k)
        lag = max((k - min(days)).days, 0) if k is not None else None
        expected.append((acct, b, len(days), min(days), max(days), k, late, lag))
        known[acct] = max(k, max(days)) if k is not None else max(days)
    actual = statements.statement_lateness(spark, folder)
    assert_same_rows([tuple(r) for r in actual.collect()], expected)


def _page(account, batch, text, page=1):
    return (account, batch, f"{account}-{batch}.txt", page, text)


def test_pages_may_arrive_in_any_order_and_pieces(spark):
    """Made-up pages: two accounts share a batch, a lower batch comes late, one page is sent twice."""
    rows = [
        _page("A", 5, "02/01/2024 PIX LOJA -10,00\n02/01/2024 SALDO DO DIA 90,00"),
        _page("B", 5, "03/01/2024 PIX LOJA -20,00\n30/02/2024 PIX LOJA -1,00"),
        _page("A", 4, "02/01/2024 PIX LOJA -10,00"),
        _page("A", 5, "05/02/2024 PIX BAR -30,00", page=2),
    ]
    pages = [spark.createDataFrame([r], STATEMENT_PAGES) for r in rows]
    pieces, whole = scratch_path(spark, "pieces"), scratch_path(spark, "whole")
    for part in [*pages, pages[0]]:
        store.ingest_into_ledger(spark, pieces, part)
    store.ingest_into_ledger(spark, whole, spark.createDataFrame(rows, STATEMENT_PAGES))
    a, b = store.open_ledger(spark, pieces, False), store.open_ledger(spark, whole, False)
    assert sorted(a.transactions.collect()) == sorted(b.transactions.collect())
    assert sorted(a.daily_balances.collect()) == sorted(b.daily_balances.collect())
    assert sorted(a.rejects.collect()) == sorted(b.rejects.collect())
    kept = {(r.account_id, r.batch_seq, str(r.amount)) for r in a.transactions.collect()}
    assert kept == {("A", 4, "-10.00"), ("A", 5, "0.00"), ("A", 5, "-30.00"), ("B", 5, "-20.00")}


def test_stored_rows_stay_whatever_their_batch(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    stored = read_table(spark, folder, "ledger_transactions")
    root = scratch_path(spark, "renumbered")
    store.seed_ledger(spark, root, stored.withColumn("batch_seq", stored.batch_seq + 50))
    store.ingest_into_ledger(spark, root, read_table(spark, folder, "statement_pages"))
    tx = store.read_transactions(spark, root)
    assert tx.count() == tx.select("account_id", "fingerprint").distinct().count()
    assert tx.where("batch_seq > 50").count() == stored.count()


def test_a_table_with_a_folder_per_batch_keeps_its_rows(spark):
    """Made-up pages, added to balances that are stored in a folder for each batch."""
    root = scratch_path(spark, "folders")
    pages = lambda n: spark.createDataFrame([_page("A", n, f"0{n}/01/2024 SALDO DO DIA {n},00")], STATEMENT_PAGES)
    entries = parsing.parse_entries(pages(1)).select(*store.BALANCE_COLUMNS)
    entries.write.partitionBy("batch_seq").parquet(f"{root}/{store.BALANCES_TABLE}.parquet")
    store.ingest_into_ledger(spark, root, pages(2))
    assert sorted(r.batch_seq for r in store.open_ledger(spark, root, False).daily_balances.collect()) == [1, 2]
