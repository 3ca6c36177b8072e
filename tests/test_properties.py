"""Laws the ledger obeys: results do not depend on partitioning or on other
accounts, monthly sums are sums of daily ones, and generated statement lines
parse exactly as the plain-Python parser reads them."""

import datetime as dt
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerspark.operators import cashflow, ledger, parsing
from ledgerspark.schemas import STATEMENT_PAGES
from ledgerspark.sources.tables import read_table
from tests import brute
from tests.compare import assert_same_rows

LO, HI = dt.date(2023, 2, 15), dt.date(2023, 11, 20)


def _tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    return (
        read_table(spark, folder, "ledger_transactions"),
        read_table(spark, folder, "ledger_daily_balances"),
        read_table(spark, folder, "statement_pages"),
    )


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    tx, db, pages = _tables(spark, data_dir)
    shuffled = [(tx.repartition(n, F.rand(seed=n)), db.repartition(n, F.rand(seed=n + 1))) for n in (1, 7)]
    reports = [sorted(cashflow.monthly_cashflow(t, d, LO, HI).collect()) for t, d in shuffled]
    assert reports[0] == reports[1]
    merged = [
        sorted(ledger.merge_transactions(tx, parsing.parse_entries(pages.repartition(n, F.rand(seed=n)))).collect())
        for n in (1, 5)
    ]
    assert merged[0] == merged[1]


def test_monthly_flows_are_sums_of_daily_flows(spark, data_dir):
    tx, _, _ = _tables(spark, data_dir)
    daily = cashflow.daily_flows(tx, LO, HI).groupBy("account_id", F.trunc("day", "month").alias("month")).agg(
        F.sum("debits").alias("debits"), F.sum("credits").alias("credits")
    )
    monthly = cashflow.monthly_flows(tx, LO, HI)
    assert sorted(map(tuple, daily.collect())) == sorted(map(tuple, monthly.collect()))


def test_accounts_do_not_affect_each_other(spark, data_dir):
    tx, db, pages = _tables(spark, data_dir)
    accounts = [r[0] for r in pages.select("account_id").distinct().orderBy("account_id").limit(2).collect()]
    full = ledger.merge_transactions(tx, parsing.parse_entries(pages)).filter(F.col("account_id").isin(accounts))
    alone = ledger.merge_transactions(
        tx.filter(F.col("account_id").isin(accounts)),
        parsing.parse_entries(pages.filter(F.col("account_id").isin(accounts))),
    )
    assert sorted(full.collect()) == sorted(alone.collect())
    full_m = cashflow.monthly_cashflow(tx, db).filter(F.col("account_id").isin(accounts))
    alone_m = cashflow.monthly_cashflow(
        tx.filter(F.col("account_id").isin(accounts)), db.filter(F.col("account_id").isin(accounts))
    )
    assert sorted(full_m.collect()) == sorted(alone_m.collect())


# Generated statement lines: made up for the test, mixing valid and invalid
# dates, money tokens with and without thousands dots, minus signs in odd
# places, snapshot phrases in different cases and spacings, and odd spaces.
DATES = st.sampled_from(["02/01/2024", "31/01/2024", "01/13/2024", "30/02/2024", "29/02/2024", "29/02/2023", "2/1/2024"])
WORDS = st.sampled_from(["PIX", "Aplicação", "RESGATE", "CDB DI", "saldo do dia", "SALDO  DO DIA", "SALDO DO DIA",
                         "Cartão", "DOC1-", "1ª", "nº", "x", "Emitido em 02/01/2024"])
MONEY = st.builds(
    lambda neg, whole, cents, trail: ("-" if neg else "") + whole + "," + cents + ("-" if trail else ""),
    st.booleans(),
    st.sampled_from(["0", "12", "999", "1.000", "12.345.678", "1234", "1.23", "007"]),
    st.sampled_from(["00", "05", "99", "5"]),
    st.booleans(),
)
SPACES = st.sampled_from([" ", "  ", " ", "\t", "   "])
PIECE = st.one_of(WORDS, MONEY, st.sampled_from(["0609", "01/01", "R$"]))
LINE = st.builds(
    lambda d, sp, pieces, seps: d + sp + "".join(p + s for p, s in zip(pieces, seps)),
    DATES, SPACES, st.lists(PIECE, min_size=0, max_size=5), st.lists(SPACES, min_size=5, max_size=5),
)
PAGE = st.lists(st.one_of(LINE, WORDS, st.just("")), min_size=1, max_size=8).map(
    lambda ls: "\r\n".join(ls) if len(ls) % 2 else "\n".join(ls)
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(PAGE, min_size=1, max_size=4))
def test_generated_lines_parse_as_the_plain_parser_reads_them(spark, texts):
    rows = [{"account_id": "0001-1", "batch_seq": 1, "source_file": "f.pdf", "page_no": i + 1, "text": t}
            for i, t in enumerate(texts)]
    pages = spark.createDataFrame([tuple(r.values()) for r in rows], STATEMENT_PAGES)
    df = parsing.ingest_statements(pages)
    expected = [tuple(e[c] for c in df.columns) for e in brute.entries(rows)]
    assert_same_rows([tuple(r) for r in df.collect()], expected)
    rej = [tuple(r) for r in parsing.statement_rejects(pages).collect()]
    assert_same_rows(rej, brute.rejects(rows))
