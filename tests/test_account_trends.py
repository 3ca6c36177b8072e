"""Recurring payments, forecasts and net worth: cases worked out by hand, and forecasts measured on the given ledger."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from ledgerspark.operators import cashflow, investments
from ledgerspark.schemas import INVESTMENT_CHANGES
from ledgerspark.sources.tables import read_table


def _month(n):
    return dt.date(2024, n, 1)


def _ledger(spark, rows):
    """A ledger from ``(month, day, description, amount)``, made up for the test."""
    rows = [("a", dt.date(2024, m, d), text, D(amount)) for m, d, text, amount in rows]
    return spark.createDataFrame(rows, "account_id string, day date, description_norm string, amount decimal(18,2)")


def test_a_series_survives_missing_statements_but_not_a_skipped_payment(spark):
    rent = [(m, 5, f"ALUGUEL 0{m}/24", "-900.00") for m in (1, 2, 4)]  # nothing at all is known of March
    gym = [(m, 9, "ACADEMIA", "-50.00") for m in (1, 2, 5, 6, 7)] + [(7, 20, "ACADEMIA", "-70.50")]
    other = [(m, 1, "SALDO DO DIA", "0.00") for m in (1, 2, 4, 5, 6, 7)] + [(m, 3, "123", "-1.00") for m in (5, 6, 7)]
    rows = cashflow.recurring_payments(_ledger(spark, rent + gym + other)).collect()
    assert sorted(tuple(r) for r in rows) == [
        ("a", "ACADEMIA", _month(5), _month(7), 3, 4, D("220.50"), D("50.00"), D("70.50"), True),
        ("a", "ALUGUEL", _month(1), _month(4), 3, 3, D("2700.00"), D("900.00"), D("900.00"), False),
    ]


def test_forecasts_are_medians_of_earlier_months(spark):
    spent = {1: "10.00", 2: "30.00", 3: "20.00", 5: "9000.00", 6: "25.01"}
    tx = _ledger(spark, [(m, 2, "X", f"-{v}") for m, v in spent.items()])
    rows = {r.month: r for r in cashflow.forecast_monthly_flows(tx).collect()}
    assert {m: (r.debits, r.expected_debits) for m, r in rows.items()} == {
        _month(5): (D("9000.00"), D("20.00")), _month(6): (D("25.01"), D("25.00")), _month(7): (None, D("25.01")),
    }
    assert all(r.expected_credits == 0 for r in rows.values())
    assert cashflow.forecast_monthly_flows(tx.where("day < '2024-03-01'")).count() == 0


def test_forecasts_use_the_past_only_and_beat_the_previous_month(spark, data_dir):
    tx = read_table(spark, f"{data_dir}/sf0.01", "ledger_transactions")
    rows = {(r.account_id, r.month): r for r in cashflow.forecast_monthly_flows(tx).collect()}
    cut = dt.date(2023, 8, 1)
    known = {(r.account_id, r.month): r for r in cashflow.forecast_monthly_flows(tx.where(F.col("day") < F.lit(cut))).collect()}
    both = [k for k in known if k in rows]
    assert len(both) > 20 and any(m == cut for _, m in both)
    assert all(known[k][4:] == rows[k][4:] for k in both)
    last, missed, repeated = {}, 0, 0
    for r in sorted(cashflow.monthly_flows(tx).collect()):
        seen = rows.get((r.account_id, r.month))
        if seen:
            missed += abs(seen.expected_debits - r.debits) + abs(seen.expected_credits - r.credits)
            repeated += abs(last[r.account_id].debits - r.debits) + abs(last[r.account_id].credits - r.credits)
        last[r.account_id] = r
    assert missed < D("0.8") * repeated


def test_net_worth_carries_both_kinds_of_balance(spark):
    reported = [("a", dt.date(2024, 1, 31), D("100.00")), ("a", dt.date(2024, 4, 2), D("-40.00")), ("a", dt.date(2024, 4, 1), D("7.00"))]
    balances = spark.createDataFrame(reported, "account_id string, day date, balance decimal(18,2)")
    entered = [
        ("a", "CDB", dt.date(2023, 6, 1), "upsert", D("10.00")), ("a", "Poupança", dt.date(2024, 2, 3), "upsert", D("5.00")),
        ("a", "POUPANCA ", dt.date(2024, 2, 3), "upsert", D("6.00")), ("a", "cdb", dt.date(2024, 3, 31), "upsert", D("12.00")),
        ("a", "LCI", dt.date(2024, 3, 1), "upsert", D("99.00")), ("a", "LCI", dt.date(2024, 3, 1), "delete", None),
        ("a", "CDB", dt.date(2024, 5, 1), "upsert", D("77.00")), ("b", "CDB", dt.date(2024, 1, 1), "upsert", D("1.00")),
    ]
    rows = [dict(zip(["account_id", "product", "day", "op", "balance"], r), change_seq=k) for k, r in enumerate(entered)]
    changes = spark.createDataFrame([tuple(r[f] for f in INVESTMENT_CHANGES.fieldNames()) for r in rows], INVESTMENT_CHANGES)
    got = sorted(tuple(r) for r in investments.net_worth_history(balances, changes).collect())
    jan, apr = dt.date(2024, 1, 31), dt.date(2024, 4, 2)
    assert got == [
        ("a", jan, D("100.00"), jan, D("10.00"), D("110.00")),
        ("a", dt.date(2024, 2, 29), D("100.00"), jan, D("16.00"), D("116.00")),
        ("a", dt.date(2024, 3, 31), D("100.00"), jan, D("18.00"), D("118.00")),
        ("a", dt.date(2024, 4, 30), D("-40.00"), apr, D("18.00"), D("-22.00")),
    ]
