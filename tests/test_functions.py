"""Column functions: formatting round trips, normalization laws, ad-hoc SQL
and the approximate statistics against exact ones."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerspark.functions.formatting import format_date, format_money
from ledgerspark.functions.text import normalize_text, parse_money
from ledgerspark.sources.tables import read_table

AMOUNTS = [Decimal("0.00"), Decimal("0.05"), Decimal("-0.05"), Decimal("1234.56"), Decimal("-1234567.89"),
           Decimal("999.99"), Decimal("1000.00"), Decimal("-12345678901234.99")]


def test_format_money_forms_and_round_trip(spark):
    df = spark.createDataFrame([(a,) for a in AMOUNTS] + [(None,)], "amount decimal(18,2)")
    rows = df.select(
        "amount",
        format_money("amount").alias("plain"),
        format_money("amount", signed=True).alias("signed"),
        format_money("amount", missing="—").alias("shown"),
        parse_money(format_money("amount")).alias("back"),
    ).collect()
    by = {r.amount: r for r in rows}
    assert by[Decimal("1234.56")].plain == "1.234,56"
    assert by[Decimal("0.05")].plain == "0,05"
    assert by[Decimal("-1234567.89")].plain == "-1.234.567,89"
    assert by[Decimal("-1234567.89")].signed == "−1.234.567,89"
    assert by[Decimal("1234.56")].signed == "+1.234,56"
    assert by[Decimal("0.00")].signed == "0,00"
    assert by[None].shown == "—" and by[None].plain is None
    assert all(r.back == r.amount for r in rows if r.amount is not None)


def test_format_date(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 5),)], "day date")
    assert df.select(format_date("day")).first()[0] == "05/01/2024"


# Made-up descriptions with accents, odd spaces and mixed case.
TEXT = st.text(alphabet=st.sampled_from(list("aãâáàçéêíóôõúüAÃÇÉÕ ªº \t-1xyzßñÑ")), max_size=30)


@settings(max_examples=30, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_normalize_text_laws(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "d string")
    rows = df.select(normalize_text("d").alias("n"), normalize_text(normalize_text("d")).alias("nn")).collect()
    for r in rows:
        assert r.n == r.nn
        assert r.n == r.n.strip() and "  " not in r.n
        assert not any("a" <= c <= "z" for c in r.n)
        assert all(c not in r.n for c in "ãçéª")
