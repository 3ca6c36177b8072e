"""The parsing jobs over whole statement tables agree with a plain-Python
parser, on the regular tables and on the copy with odd rows."""

import os

import pytest

from ledgerspark.operators import parsing
from ledgerspark.plans import statements
from tests import brute
from tests.compare import assert_same_rows

FOLDERS = ["sf0.01", "odd"]
KEY = ["account_id", "batch_seq", "source_file", "page_no", "line_no"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    return folder, brute.read_rows(folder, "statement_pages")


def test_explode_lines(spark, case):
    folder, pages = case
    expected = [
        (p["account_id"], p["batch_seq"], p["source_file"], p["page_no"], i, line)
        for p, i, line in brute.lines(pages)
    ]
    actual = [tuple(r) for r in statements.explode_lines(spark, folder).collect()]
    assert_same_rows(actual, expected)


def test_dated_lines(spark, case):
    folder, pages = case
    expected = [
        (p["account_id"], p["batch_seq"], p["source_file"], p["page_no"], i, d, rest)
        for p, i, line, d, rest in brute.dated(pages)
    ]
    actual = [tuple(r) for r in statements.dated_lines(spark, folder).collect()]
    assert_same_rows(actual, expected)


def test_statement_rejects(spark, case):
    folder, pages = case
    actual = [tuple(r) for r in statements.statement_rejects(spark, folder).collect()]
    assert_same_rows(actual, brute.rejects(pages))


def test_ingest_statements(spark, case):
    folder, pages = case
    df = statements.ingest_statements(spark, folder)
    cols = df.columns
    expected = [tuple(e[c] for c in cols) for e in brute.entries(pages)]
    assert_same_rows([tuple(r) for r in df.collect()], expected)


def test_repair_entries(spark, case):
    folder, pages = case
    expected = []
    for e in brute.entries(pages, raw=True):
        snap_text = e["description"] == "SALDO DO DIA"
        expected.append(
            tuple(e[c] for c in KEY)
            + (e["description"], None if snap_text else e["amount"], e["balance"] if snap_text else None)
        )
    actual = [tuple(r) for r in statements.repair_entries(spark, folder).collect()]
    assert_same_rows(actual, expected)


def test_parse_statement_date(spark, case):
    folder, pages = case
    expected = [
        (p["account_id"], p["batch_seq"], p["source_file"], p["page_no"], i, d, brute.parse_date(d))
        for p, i, line, d, rest in brute.dated(pages)
    ]
    actual = [tuple(r) for r in statements.parse_statement_date(spark, folder).collect()]
    assert_same_rows(actual, expected)


def test_parse_amount(spark, case):
    folder, pages = case
    expected = []
    for p, i, line, d, rest in brute.dated(pages):
        tokens = brute.MONEY.findall(rest)
        tok = tokens[-1] if tokens else None
        value = brute.money(tok)
        expected.append(
            (p["account_id"], p["batch_seq"], p["source_file"], p["page_no"], i, tok)
            + (value if value is not None else brute.Decimal("0.00"), value)
        )
    actual = [tuple(r) for r in statements.parse_amount(spark, folder).collect()]
    assert_same_rows(actual, expected)


def test_snapshot_and_movement_entries(spark, case):
    folder, pages = case
    raw = brute.entries(pages, raw=True)
    snaps = [tuple(e[c] for c in KEY) + (e["day"], e["description"], brute.Decimal("0.00"), e["balance"])
             for e in raw if e["kind"] == "snapshot"]
    moves = [tuple(e[c] for c in KEY) + (e["day"], e["description"], e["amount"], None)
             for e in raw if e["kind"] == "movement"]
    assert_same_rows([tuple(r) for r in statements.snapshot_entries(spark, folder).collect()], snaps)
    assert_same_rows([tuple(r) for r in statements.movement_entries(spark, folder).collect()], moves)


def test_token_and_clean_description(spark, case):
    folder, pages = case
    tokens, cleaned = [], []
    for p, i, line, d, rest in brute.dated(pages):
        key = (p["account_id"], p["batch_seq"], p["source_file"], p["page_no"], i)
        found = brute.MONEY.findall(rest)
        tokens.append(key + (found[-1] if found else None,))
        cleaned.append(key + (brute.re.sub(r"\s+", " ", brute.MONEY.sub("", rest)).strip(),))
    assert_same_rows([tuple(r) for r in statements.last_money_token(spark, folder).collect()], tokens)
    assert_same_rows([tuple(r) for r in statements.clean_description(spark, folder).collect()], cleaned)


def test_entry_projections(spark, case):
    folder, pages = case
    entries = brute.entries(pages)
    for job, cols in [
        (statements.classify_direction, ["amount", "direction"]),
        (statements.classify_category, ["description_norm", "category", "category_detail"]),
        (statements.normalize_text, ["description", "description_norm"]),
        (statements.transaction_fingerprint, ["day", "description_norm", "amount", "fingerprint"]),
    ]:
        expected = [tuple(e[c] for c in KEY + cols) for e in entries]
        df = job(spark, folder)
        assert df.columns == KEY + cols
        assert_same_rows([tuple(r) for r in df.collect()], expected)


def test_equal_lines_collapse_only_between_pages_of_one_number(spark):
    # Made-up pages: a copy, other texts under the same number, and numbers that are missing.
    first, second = "01/02/2024 PIX ANA -1,00\n02/02/2024 TED 5,00", "01/02/2024 PIX  ANA -1,00\n02/02/2024 TED 6,00"
    rows = [("a", 1, "f", 1, first), ("a", 1, "f", 1, first), ("a", 1, "f", 1, second), ("a", 1, "f", 2, first),
            ("b", None, "f", None, first), ("b", None, "f", None, first), ("b", 1, None, 1, second), ("c", 1, "f", 1, None)]
    pages = spark.createDataFrame(rows, "account_id string, batch_seq long, source_file string, page_no int, text string")
    once, copied = parsing.split_copies(pages)
    assert (once.count(), copied.count()) == (3, 5)
    every_row = [tuple(r) for r in parsing.parse_entries(pages).drop("kind").collect()]
    assert_same_rows([tuple(r) for r in parsing.ingest_statements(pages).collect()], list(set(every_row)))
    assert len(every_row) == 14 and len(set(every_row)) == 9
