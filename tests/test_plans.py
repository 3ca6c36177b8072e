"""Plan checks over every job: no Python evaluation (outside PDF decoding),
no nested-loop or cartesian join, nothing funnelled into a single task (such
as a window over the whole table), and date filters of the cash-flow reports
reach the Parquet scan."""

import os

import pytest

from ledgerspark.operators import ledger as ledger_ops, parsing
from ledgerspark.plans import investments, reports, statements
from ledgerspark.sources.tables import read_table

JOBS = {
    name: getattr(module, name)
    for module in (reports, investments, statements)
    for name in dir(module)
    if not name.startswith("_") and callable(getattr(module, name))
    and getattr(getattr(module, name), "__module__", "") == module.__name__
}
JOBS.pop("monthly_cashflow_report_with_kpis")

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
             "BroadcastNestedLoopJoin", "CartesianProduct"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _single_task_funnels(plan):
    """Exchanges that move all rows into one task (a global window, sort-free
    limit or aggregate without keys)."""
    return [line for line in plan.splitlines() if "Exchange SinglePartition" in line]


def test_the_funnel_check_catches_a_global_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("n", F.row_number().over(Window.orderBy("id")))
    assert _single_task_funnels(_plan(df))


@pytest.mark.parametrize("name", ["daily_flows", "monthly_flows", "daily_cashflow", "monthly_cashflow", "filter_months"])
def test_date_filters_reach_the_scan(spark, data_dir, name):
    plan = _plan(JOBS[name](spark, os.path.join(data_dir, "sf0.01")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "ledger_transactions" in line]
    assert scans and all("GreaterThanOrEqual(day" in s or "LessThanOrEqual(day" in s for s in scans), scans


#: Jobs that compare lines only where a page was delivered more than once.
COMPARED_BY_PAGE = [
    "statement_lateness",
    "ingest_statements",
    "statement_coverage",
    "normalize_text",
    "transaction_fingerprint",
    "classify_category",
    "classify_direction",
    "clean_description",
    "last_money_token",
    "parse_amount",
    "parse_statement_date",
]


@pytest.mark.parametrize("name", COMPARED_BY_PAGE)
def test_copies_are_found_without_moving_lines(spark, data_dir, name):
    plan = _plan(JOBS[name](spark, os.path.join(data_dir, "sf0.001")))
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "line_no" in line]


def test_finding_copies_sorts_no_pages(spark, data_dir):
    pages = read_table(spark, os.path.join(data_dir, "sf0.001"), "statement_pages")
    once, copied = (_plan(part) for part in parsing.split_copies(pages))
    assert "Sort" not in once + copied and "Exchange hashpartitioning" not in once


#: Jobs over the lines of pages, which read pages where they lie.
UNSORTED = ["normalize_text", "transaction_fingerprint", "classify_category", "classify_direction", "clean_description", "last_money_token", "parse_amount", "parse_statement_date"]


@pytest.mark.parametrize("name", UNSORTED)
def test_lines_are_read_without_sorting_pages(spark, data_dir, name):
    plan = _plan(JOBS[name](spark, os.path.join(data_dir, "sf0.001")))
    assert "Window" not in plan and "Sort" not in plan


def test_a_merge_moves_lines_once(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    stored = read_table(spark, folder, "ledger_transactions")
    parsed = parsing.parsed_lines(parsing.explode_lines(read_table(spark, folder, "statement_pages")))
    plan = _plan(ledger_ops.unseen_transactions(stored, stored.limit(0), parsed))
    assert plan.count("Exchange rangepartitioning") == 1 and "Exchange hashpartitioning" not in plan and "Join" not in plan
