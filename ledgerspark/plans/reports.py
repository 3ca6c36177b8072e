"""Report jobs over the stored ledger tables."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators import cashflow, explore, ledger, periods, stats
from ledgerspark.plans import defaults as D
from ledgerspark.sources.tables import read_table


def _tx(spark, root):
    return read_table(spark, root, "ledger_transactions")


def _db(spark, root):
    return read_table(spark, root, "ledger_daily_balances")


def _bbd(spark, root):
    return cashflow.balance_by_day(_db(spark, root), _tx(spark, root))


def latest_daily_balance(spark: SparkSession, root: str) -> DataFrame:
    """Current reported balance per account and day, last arrival wins."""
    return ledger.latest_daily_balance(_db(spark, root))


def balance_observations(spark: SparkSession, root: str) -> DataFrame:
    """Every reported balance observation (latest snapshots and ledger balances)."""
    return cashflow.balance_observations(_db(spark, root), _tx(spark, root))


def balance_by_day(spark: SparkSession, root: str) -> DataFrame:
    """One reported balance per account and day."""
    return _bbd(spark, root)


def monthly_balance_range(spark: SparkSession, root: str) -> DataFrame:
    """Lowest, highest and last reported balance per account and month."""
    return cashflow.monthly_balance_range(_bbd(spark, root))


def daily_flows(spark: SparkSession, root: str, lo: dt.date = D.REPORT_LO, hi: dt.date = D.REPORT_HI) -> DataFrame:
    """Money out and in per account and day over ``[lo, hi]``."""
    return cashflow.daily_flows(_tx(spark, root), lo, hi)


def monthly_flows(spark: SparkSession, root: str, lo: dt.date = D.REPORT_LO, hi: dt.date = D.REPORT_HI) -> DataFrame:
    """Money out and in per account and month over ``[lo, hi]``."""
    return cashflow.monthly_flows(_tx(spark, root), lo, hi)


def debits_by_payee(spark: SparkSession, root: str) -> DataFrame:
    """Where each account's money went, by month and payee."""
    return cashflow.debits_by_payee(_tx(spark, root))


def recurring_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payees that accounts pay month after month, and whether they still do."""
    return cashflow.recurring_payments(_tx(spark, root))


def forecast_monthly_flows(spark: SparkSession, root: str) -> DataFrame:
    """Expected flows of every account's next month, and of past months beside the actual ones."""
    return cashflow.forecast_monthly_flows(_tx(spark, root))


def month_opening_balance(spark: SparkSession, root: str) -> DataFrame:
    """Opening balance of every month that has one, over all history."""
    return cashflow.month_opening_balance(_bbd(spark, root))


def daily_cashflow(spark: SparkSession, root: str, lo: dt.date = D.REPORT_LO, hi: dt.date = D.REPORT_HI) -> DataFrame:
    """Daily flows with the day's reported balance over ``[lo, hi]``."""
    return cashflow.daily_cashflow(_tx(spark, root), _db(spark, root), lo, hi)


def monthly_cashflow(spark: SparkSession, root: str, lo: dt.date = D.REPORT_LO, hi: dt.date = D.REPORT_HI) -> DataFrame:
    """Monthly flows with each month's opening balance over ``[lo, hi]``."""
    return cashflow.monthly_cashflow(_tx(spark, root), _db(spark, root), lo, hi)


def period_kpis(spark: SparkSession, root: str, lo: dt.date = D.REPORT_LO, hi: dt.date = D.REPORT_HI) -> DataFrame:
    """Per-account totals over the monthly cash flow of ``[lo, hi]``."""
    return cashflow.period_kpis(monthly_cashflow(spark, root, lo, hi))


def monthly_cashflow_report_with_kpis(
    spark: SparkSession,
    root: str,
    start: str | None = D.REPORT_START_TEXT,
    end: str | None = D.REPORT_END_TEXT,
    as_of: dt.date = D.REPORT_AS_OF,
) -> tuple[DataFrame, DataFrame]:
    """The monthly cash-flow page: typed bounds resolved to a period, the
    monthly rows and the KPIs of the same period."""
    lo, hi = periods.resolve_period(start, end, as_of)
    monthly = monthly_cashflow(spark, root, lo, hi)
    return monthly, cashflow.period_kpis(monthly)


def monthly_cashflow_report(
    spark: SparkSession,
    root: str,
    start: str | None = D.REPORT_START_TEXT,
    end: str | None = D.REPORT_END_TEXT,
    as_of: dt.date = D.REPORT_AS_OF,
) -> DataFrame:
    """Monthly cash flow of the period resolved from typed bounds."""
    return monthly_cashflow_report_with_kpis(spark, root, start, end, as_of)[0]


def daily_cashflow_report(
    spark: SparkSession,
    root: str,
    start: str | None = D.REPORT_START_TEXT,
    end: str | None = D.REPORT_END_TEXT,
    as_of: dt.date = D.REPORT_AS_OF,
) -> DataFrame:
    """Daily cash flow of the period resolved from typed bounds; drill into a
    day with ``day_detail``."""
    lo, hi = periods.resolve_period(start, end, as_of)
    return daily_cashflow(spark, root, lo, hi)


def filter_transactions(spark: SparkSession, root: str, day=None, direction="debito", category=None) -> DataFrame:
    """Ledger rows matching optional day, direction and category codes."""
    rows = explore.filter_transactions(_tx(spark, root), day, direction, category)
    return rows.select(
        "account_id", "fingerprint", "day", "description", "amount", "balance", "direction", "category", "category_detail"
    )


def resolve_report_period(spark: SparkSession, root: str) -> DataFrame:
    """Each report request's typed bounds resolved to an inclusive range."""
    return periods.resolve_report_period(read_table(spark, root, "report_requests"))


def filter_period(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows of each report request's account and period."""
    return periods.filter_period(read_table(spark, root, "report_requests"), _tx(spark, root))


def filter_months(
    spark: SparkSession, root: str, start_ym=D.START_YM, end_ym=D.END_YM, as_of: dt.date = D.REPORT_AS_OF
) -> DataFrame:
    """Ledger rows from the start of one month to the end of another."""
    return periods.filter_months(_tx(spark, root), as_of, start_ym, end_ym)


def balance_on(spark: SparkSession, root: str, day: dt.date = D.INSPECT_DAY) -> DataFrame:
    """Each account's reported balance on exactly ``day``."""
    return cashflow.balance_on(_bbd(spark, root), day)


def recent_transactions(
    spark: SparkSession, root: str, day=None, direction=None, category=None, n: int = D.RECENT_ROWS
) -> DataFrame:
    """Each account's most recent matching rows, a day's snapshot first."""
    return explore.recent_transactions(_tx(spark, root), day, direction, category, n)


def day_balance_report(
    spark: SparkSession, root: str, day=D.INSPECT_DAY, direction=None, category=None, n: int = D.RECENT_ROWS
) -> DataFrame:
    """The day-balance page for every account."""
    return explore.day_balance_report(_tx(spark, root), _bbd(spark, root), day, direction, category, n)


def day_detail(spark: SparkSession, root: str, day: dt.date = D.INSPECT_DAY) -> DataFrame:
    """Every ledger row of ``day`` per account, in arrival order."""
    return explore.day_detail(_tx(spark, root), day)


def balance_history(spark: SparkSession, root: str) -> DataFrame:
    """The whole reported balance series of each account in date order."""
    return cashflow.balance_history(_bbd(spark, root))


def carried_daily_balance(spark: SparkSession, root: str) -> DataFrame:
    """Balance of each account on every calendar day of its reported span."""
    return cashflow.carried_daily_balance(_bbd(spark, root))


def account_month_summary(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per account and month over all history."""
    return cashflow.account_month_summary(_tx(spark, root), _db(spark, root))


def snapshot_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Days whose kept and latest snapshot balances disagree."""
    return cashflow.snapshot_conflicts(_tx(spark, root), _db(spark, root))


def month_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Month bounds of every distinct ledger day."""
    return explore.month_bounds(_tx(spark, root))


def format_money(spark: SparkSession, root: str) -> DataFrame:
    """Ledger amounts and balances as pt-BR money text."""
    return explore.format_money_columns(_tx(spark, root))


def format_date(spark: SparkSession, root: str) -> DataFrame:
    """Ledger days as DD/MM/YYYY."""
    return explore.format_date_columns(_tx(spark, root))


def format_report(spark: SparkSession, root: str) -> DataFrame:
    """The daily cash-flow report, formatted for display."""
    return explore.format_report(daily_cashflow(spark, root))


def number_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Each account's ledger rows numbered in arrival order."""
    return ledger.number_transactions(_tx(spark, root))


def preview_table(spark: SparkSession, root: str, n: int = D.PREVIEW_ROWS) -> DataFrame:
    """A few rows of the stored transactions table."""
    return explore.preview_table(_tx(spark, root), n)


def approx_distinct_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct descriptions per account and month."""
    return stats.approx_distinct_descriptions(_tx(spark, root))


def approx_debit_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of money out per account and month."""
    return stats.approx_debit_quantiles(_tx(spark, root))


def balance_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Reported balances against the previous balance plus movements."""
    return cashflow.balance_reconciliation(_tx(spark, root), _db(spark, root))


def missing_statement_months(spark: SparkSession, root: str) -> DataFrame:
    """Months inside an account's span with no ledger rows."""
    return cashflow.missing_statement_months(_tx(spark, root))
