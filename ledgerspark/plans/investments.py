"""Investment jobs: ledger contributions and redemptions, and hand-entered
product balances resolved from their change rows."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators import investments as inv
from ledgerspark.operators import cashflow, ledger
from ledgerspark.plans import defaults as D
from ledgerspark.sources.tables import read_table


def _tx(spark, root):
    return read_table(spark, root, "ledger_transactions")


def _changes(spark, root):
    return read_table(spark, root, "investment_changes")


def _balances(spark, root):
    return ledger.resolve_investment_balances(_changes(spark, root))


def upsert_investment_balances(spark: SparkSession, root: str) -> DataFrame:
    """Last-write-wins merge of upserts per product and day."""
    return ledger.upsert_investment_balances(_changes(spark, root))


def delete_investment_balances(spark: SparkSession, root: str) -> DataFrame:
    """Balances that deletes actually removed."""
    return ledger.delete_investment_balances(_changes(spark, root))


def with_product(spark: SparkSession, root: str) -> DataFrame:
    """Investment product name of every ledger row."""
    return inv.with_product(_tx(spark, root)).select("account_id", "fingerprint", "category", "product")


def filter_investments(
    spark: SparkSession, root: str, start=D.INVESTMENT_START, end=D.INVESTMENT_END, product=None
) -> DataFrame:
    """Investment rows under optional date bounds and product."""
    return inv.filter_investments(_tx(spark, root), start, end, product).select(
        "account_id", "fingerprint", "day", "category", "product", "amount"
    )


def investment_totals(
    spark: SparkSession, root: str, start=D.INVESTMENT_START, end=D.INVESTMENT_END, product=None
) -> DataFrame:
    """Invested and redeemed per account and product."""
    return inv.investment_totals(_tx(spark, root), start, end, product)


def investment_products(spark: SparkSession, root: str) -> DataFrame:
    """Distinct investment products per account."""
    return inv.investment_products(_tx(spark, root))


def latest_investment_balances(spark: SparkSession, root: str, as_of: dt.date = D.INVESTMENT_AS_OF) -> DataFrame:
    """Newest entered balance per product on or before ``as_of``."""
    return inv.latest_investment_balances(_balances(spark, root), as_of)


def investment_balance_asof(spark: SparkSession, root: str) -> DataFrame:
    """Answers to the balance lookups in ``balance_probes``."""
    return inv.investment_balance_asof(read_table(spark, root, "balance_probes"), _balances(spark, root))


def products_missing_balance(spark: SparkSession, root: str, as_of: dt.date = D.INVESTMENT_AS_OF) -> DataFrame:
    """Products that still need a balance entered for ``as_of``."""
    return inv.products_missing_balance(_tx(spark, root), _balances(spark, root), as_of)


def investment_overview(
    spark: SparkSession, root: str, as_of=D.INVESTMENT_AS_OF, start=D.INVESTMENT_START, end=D.INVESTMENT_END, product=None
) -> DataFrame:
    """Totals per product with the latest balance as of ``as_of``."""
    return inv.investment_overview(_tx(spark, root), _balances(spark, root), as_of, start, end, product)


def investment_report(
    spark: SparkSession, root: str, as_of=D.INVESTMENT_AS_OF, start=D.INVESTMENT_START, end=D.INVESTMENT_END, product=None
) -> DataFrame:
    """The investments page for every account."""
    return inv.investment_report(_tx(spark, root), _balances(spark, root), as_of, start, end, product)


def monthly_investment_flows(spark: SparkSession, root: str) -> DataFrame:
    """Invested and redeemed per account, product and month."""
    return inv.monthly_investment_flows(_tx(spark, root))


def investment_month_end_positions(spark: SparkSession, root: str, until: dt.date = D.POSITIONS_UNTIL) -> DataFrame:
    """Month-end balance of every product up to ``until``."""
    return inv.investment_month_end_positions(_balances(spark, root), until)


def investment_gains(spark: SparkSession, root: str) -> DataFrame:
    """What each investment earned between one entered balance and the next."""
    return inv.investment_gains(_changes(spark, root), _tx(spark, root))


def net_worth_history(spark: SparkSession, root: str) -> DataFrame:
    """What each account was worth at every month's end, investments included."""
    reported = cashflow.balance_by_day(read_table(spark, root, "ledger_daily_balances"), _tx(spark, root))
    return inv.net_worth_history(reported, _changes(spark, root))
