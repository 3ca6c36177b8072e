"""Investment contributions, redemptions and hand-entered product balances.

Ledger rows are tagged ``aplicacao_investimento`` (money put into a product)
or ``resgate_investimento`` (money taken out); the product is the category
detail. Balances per product and day are entered by hand and resolved from
change rows (see ``ledger.resolve_investment_balances``). Products compare as
exact text.
"""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.patterns import CATEGORY_KEYWORDS, NO_DETAIL_PRODUCT
from ledgerspark.functions.text import normalize_text
from ledgerspark.operators.cashflow import in_range
from ledgerspark.operators.ledger import current_investment_changes
from ledgerspark.schemas import MONEY

REDEMPTION = dict((kw, code) for kw, code in CATEGORY_KEYWORDS)["RESGATE"]
CONTRIBUTION = dict((kw, code) for kw, code in CATEGORY_KEYWORDS)["APLICACAO"]
INVESTMENT_CATEGORIES = [CONTRIBUTION, REDEMPTION]


def _zero():
    return F.lit(0).cast(MONEY)


def product_of(detail="category_detail"):
    """Product name: the trimmed detail, or ``SEM_DETALHE`` when NULL or ''."""
    return F.coalesce(F.nullif(F.trim(F.col(detail)), F.lit("")), F.lit(NO_DETAIL_PRODUCT))


def with_product(tx: DataFrame) -> DataFrame:
    """Ledger rows with their investment product name."""
    return tx.withColumn("product", product_of())


def filter_investments(
    tx: DataFrame, start: dt.date | None = None, end: dt.date | None = None, product: str | None = None
) -> DataFrame:
    """Investment rows, optionally bounded by day (inclusive, independent
    bounds with no default or swap) and by exact product name."""
    rows = with_product(in_range(tx, start, end).filter(F.col("category").isin(INVESTMENT_CATEGORIES)))
    if product is not None:
        rows = rows.filter(F.col("product") == F.lit(product))
    return rows


def _invested():
    return F.sum(F.when(F.col("category") == CONTRIBUTION, -F.col("amount")).otherwise(_zero()))


def _redeemed():
    return F.sum(F.when(F.col("category") == REDEMPTION, -F.col("amount")).otherwise(_zero()))


def investment_totals(tx: DataFrame, start=None, end=None, product=None) -> DataFrame:
    """Per account and product: ``invested`` and ``redeemed``, both sums of the
    negated amounts, so invested is normally positive and redeemed normally
    negative."""
    return (
        filter_investments(tx, start, end, product)
        .groupBy("account_id", "product")
        .agg(_invested().alias("invested"), _redeemed().alias("redeemed"))
    )


def investment_products(tx: DataFrame) -> DataFrame:
    """Distinct products each account has ever moved money in or out of."""
    return filter_investments(tx).select("account_id", "product").distinct()


def monthly_investment_flows(tx: DataFrame) -> DataFrame:
    """Invested and redeemed per account, product and month over all history."""
    return (
        filter_investments(tx)
        .groupBy("account_id", "product", F.trunc("day", "month").alias("month"))
        .agg(_invested().alias("invested"), _redeemed().alias("redeemed"))
    )


def latest_investment_balances(balances: DataFrame, as_of: dt.date) -> DataFrame:
    """Newest entered balance per product on or before ``as_of``."""
    last = F.max(F.struct("day", "balance")).alias("last")
    return (
        balances.filter(F.col("day") <= F.lit(as_of))
        .groupBy("account_id", "product")
        .agg(last)
        .select("account_id", "product", F.col("last.day").alias("balance_day"), F.col("last.balance").alias("balance"))
    )


def investment_balance_asof(probes: DataFrame, balances: DataFrame) -> DataFrame:
    """Backward as-of lookup of product balances, with no age limit.

    Probes and balances are unioned and ordered per product by day (a
    balance before a probe of the same day); the latest balance seen so far
    answers each probe. The window holds one row per balance day and probe
    day of a product, so it is bounded by the calendar. ``carried`` is false
    on an exact hit, true on an earlier balance and NULL when there is none.
    """
    key = ["account_id", "product"]
    p = probes.select(*key, "day").distinct().select(
        *key, "day", F.lit(None).cast(MONEY).alias("balance"), F.lit(1).alias("is_probe")
    )
    b = balances.select(*key, "day", "balance", F.lit(0).alias("is_probe"))
    w = Window.partitionBy(*key).orderBy("day", "is_probe").rowsBetween(Window.unboundedPreceding, 0)
    seen = F.last(F.when(F.col("is_probe") == 0, F.struct(F.col("day").alias("d"), "balance")), True).over(w)
    answered = p.unionByName(b).withColumn("hit", seen).filter(F.col("is_probe") == 1)
    bday = F.col("hit.d")
    return answered.select(
        *key,
        "day",
        F.col("hit.balance").alias("balance"),
        bday.alias("balance_day"),
        F.when(bday.isNotNull(), bday != F.col("day")).alias("carried"),
        F.coalesce(bday == F.col("day"), F.lit(False)).alias("has_exact"),
    )


def products_missing_balance(tx: DataFrame, balances: DataFrame, as_of: dt.date) -> DataFrame:
    """Products moved in the ledger that have no balance entered for ``as_of``."""
    on_day = balances.filter(F.col("day") == F.lit(as_of)).select("account_id", "product")
    return investment_products(tx).join(on_day, ["account_id", "product"], "left_anti")


def investment_overview(tx, balances, as_of: dt.date, start=None, end=None, product=None) -> DataFrame:
    """Totals per product under the filters, with the latest balance as of
    ``as_of`` (which ignores the date filters). Products with balances but no
    matching ledger rows are absent."""
    totals = investment_totals(tx, start, end, product)
    latest = latest_investment_balances(balances, as_of)
    return totals.join(latest, ["account_id", "product"], "left").select(
        "account_id", "product", "invested", "redeemed", "balance", "balance_day"
    )


def investment_report(tx, balances, as_of: dt.date, start=None, end=None, product=None) -> DataFrame:
    """The investments page for every account: the overview plus
    ``needs_balance``, true when no balance is entered for exactly ``as_of``."""
    on_day = (
        balances.filter(F.col("day") == F.lit(as_of))
        .select("account_id", "product", F.lit(True).alias("_has"))
        .distinct()
    )
    return (
        investment_overview(tx, balances, as_of, start, end, product)
        .join(on_day, ["account_id", "product"], "left")
        .withColumn("needs_balance", F.col("_has").isNull())
        .drop("_has")
    )


def _balances_by_name(changes: DataFrame) -> DataFrame:
    """Current balances per account, normalized product name and day. Of
    balances that fall together by name the one entered last counts."""
    return (
        current_investment_changes(changes).where("balance is not null")
        .select("account_id", normalize_text("product").alias("product"), "day", "change_seq", "balance")
        .groupBy("account_id", "product", "day").agg(F.max_by("balance", "change_seq").alias("balance"))
    )


def investment_gains(changes: DataFrame, tx: DataFrame) -> DataFrame:
    """What each investment earned between one entered balance and the next.

    ``contributed`` is the money put in less the money taken out after the
    opening day, up to and including the closing day; ``gain`` is the rest of the
    difference between the balances. Both are NULL while the account's ledger
    doesn't reach the closing month. Products compare by normalized name here,
    since people type them in many ways; of balances that thereby fall together
    the one entered last counts.

    Contributions are added up over the days of a product, and two balances
    differ by what came between them, so no range join is needed.
    """
    same = ["account_id", normalize_text("product").alias("product"), "day"]
    balances = _balances_by_name(changes)
    moved = filter_investments(tx).select(*same, "amount").groupBy("account_id", "product", "day")
    moved = moved.agg(F.sum(-F.col("amount")).alias("moved"))
    days = balances.join(moved, ["account_id", "product", "day"], "full")
    by_day = Window.partitionBy("account_id", "product").orderBy("day")
    so_far = F.coalesce(F.sum("moved").over(by_day.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0))
    closings = (
        days.withColumn("so_far", so_far).where("balance is not null")
        .withColumns({f"opening_{c}": F.lag(c).over(by_day) for c in ("day", "balance", "so_far")})
        .where("opening_day is not null")
    )
    reach = tx.groupBy("account_id").agg(F.max("day").alias("last_day"))
    contributed = F.when(F.col("last_day") >= F.trunc("day", "month"), F.col("so_far") - F.col("opening_so_far"))
    return closings.join(reach, "account_id", "left").select(
        "account_id", "product", "opening_day", F.col("day").alias("closing_day"),
        "opening_balance", F.col("balance").alias("closing_balance"),
        contributed.cast("decimal(28,2)").alias("contributed"),
        (F.col("balance") - F.col("opening_balance") - contributed).cast("decimal(29,2)").alias("gain"),
    )


def investment_month_end_positions(balances: DataFrame, until: dt.date) -> DataFrame:
    """Month-end balance of every product from the end of the month of its
    first balance up to ``until``, carried from the latest balance however old.

    Each balance covers the days until the next one (the last up to
    ``until``); the month ends inside that span are generated directly, so no
    calendar join is needed and each product's window is bounded by its
    number of balance days.
    """
    key = ["account_id", "product"]
    b = balances.filter(F.col("day") <= F.lit(until))
    w = Window.partitionBy(*key).orderBy("day")
    span_end = F.coalesce(F.date_sub(F.lead("day").over(w), 1), F.lit(until))
    spans = b.select(*key, F.col("day").alias("balance_day"), "balance", span_end.alias("span_end"))
    months = F.sequence(F.trunc("balance_day", "month"), F.trunc("span_end", "month"), F.expr("INTERVAL 1 MONTH"))
    ends = spans.select(*key, "balance_day", "balance", "span_end", F.explode(months).alias("m"))
    return (
        ends.select(*key, F.last_day("m").alias("month_end"), "balance", "balance_day", "span_end")
        .filter((F.col("month_end") >= F.col("balance_day")) & (F.col("month_end") <= F.col("span_end")))
        .drop("span_end")
    )


def net_worth_history(balances: DataFrame, changes: DataFrame) -> DataFrame:
    """Account balance plus all investments at every month's end.

    ``balances`` has one reported balance per account and day, ``changes`` the
    entered investment balances. Months run from the account's first report to its
    last without gaps. Both kinds of balance hold until the next one, however old
    they get; products compare by normalized name.

    A product's balance enters as its change from one month's end to the next, so a
    running total over an account's months gives all investments together, and no
    product has to be repeated for the months between two balances.
    """
    month = F.trunc("day", "month").alias("month")
    by_month = Window.partitionBy("account_id").orderBy("month")
    cash = balances.groupBy("account_id", month).agg(F.max("day").alias("cash_day"), F.max_by("balance", "day").alias("cash"))
    until = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), F.col("month"))
    cash = cash.withColumn("until", until).select(
        "account_id", "cash", "cash_day", F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    of_product = Window.partitionBy("account_id", "product").orderBy("month")
    change = F.col("balance") - F.coalesce(F.lag("balance").over(of_product), F.lit(0))
    changed = (
        _balances_by_name(changes).groupBy("account_id", "product", month).agg(F.max_by("balance", "day").alias("balance"))
        .select("account_id", "month", change.alias("change")).groupBy("account_id", "month").agg(F.sum("change").alias("change"))
    )
    so_far = F.coalesce(F.sum("change").over(by_month.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0))
    months = cash.join(changed, ["account_id", "month"], "full").withColumn("invested", so_far.cast("decimal(28,2)"))
    return months.where("cash_day is not null").select(
        "account_id", F.last_day("month").alias("month_end"), "cash", "cash_day", "invested",
        (F.col("cash") + F.col("invested")).cast("decimal(29,2)").alias("net_worth"),
    )
