"""Reported balances and cash flow per account, day and month.

Balances are the statements' own snapshots, never reconstructed from
movements: a day shows the larger of the latest stored snapshot and the
ledger's first-kept snapshot, and nothing is carried forward unless a query
says so. Money is summed as exact decimals, so partitioning cannot change a
total.
"""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.patterns import SPACE_RUN
from ledgerspark.operators.ledger import latest_daily_balance
from ledgerspark.schemas import MONEY


def _zero():
    return F.lit(0).cast(MONEY)


def _debits(amount="amount"):
    a = F.col(amount)
    return F.sum(F.when(a < 0, -a).otherwise(_zero()))


def _credits(amount="amount"):
    a = F.col(amount)
    return F.sum(F.when(a > 0, a).otherwise(_zero()))


def in_range(tx: DataFrame, lo: dt.date | None, hi: dt.date | None) -> DataFrame:
    """Rows with ``lo <= day <= hi`` (a missing bound is open).

    The redundant ``month`` predicate lets a month-partitioned ledger prune
    whole partitions, which Catalyst will not derive from ``day`` alone.
    """
    has_month = "month" in tx.columns
    if lo is not None:
        tx = tx.filter(F.col("day") >= F.lit(lo))
        if has_month:
            tx = tx.filter(F.col("month") >= F.lit(lo.replace(day=1)))
    if hi is not None:
        tx = tx.filter(F.col("day") <= F.lit(hi))
        if has_month:
            tx = tx.filter(F.col("month") <= F.lit(hi))
    return tx


def ledger_totals(tx: DataFrame) -> DataFrame:
    """Rows, accounts and money out and in of every month, over all accounts."""
    return tx.groupBy("month").agg(
        F.count(F.lit(1)).alias("transactions"), F.count_distinct("account_id").alias("accounts"),
        _debits().alias("debits"), _credits().alias("credits"),
    )


def balance_observations(daily_balances: DataFrame, tx: DataFrame) -> DataFrame:
    """Every reported balance: the resolved latest snapshot per day plus each
    non-NULL balance carried on a ledger row (a multiset union)."""
    latest = latest_daily_balance(daily_balances).select("account_id", "day", "balance")
    carried = tx.filter(F.col("balance").isNotNull()).select("account_id", "day", "balance")
    return latest.unionByName(carried)


def balance_by_day(daily_balances: DataFrame, tx: DataFrame) -> DataFrame:
    """One reported balance per account and day: the largest observation."""
    return (
        balance_observations(daily_balances, tx)
        .groupBy("account_id", "day")
        .agg(F.max("balance").alias("balance"))
    )


def daily_flows(tx: DataFrame, lo: dt.date | None = None, hi: dt.date | None = None) -> DataFrame:
    """Money out (``debits``) and in (``credits``) per account and day in range.

    Both are >= 0 and never NULL; a day holding only snapshots gives 0 and 0.
    """
    return (
        in_range(tx, lo, hi)
        .groupBy("account_id", "day")
        .agg(_debits().alias("debits"), _credits().alias("credits"))
    )


def monthly_flows(tx: DataFrame, lo: dt.date | None = None, hi: dt.date | None = None) -> DataFrame:
    """The same sums per account and calendar month (labelled by day 1).

    Rows are filtered by day, so the first and last months may be partial.
    """
    return (
        in_range(tx, lo, hi)
        .groupBy("account_id", F.trunc("day", "month").alias("month"))
        .agg(_debits().alias("debits"), _credits().alias("credits"))
    )


def _payments(tx: DataFrame) -> DataFrame:
    """``account_id, month, payee, paid`` of every ledger row that takes money out."""
    words = F.filter(F.split("description_norm", SPACE_RUN), lambda w: (w != "") & ~w.rlike("[0-9]"))
    return tx.filter(F.col("amount") < 0).select(
        "account_id", F.trunc("day", "month").alias("month"), F.array_join(words, " ").alias("payee"), (-F.col("amount")).alias("paid")
    )


def debits_by_payee(tx: DataFrame) -> DataFrame:
    """Money out per account, month and payee, and its share of the month.

    The payee is the normalized description without the words that contain a
    digit: dates, card and document numbers. It may be ''.
    """
    paid = _payments(tx)
    payees = paid.groupBy("account_id", "month", "payee").agg(
        F.sum("paid").cast("decimal(28,2)").alias("debits"), F.count("*").alias("payments")
    )
    months = paid.groupBy("account_id", "month").agg(F.sum("paid").alias("total"))
    share = F.col("debits").cast("double") / F.col("total").cast("double")
    return payees.join(months, ["account_id", "month"]).withColumn("share", share).drop("total")


def recurring_payments(tx: DataFrame, least: int = 3) -> DataFrame:
    """Payees that an account pays in ``least`` or more ledger months in a row.

    Only months with ledger rows count, so a missing statement doesn't end a
    series; a payee that pauses and returns has one row per series. ``ongoing``
    marks series that reach the account's last ledger month.

    Ledger months are numbered per account. In an unbroken series that number
    rises as fast as the payee's own count of months, so their difference names
    the series. Payments are added up by month before anything is numbered.
    """
    of_account = Window.partitionBy("account_id")
    months = tx.select("account_id", F.trunc("day", "month").alias("month")).distinct()
    months = months.select(
        "account_id", "month", F.row_number().over(of_account.orderBy("month")).alias("at"), F.max("month").over(of_account).alias("newest")
    )
    paid = _payments(tx).filter("payee != ''").groupBy("account_id", "payee", "month")
    paid = paid.agg(F.count("*").alias("n"), F.sum("paid").alias("paid"), F.min("paid").alias("low"), F.max("paid").alias("high"))
    of_payee = Window.partitionBy("account_id", "payee").orderBy("month")
    series = paid.join(months, ["account_id", "month"]).withColumn("series", F.col("at") - F.row_number().over(of_payee))
    return series.groupBy("account_id", "payee", "series").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.count("*").alias("months"),
        F.sum("n").alias("payments"), F.sum("paid").cast("decimal(28,2)").alias("debits"),
        F.min("low").cast(MONEY).alias("lowest"), F.max("high").cast(MONEY).alias("highest"),
        (F.max("month") == F.max("newest")).alias("ongoing"),
    ).filter(F.col("months") >= least).drop("series")


def forecast_monthly_flows(tx: DataFrame, least: int = 3, memory: int = 12) -> DataFrame:
    """Expected money out and in of every account's next month, and of past ones.

    A month is expected to be like the median of the account's last ``memory``
    ledger months before it. Single large transfers and misread amounts, which
    are common, then don't carry over into the next months. Months with fewer than
    ``least`` ledger months before them have no forecast. Past months come with
    their actual flows, so the error can be measured; the next month has none.
    """
    flows = monthly_flows(tx)
    coming = flows.groupBy("account_id").agg(F.add_months(F.max("month"), 1).alias("month"))
    rows = flows.unionByName(coming, allowMissingColumns=True)
    earlier = Window.partitionBy("account_id").orderBy("month").rowsBetween(-memory, -1)

    def median(column):
        seen = F.sort_array(F.collect_list(column).over(earlier))
        middle = [F.get(seen, F.floor((F.size(seen) - k) / 2).cast("int")) for k in (0, 1)]
        return ((middle[0] + middle[1]) / 2).cast("decimal(28,2)")

    return rows.select(
        "account_id", "month", F.col("debits").cast("decimal(28,2)").alias("debits"), F.col("credits").cast("decimal(28,2)").alias("credits"),
        median("debits").alias("expected_debits"), median("credits").alias("expected_credits"), F.count("*").over(earlier).alias("known"),
    ).filter(F.col("known") >= least).drop("known")


def month_opening_balance(balances: DataFrame) -> DataFrame:
    """Opening balance per account and month from a day-level balance series.

    A month opens with its day-1 balance, else with the last balance of the
    previous calendar month; older balances never count. Each balance is
    offered to the months it can open (the next month, and its own month when
    dated day 1) and the best offer per month wins, so the series is read
    once, with no self-join.
    """
    own = F.trunc("day", "month")
    offers = F.when(
        F.dayofmonth("day") == 1,
        F.array(
            F.struct(F.add_months(own, 1).alias("month"), F.lit(0).alias("first_day")),
            F.struct(own.alias("month"), F.lit(1).alias("first_day")),
        ),
    ).otherwise(F.array(F.struct(F.add_months(own, 1).alias("month"), F.lit(0).alias("first_day"))))
    exploded = balances.select("account_id", "day", "balance", F.explode(offers).alias("o"))
    best = F.max(F.struct(F.col("o.first_day"), F.col("day"), F.col("balance"))).alias("best")
    return (
        exploded.groupBy("account_id", F.col("o.month").alias("month"))
        .agg(best)
        .select("account_id", "month", F.col("best.balance").alias("opening_balance"))
    )


def _balances_for_days(daily_balances, tx, lo, hi):
    """balance_by_day restricted to days in [lo, hi]; exact because the
    series is per day, and it lets the date filters reach both scans."""
    db = daily_balances
    if lo is not None:
        db = db.filter(F.col("day") >= F.lit(lo))
    if hi is not None:
        db = db.filter(F.col("day") <= F.lit(hi))
    return balance_by_day(db, in_range(tx, lo, hi))


def daily_cashflow(tx: DataFrame, daily_balances: DataFrame, lo=None, hi=None) -> DataFrame:
    """Daily flows in range with the day's reported balance, or NULL (not carried)."""
    flows = daily_flows(tx, lo, hi)
    balances = _balances_for_days(daily_balances, tx, lo, hi)
    return flows.join(balances, ["account_id", "day"], "left").select(
        "account_id", "day", "debits", "credits", "balance"
    )


def monthly_cashflow(tx: DataFrame, daily_balances: DataFrame, lo=None, hi=None) -> DataFrame:
    """Monthly flows in range with each month's opening balance, or NULL.

    The range limits the flows only: a month may open with the previous
    month's last balance even when that month is outside the range. Only
    balances that can open a month of the range are read.
    """
    flows = monthly_flows(tx, lo, hi)
    b_lo = None if lo is None else _add_months(lo.replace(day=1), -1)
    b_hi = None if hi is None else hi.replace(day=1)
    opening = month_opening_balance(_balances_for_days(daily_balances, tx, b_lo, b_hi))
    return flows.join(opening, ["account_id", "month"], "left").select(
        "account_id", "month", "debits", "credits", "opening_balance"
    )


def _add_months(d: dt.date, n: int) -> dt.date:
    m = d.month - 1 + n
    return dt.date(d.year + m // 12, m % 12 + 1, 1)


def period_kpis(monthly: DataFrame) -> DataFrame:
    """Per-account totals over a monthly cash flow: debits, credits, credits
    negated, net (credits - debits) and the mean of non-NULL opening balances
    as a double (NULL when all are NULL)."""
    agg = monthly.groupBy("account_id").agg(
        F.sum("debits").cast("decimal(28,2)").alias("debits"),
        F.sum("credits").cast("decimal(28,2)").alias("credits"),
        F.sum("opening_balance").alias("_open_sum"),
        F.count("opening_balance").alias("_open_n"),
    )
    return agg.select(
        "account_id",
        "debits",
        "credits",
        (-F.col("credits")).cast("decimal(28,2)").alias("credits_negated"),
        (F.col("credits") - F.col("debits")).cast("decimal(29,2)").alias("net"),
        F.when(F.col("_open_n") > 0, F.col("_open_sum").cast("double") / F.col("_open_n")).alias(
            "avg_opening_balance"
        ),
    )


def balance_on(balances: DataFrame, day: dt.date) -> DataFrame:
    """Each account's reported balance on exactly ``day``; no carrying forward."""
    return balances.filter(F.col("day") == F.lit(day)).select("account_id", "day", "balance")


def balance_history(balances: DataFrame) -> DataFrame:
    """The whole balance series in date order with its position per account.

    The window holds one row per reported day of an account, so its size is
    bounded by the calendar, not by the number of statement lines.
    """
    w = Window.partitionBy("account_id").orderBy("day")
    return balances.select(
        "account_id", F.row_number().over(w).alias("pos"), "day", "balance"
    ).orderBy("account_id", "day")


def carried_daily_balance(balances: DataFrame) -> DataFrame:
    """Balance on every calendar day from an account's first to last reported
    day, carried forward from the latest reported day.

    Each reported balance is expanded to the days until the next report, so
    no join against a calendar is needed.
    """
    w = Window.partitionBy("account_id").orderBy("day")
    nxt = F.lead("day").over(w)
    spans = balances.select(
        "account_id",
        F.col("day").alias("balance_day"),
        "balance",
        F.coalesce(F.date_sub(nxt, 1), F.col("day")).alias("until"),
    )
    return spans.select(
        "account_id",
        F.explode(F.sequence("balance_day", "until")).alias("day"),
        "balance",
        "balance_day",
    ).withColumn("reported", F.col("day") == F.col("balance_day"))


def account_month_summary(tx: DataFrame, daily_balances: DataFrame) -> DataFrame:
    """One row per account and month with ledger rows, over all history:
    flows, net, opening balance, row count, reported-balance days and
    active days."""
    flows = tx.groupBy("account_id", F.trunc("day", "month").alias("month")).agg(
        _debits().alias("debits"),
        _credits().alias("credits"),
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("day").alias("active_days"),
    )
    bbd = balance_by_day(daily_balances, tx)
    snaps = bbd.groupBy("account_id", F.trunc("day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("snapshot_days")
    )
    opening = month_opening_balance(bbd)
    return (
        flows.join(opening, ["account_id", "month"], "left")
        .join(snaps, ["account_id", "month"], "left")
        .select(
            "account_id",
            "month",
            "debits",
            "credits",
            (F.col("credits") - F.col("debits")).alias("net"),
            "opening_balance",
            "entries",
            F.coalesce("snapshot_days", F.lit(0)).cast("long").alias("snapshot_days"),
            F.col("active_days").cast("long").alias("active_days"),
        )
    )


def snapshot_conflicts(tx: DataFrame, daily_balances: DataFrame) -> DataFrame:
    """Days where the ledger's kept snapshot and the latest stored snapshot
    disagree, with the balance shown (the larger) and the number of stored
    readings of that day."""
    ledger = (
        tx.filter(F.col("balance").isNotNull())
        .groupBy("account_id", "day")
        .agg(F.max("balance").alias("ledger_balance"), F.min("balance").alias("_ledger_min"))
    )
    stored = daily_balances.groupBy("account_id", "day").agg(
        F.max(F.struct("batch_seq", "source_file", "page_no", "line_no", "balance")).alias("last"),
        F.count(F.lit(1)).alias("readings"),
    )
    joined = ledger.join(stored, ["account_id", "day"])
    latest = F.col("last.balance")
    return joined.filter((F.col("ledger_balance") != latest) | (F.col("_ledger_min") != latest)).select(
        "account_id",
        "day",
        "ledger_balance",
        latest.alias("latest_balance"),
        F.greatest("ledger_balance", latest).alias("shown_balance"),
        "readings",
    )


def balance_reconciliation(tx: DataFrame, daily_balances: DataFrame) -> DataFrame:
    """Reported balances checked against the movements between them.

    For each reported day after an account's first, the expected balance is
    the previous reported balance plus the net of all ledger amounts on the
    days after it up to and including this day. A nonzero ``difference``
    points at a misread or missing line (for example a running balance read
    as an amount, or a statement that never arrived).

    Each movement day is assigned to the next reported day with a window over
    the account's days (bounded by the calendar), so no range join is needed.
    """
    bbd = balance_by_day(daily_balances, tx)
    net = tx.groupBy("account_id", "day").agg(F.sum("amount").alias("net"))
    marks = bbd.select("account_id", "day", F.lit(None).cast("decimal(28,2)").alias("net"), F.lit(1).alias("is_report"))
    flows = net.select("account_id", "day", "net", F.lit(0).alias("is_report"))
    # Newest first, so that the next report is the last one passed: a running window.
    passed = (
        Window.partitionBy("account_id")
        .orderBy(F.desc("day"), F.desc("is_report"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    bucketed = flows.unionByName(marks).withColumn(
        "report_day", F.last(F.when(F.col("is_report") == 1, F.col("day")), ignorenulls=True).over(passed)
    )
    movements = (
        bucketed.filter((F.col("is_report") == 0) & F.col("report_day").isNotNull())
        .groupBy("account_id", F.col("report_day").alias("day"))
        .agg(F.sum("net").alias("movements"))
    )
    w = Window.partitionBy("account_id").orderBy("day")
    series = bbd.select(
        "account_id",
        "day",
        F.lag("day").over(w).alias("previous_day"),
        F.lag("balance").over(w).alias("previous_balance"),
        F.col("balance").alias("reported_balance"),
    ).filter(F.col("previous_day").isNotNull())
    out = series.join(movements, ["account_id", "day"], "left").withColumn(
        "movements", F.coalesce("movements", F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)")
    )
    expected = (F.col("previous_balance") + F.col("movements")).cast("decimal(29,2)")
    return out.select(
        "account_id",
        "day",
        "previous_day",
        "previous_balance",
        "movements",
        expected.alias("expected_balance"),
        "reported_balance",
        (F.col("reported_balance") - expected).cast("decimal(30,2)").alias("difference"),
    )


def monthly_balance_range(balances: DataFrame) -> DataFrame:
    """Lowest, highest and last reported balance per account and month, from
    ``balance_by_day`` rows. Nothing is carried into months without a report."""
    return balances.groupBy("account_id", F.trunc("day", "month").alias("month")).agg(
        F.min("balance").alias("lowest"),
        F.max("balance").alias("highest"),
        F.max_by("balance", "day").alias("last_balance"),
    )


def missing_statement_months(tx: DataFrame) -> DataFrame:
    """Months between an account's first and last ledger month with no
    ledger row at all: statements that may never have been imported."""
    months = tx.select("account_id", F.trunc("day", "month").alias("month"))
    span = months.groupBy("account_id").agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    calendar = span.select(
        "account_id", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    return calendar.join(months.distinct(), ["account_id", "month"], "left_anti")
