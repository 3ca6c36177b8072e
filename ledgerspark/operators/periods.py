"""Report periods: typed bounds resolved to concrete inclusive date ranges."""

import datetime as dt
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.dates import parse_iso_bound

#: Length of the default report period, ending on the request's today.
DEFAULT_PERIOD_DAYS = 30

_ISO_BOUND = re.compile(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}")
_YEAR_MONTH = re.compile(r"([0-9]{4})-([0-9]{2})")


def parse_bound(text: str | None) -> dt.date | None:
    """A typed ``YYYY-M-D`` bound as a date, or None when missing or invalid."""
    if text is None or not _ISO_BOUND.fullmatch(text):
        return None
    y, m, d = (int(p) for p in text.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def resolve_period(start: str | None, end: str | None, as_of: dt.date) -> tuple[dt.date, dt.date]:
    """Inclusive range of one report: no bound gives the 30 days ending on
    ``as_of``, one bound gives that day only, reversed bounds are swapped."""
    lo, hi = parse_bound(start), parse_bound(end)
    if lo is None and hi is None:
        return as_of - dt.timedelta(days=DEFAULT_PERIOD_DAYS - 1), as_of
    if lo is None or hi is None:
        one = lo or hi
        return one, one
    return min(lo, hi), max(lo, hi)


def resolve_report_period(requests: DataFrame) -> DataFrame:
    """The same resolution for a table of report requests, as column logic."""
    s = parse_iso_bound("start_text")
    e = parse_iso_bound("end_text")
    default_lo = F.date_sub("as_of", DEFAULT_PERIOD_DAYS - 1)
    lo = (
        F.when(s.isNull() & e.isNull(), default_lo)
        .when(s.isNull(), e)
        .when(e.isNull(), s)
        .otherwise(F.least(s, e))
    )
    hi = (
        F.when(s.isNull() & e.isNull(), F.col("as_of"))
        .when(s.isNull(), e)
        .when(e.isNull(), s)
        .otherwise(F.greatest(s, e))
    )
    return requests.select("request_id", "account_id", lo.alias("lo"), hi.alias("hi"))


def filter_period(requests: DataFrame, tx: DataFrame) -> DataFrame:
    """Ledger rows of each request's account and resolved period.

    A range join done as an equi-join: each period is expanded to the months
    it touches and joined to the ledger on account and month, then the exact
    day bounds are applied. No request meets rows outside its months, and of a
    ledger stored by month only the files of requested months are read.
    """
    # Always true, but a filter on the requests is what makes Spark prune the ledger's partitions by them.
    periods = resolve_report_period(requests).filter("lo <= hi")
    months = F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("INTERVAL 1 MONTH"))
    by_month = periods.select("request_id", "account_id", "lo", "hi", F.explode(months).alias("month"))
    month = F.col("month") if "month" in tx.columns else F.trunc("day", "month").alias("month")
    rows = tx.select("account_id", "fingerprint", "day", "amount", month)
    return (
        by_month.join(rows, ["account_id", "month"])
        .filter(F.col("day").between(F.col("lo"), F.col("hi")))
        .select("request_id", "account_id", "fingerprint", "day", "amount")
    )


def month_range(start_ym: str | None, end_ym: str | None, as_of: dt.date) -> tuple[dt.date, dt.date]:
    """First day of the start month and last day of the end month; each
    missing bound is ``as_of``'s month. Bounds are not swapped."""

    def first_day(ym):
        m = _YEAR_MONTH.fullmatch(ym) if ym else None
        if m is None or not 1 <= int(m.group(2)) <= 12:
            return as_of.replace(day=1)
        return dt.date(int(m.group(1)), int(m.group(2)), 1)

    lo = first_day(start_ym)
    e = first_day(end_ym)
    nxt = dt.date(e.year + (e.month == 12), e.month % 12 + 1, 1)
    return lo, nxt - dt.timedelta(days=1)


def filter_months(tx: DataFrame, as_of: dt.date, start_ym=None, end_ym=None) -> DataFrame:
    """Ledger rows from the start of one month to the end of another."""
    lo, hi = month_range(start_ym, end_ym, as_of)
    rows = tx.filter(F.col("day").between(F.lit(lo), F.lit(hi)))
    if "month" in tx.columns:
        rows = rows.filter(F.col("month").between(F.lit(lo), F.lit(hi)))
    return rows.select("account_id", "fingerprint", "day", "amount")
