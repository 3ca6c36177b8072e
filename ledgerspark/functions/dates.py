"""Date helpers: month bounds and parsing of typed report bounds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A typed ISO bound: four-digit year, then month and day of one or two digits.
ISO_BOUND = "^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"

#: A typed month bound, ``YYYY-MM``.
YEAR_MONTH = "^[0-9]{4}-[0-9]{2}$"


def month_bounds_columns(day) -> dict:
    """Month start, month end, next month start and previous month start of ``day``."""
    d = F.col(day) if isinstance(day, str) else day
    start = F.trunc(d, "month")
    return {
        "month_start": start,
        "month_end": F.last_day(d),
        "next_month": F.add_months(start, 1),
        "prev_month": F.add_months(start, -1),
    }


def parse_iso_bound(text) -> Column:
    """Date of a typed ``YYYY-M-D`` bound, or NULL when it is missing or invalid.

    Nothing may precede or follow the date, not even spaces.
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(ISO_BOUND), F.try_to_date(t, "yyyy-M-d"))
