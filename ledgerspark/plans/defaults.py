"""Parameters the jobs use when a caller gives none: an example report
period, a day to inspect and the "today" of investment reports. Callers pass
their own values; these only make every job runnable as is."""

import datetime as dt

#: Cash-flow range: starts and ends mid-month, so edge months are partial.
REPORT_LO = dt.date(2023, 2, 15)
REPORT_HI = dt.date(2023, 11, 20)

#: Typed report bounds as a user would enter them: unpadded and reversed.
REPORT_START_TEXT = "2023-9-05"
REPORT_END_TEXT = "2023-03-20"
REPORT_AS_OF = dt.date(2023, 12, 31)

#: Month bounds for the month-range filter, as 'YYYY-MM'.
START_YM = "2023-03"
END_YM = "2023-08"

#: A day to inspect: balance, detail and the day-balance page.
INSPECT_DAY = dt.date(2023, 6, 1)

#: "Today" of the investment reports, and the horizon of position history.
INVESTMENT_AS_OF = dt.date(2024, 12, 31)
POSITIONS_UNTIL = dt.date(2025, 12, 31)

#: Date bounds of the investment totals.
INVESTMENT_START = dt.date(2023, 3, 1)
INVESTMENT_END = dt.date(2023, 10, 31)

#: Rows kept by the recent-transactions list and by a table preview.
RECENT_ROWS = 100
PREVIEW_ROWS = 10
SELECT_ROWS = 100

#: Example ad-hoc query: the biggest spending descriptions per account.
EXAMPLE_SELECT = """
SELECT account_id, description_norm, count(*) AS n, sum(-amount) AS spent
FROM transactions
WHERE amount < 0
GROUP BY account_id, description_norm
ORDER BY spent DESC, account_id, description_norm
"""

#: Keywords of a reclassification in order of priority, with their category.
CATEGORY_RULES = [
    ("RESGATE", "resgate_investimento"),
    ("APLICACAO", "aplicacao_investimento"),
    ("PIX", "pix"),
    ("SAQUE", "saque"),
    ("TARIFA", "tarifa"),
]
