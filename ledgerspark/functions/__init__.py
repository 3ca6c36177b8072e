"""Column expressions: statement parsing, text normalization, dates and formatting.

Everything here returns a ``Column`` built from Spark built-ins, so it runs
inside whole-stage codegen with no Python evaluation.
"""

from ledgerspark.functions.dates import month_bounds_columns, parse_iso_bound
from ledgerspark.functions.formatting import format_date, format_money
from ledgerspark.functions.text import (
    classify_category_columns,
    clean_description,
    direction_of,
    last_money_token,
    normalize_text,
    parse_money,
    parse_statement_date,
    strip_space,
    transaction_fingerprint,
)

__all__ = [
    "classify_category_columns",
    "clean_description",
    "direction_of",
    "format_date",
    "format_money",
    "last_money_token",
    "month_bounds_columns",
    "normalize_text",
    "parse_iso_bound",
    "parse_money",
    "parse_statement_date",
    "strip_space",
    "transaction_fingerprint",
]
