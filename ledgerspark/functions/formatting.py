"""Display formatting in pt-BR conventions: ``1.234,56`` and ``DD/MM/YYYY``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Shown in place of a missing value (EM DASH).
MISSING = "—"
#: Sign shown before negative amounts in the signed form (MINUS SIGN).
MINUS_SIGN = "−"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _digits(c) -> Column:
    # format_number gives '1,234.56'; swap the separators for pt-BR.
    return F.translate(F.format_number(F.abs(c), 2), ",.", ".,")


def format_money(c, signed: bool = False, missing: str | None = None) -> Column:
    """Money as pt-BR text.

    Plain form: ``-1.234,56`` with an ASCII minus. Signed form: ``+`` for
    positives, U+2212 for negatives, nothing for zero. NULL gives ``missing``
    (NULL when not given).
    """
    v = _col(c)
    if signed:
        sign = F.when(v > 0, F.lit("+")).when(v < 0, F.lit(MINUS_SIGN)).otherwise(F.lit(""))
    else:
        sign = F.when(v < 0, F.lit("-")).otherwise(F.lit(""))
    text = F.concat(sign, _digits(v))
    if missing is not None:
        text = F.coalesce(text, F.lit(missing))
    return text


def format_date(c) -> Column:
    """Date as ``DD/MM/YYYY``."""
    return F.date_format(_col(c), "dd/MM/yyyy")
