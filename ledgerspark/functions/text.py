"""Statement-line parsing and normalization as native Spark column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerspark.functions.patterns import (
    CATEGORY_KEYWORDS,
    CREDIT,
    DEBIT,
    LATIN_FOLD_FROM,
    LATIN_FOLD_TO,
    MONEY_TOKEN,
    SPACE_RUN,
    WHITE_SPACE_CHARS,
)
from ledgerspark.schemas import MONEY


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove Unicode white space (no-break space included) at both ends only."""
    return F.trim(_col(c), F.lit(WHITE_SPACE_CHARS))


def collapse_space(c) -> Column:
    """Make every run of Unicode white space one ASCII space, then trim."""
    return F.trim(F.regexp_replace(_col(c), SPACE_RUN, " "))


def last_money_token(c) -> Column:
    """Text of the last pt-BR money token in ``c``, or NULL when there is none."""
    return F.try_element_at(F.regexp_extract_all(_col(c), F.lit(MONEY_TOKEN), 0), F.lit(-1))


def parse_money(token) -> Column:
    """Exact decimal value of a money token: thousands dots dropped, comma as point.

    ``'-1.234,56'`` gives ``-1234.56``; NULL stays NULL.
    """
    return F.translate(_col(token), ",.", ".").try_cast(MONEY)


def clean_description(c) -> Column:
    """``c`` without any money token, white space runs made one space, trimmed."""
    return collapse_space(F.regexp_replace(_col(c), MONEY_TOKEN, ""))


def parse_statement_date(date_text) -> Column:
    """Date of a ``AA/BB/YYYY`` text: day first, else month first, else NULL."""
    t = _col(date_text)
    return F.coalesce(F.try_to_date(t, "dd/MM/yyyy"), F.try_to_date(t, "MM/dd/yyyy"))


def normalize_text(c, spaces_collapsed: bool = False) -> Column:
    """ASCII-folded, upper-cased text with single spaces; NULL becomes ''.

    Accented Latin letters fold to their base letter and the ordinal
    indicators to ``A`` and ``O``; other characters pass through. The fold map
    also covers letters whose upper case would fold, so the result is a
    fixed point of normalization. Pass
    ``spaces_collapsed=True`` for text whose white space is already single
    ASCII spaces with no ends (folding and upper-casing create none).
    """
    folded = F.translate(F.coalesce(_col(c), F.lit("")), LATIN_FOLD_FROM, LATIN_FOLD_TO)
    upper = F.upper(folded)
    return upper if spaces_collapsed else collapse_space(upper)


def direction_of(amount) -> Column:
    """``credito`` for a positive amount, ``debito`` otherwise (zero included)."""
    return F.when(_col(amount) > 0, F.lit(CREDIT)).otherwise(F.lit(DEBIT))


def classify_category_columns(description_norm, rules=CATEGORY_KEYWORDS):
    """``(category, category_detail)`` from a normalized description.

    ``rules`` lists normalized keywords with their category. They match as
    substrings in priority order; the detail is the text after the keyword's
    first occurrence, trimmed, and may be ''.
    """
    d = _col(description_norm)
    category = F.lit(None).cast("string")
    detail = F.lit(None).cast("string")
    for keyword, code in reversed(rules):
        pos = F.instr(d, keyword)
        after = F.trim(F.substring(d, pos + len(keyword), 1 << 30))
        category = F.when(pos > 0, F.lit(code)).otherwise(category)
        detail = F.when(pos > 0, after).otherwise(detail)
    return category, detail


def transaction_fingerprint(day, description_norm, amount) -> Column:
    """Deduplication key: SHA-1 hex of ``YYYY-MM-DD|norm|abs amount|C or D``.

    The line's position, file and account are not part of it, so two lines
    with the same day, text and amount collapse into one transaction.
    """
    a = _col(amount)
    return F.sha1(
        F.concat_ws(
            "|",
            F.date_format(_col(day), "yyyy-MM-dd"),
            _col(description_norm),
            F.abs(a).cast("string"),
            F.when(a > 0, F.lit("C")).otherwise(F.lit("D")),
        )
    )
