"""Regular expressions (Java syntax) and character sets of the statement format."""

import unicodedata

#: Line breaks: Java's linebreak matcher (CR LF as one break, or a single LF,
#: VT, FF, CR, NEL, or Unicode line or paragraph separator), plus the
#: file/group/record separators 0x1C-0x1E.
LINE_BREAK = "\\R|[\\x1c-\\x1e]"

#: Every Unicode white space character (the set that ``str.isspace`` accepts),
#: used for trimming both ends of a line.
WHITE_SPACE_CHARS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())

#: A run of white space, Unicode-aware, including the 0x1C-0x1F separators.
SPACE_RUN = "(?U)[\\s\\x1c-\\x1f]+"

#: A line that starts with a DD/MM/YYYY date followed by white space. The
#: date is the first ten characters and the rest follows the white space.
DATED_LINE = "^[0-9]{2}/[0-9]{2}/[0-9]{4}(?U)[\\s\\x1c-\\x1f]"
DATE_TEXT_LENGTH = 10

#: A pt-BR money token: optional minus, 1-3 digits, mandatory '.ddd' thousands
#: groups, a comma and exactly two decimals, touching no other digit.
MONEY_TOKEN = "(?<![0-9])-?[0-9]{1,3}(?:[.][0-9]{3})*,[0-9]{2}(?![0-9])"

#: The phrase that marks a balance snapshot line (matched ignoring case).
SNAPSHOT_PHRASE = "SALDO DO DIA"

#: Description stored on every snapshot entry.
SNAPSHOT_DESCRIPTION = "SALDO DO DIA"

#: Investment keywords in priority order, with the category each one sets.
CATEGORY_KEYWORDS = [
    ("RESGATE", "resgate_investimento"),
    ("APLICACAO", "aplicacao_investimento"),
]

#: Product name used when an investment line carries no detail.
NO_DETAIL_PRODUCT = "SEM_DETALHE"

#: Direction codes: positive amounts are credits, everything else debits.
CREDIT = "credito"
DEBIT = "debito"


def _latin_fold_map():
    """Accented Latin letters and their ASCII base letter, derived by rule.

    A character folds when its canonical decomposition starts with an ASCII
    letter (``ç`` -> ``c``, ``Ã`` -> ``A``); the ordinal indicators ``ª`` and
    ``º`` fold to ``a`` and ``o``. A character whose upper case folds (such
    as ``ẛ``, whose upper case is ``Ṡ``) maps to that base letter too, so
    folding once before upper-casing already gives a fixed point.
    """

    def base_of(ch):
        base = unicodedata.normalize("NFD", ch)[0]
        return base if base != ch and base.isascii() and base.isalpha() else None

    fold = {}
    for lo, hi in [(0x00C0, 0x0250), (0x1E00, 0x1F00)]:
        for code in range(lo, hi):
            base = base_of(chr(code))
            if base:
                fold[chr(code)] = base
    fold["ª"], fold["º"] = "a", "o"
    for code in range(0x3000):
        ch = chr(code)
        up = ch.upper()
        if ch not in fold and len(up) == 1 and up in fold:
            fold[ch] = fold[up]
    return "".join(fold), "".join(fold.values())


LATIN_FOLD_FROM, LATIN_FOLD_TO = _latin_fold_map()
