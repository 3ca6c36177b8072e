"""Credentials in text, found by known forms and by entropy.

Known forms are assignments to names such as ``password``, access key ids and
long hexadecimal strings. Beyond them, every unbroken string of key characters
is measured: a window slides over it, and its Shannon entropy, taken apart for
each character class, is updated from the counts of the character that enters
and the one that leaves. A string with a window as mixed as random characters
is reported, unless the allow-list explains it.
"""

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
#: As ``AKIA[A-Z0-9]+`` and ``[0-9a-f]+`` with their least lengths: shorter matches are never visited.
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "entropy")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Strings that look random but are no secrets.
ALLOWED = [
    re.compile(r"[A-Za-z]+"),  # words, however long
    re.compile(r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"),  # UUIDs
    re.compile(r"[0-9/_=+-]+"),  # numbers, dates, phone numbers
    re.compile(r"(?=.*(example|placeholder|xxxx)).*", re.I),  # stand-ins in documentation
    re.compile(r"([A-Za-z]*[/_=+-])*[A-Za-z]*[0-9]{0,4}"),  # paths and names made of words
]
WINDOW = 20
#: Share of random strings of one window that fall below their class's limit.
MISSED = 0.01


def _terms(window: int) -> list[float]:
    """Entropy terms by count: c/window * log2(window/c)."""
    c = np.arange(1, window + 1)
    return [0.0, *(c / window * np.log2(window / c)).tolist()]


def peak_entropy(text: str, window: int = WINDOW) -> float:
    """The highest entropy in bits per character of any window of ``text``."""
    terms, counts, now, most = _terms(window), {}, 0.0, 0.0
    for i, c in enumerate(text):
        n = counts.get(c, 0)
        counts[c] = n + 1
        now += terms[n + 1] - terms[n]
        if i >= window:
            old = text[i - window]
            n = counts[old]
            counts[old] = n - 1
            now += terms[n - 1] - terms[n]
        if i >= window - 1:
            most = max(most, now)
    return most


def random_entropy(symbols: int, share: float = MISSED, window: int = WINDOW, draws: int = 20_000) -> float:
    """The entropy that all but ``share`` of random strings of ``window`` characters reach."""
    drawn = np.random.default_rng(symbols).integers(0, symbols, (draws, window))
    counts = np.stack([(drawn == s).sum(axis=1) for s in range(symbols)])
    # Equal counts may add up to slightly different sums.
    return float(np.quantile(np.array(_terms(window))[counts].sum(axis=0), share, method="lower")) - 1e-9


#: Least bits per character of a window, by the characters the string is made of.
CLASSES = [
    ("digits", re.compile(r"[0-9]+"), random_entropy(10)),
    ("hex", re.compile(r"[0-9A-Fa-f]+"), random_entropy(16)),
    ("base32", re.compile(r"[A-Z0-9=]+"), random_entropy(32)),
    ("base64", re.compile(r"[A-Za-z0-9+/_=-]+"), random_entropy(64)),
]


def _looks_random(text: str) -> bool:
    if any(p.fullmatch(text) for p in ALLOWED):
        return False
    least = next(bits for _, form, bits in CLASSES if form.fullmatch(text))
    return peak_entropy(text) >= least


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret, by start, then kind; offsets in code points."""
    text = text or ""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    # Both lists run through the text once: ``reach`` is how far known spans go that start before a candidate's end.
    known, at, reach = sorted((start, end) for _, start, end in spans), 0, 0
    for m in CANDIDATE.finditer(text):
        while at < len(known) and known[at][0] < m.end():
            reach, at = max(reach, known[at][1]), at + 1
        if reach <= m.start() and _looks_random(m[0]):
            spans.append(("entropy", *m.span()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _joined(spans) -> str:
    return ",".join(f"{k}:{s}:{e}" for k, s, e in spans)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every document, from ``doc_id`` and ``text``; other columns are not read.

    Returns ``doc_id``, the counts ``n_assign``, ``n_access`` and ``n_hex``,
    ``spans`` (``kind:start:end``, comma-joined, by start) and ``base_sha256``
    over the same text of the known forms alone. A null or empty text has none;
    repeated rows are scanned one by one, and an empty table gives no rows.
    """

    def scan(batches):
        for batch in batches:
            found = [find_secrets(x.as_py()) for x in batch.column("text")]
            kinds = [[s[0] for s in spans] for spans in found]
            base = (_joined(s for s in spans if s[0] != "entropy") for spans in found)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    *(pa.array([k.count(kind) for k in kinds], pa.int64()) for kind in KINDS[:3]),
                    pa.array([hashlib.sha256(b.encode()).hexdigest() for b in base], pa.string()),
                    pa.array([_joined(spans) for spans in found], pa.string()),
                ],
                names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
            )

    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(scan, schema)
