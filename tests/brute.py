"""A plain-Python statement parser and ledger merge, written line by line
from the format's rules, used to check the Spark jobs on whole tables."""

import datetime as dt
import hashlib
import re
import unicodedata
from decimal import Decimal

import pyarrow.parquet as pq

MONEY = re.compile(r"(?<![0-9])-?[0-9]{1,3}(?:\.[0-9]{3})*,[0-9]{2}(?![0-9])")
DATED = re.compile(r"([0-9]{2}/[0-9]{2}/[0-9]{4})\s+(.*)", re.S)


def read_rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def distinct_pages(pages):
    seen = {}
    for p in pages:
        seen.setdefault((p["batch_seq"], p["source_file"], p["page_no"]), p)
    return list(seen.values())


def lines(pages):
    for p in distinct_pages(pages):
        for i, raw in enumerate(p["text"].splitlines(), start=1):
            line = raw.strip()
            if line:
                yield p, i, line


def parse_date(text):
    for fmt in ("%d/%m/%Y", "%m/%d/%Y"):
        try:
            return dt.datetime.strptime(text, fmt).date()
        except ValueError:
            pass
    return None


def dated(pages):
    for p, i, line in lines(pages):
        m = DATED.fullmatch(line)
        if m:
            yield p, i, line, m.group(1), m.group(2).strip()


def money(token):
    return None if token is None else Decimal(token.replace(".", "").replace(",", "."))


def fold(ch):
    if ch == "ª":
        return "a"
    if ch == "º":
        return "o"
    if "LATIN" in unicodedata.name(ch, ""):
        base = unicodedata.normalize("NFD", ch)[0]
        if base.isascii() and base.isalpha():
            return base
    return ch


def normalize(text):
    s = "".join(fold(c) for c in (text or "")).upper()
    s = "".join(fold(c) for c in s)
    return re.sub(r"\s+", " ", s).strip()


def category(norm):
    for kw, code in (("RESGATE", "resgate_investimento"), ("APLICACAO", "aplicacao_investimento")):
        if kw in norm:
            return code, norm.split(kw, 1)[1].strip()
    return None, None


def fingerprint(day, norm, amount):
    text = f"{day.isoformat()}|{norm}|{abs(amount):.2f}|{'C' if amount > 0 else 'D'}"
    return hashlib.sha1(text.encode("utf-8")).hexdigest()


def entries(pages, raw=False):
    """Entries as dictionaries; ``raw`` keeps a snapshot's amount as None."""
    out = []
    for p, i, line, date_text, rest in dated(pages):
        day = parse_date(date_text)
        if day is None:
            continue
        tokens = MONEY.findall(rest)
        last = tokens[-1] if tokens else None
        snapshot = "SALDO DO DIA" in rest.upper()
        if snapshot:
            desc, amount, balance = "SALDO DO DIA", None, money(last)
        elif last is not None:
            desc, amount, balance = re.sub(r"\s+", " ", MONEY.sub("", rest)).strip(), money(last), None
        else:
            continue
        e = {
            "account_id": p["account_id"],
            "batch_seq": p["batch_seq"],
            "source_file": p["source_file"],
            "page_no": p["page_no"],
            "line_no": i,
            "day": day,
            "description": desc,
            "kind": "snapshot" if snapshot else "movement",
        }
        if raw:
            e.update(amount=amount, balance=balance)
            out.append(e)
            continue
        amount = Decimal("0.00") if amount is None else amount
        norm = normalize(desc)
        cat, detail = category(norm)
        e.update(
            description_norm=norm,
            amount=amount,
            balance=balance,
            direction="credito" if amount > 0 else "debito",
            category=cat,
            category_detail=detail,
            fingerprint=fingerprint(day, norm, amount),
        )
        out.append(e)
    return out


def rejects(pages):
    return [
        (p["account_id"], p["batch_seq"], p["source_file"], p["page_no"], i, line)
        for p, i, line, date_text, rest in dated(pages)
        if parse_date(date_text) is None
    ]


def arrival(e):
    return (e["batch_seq"], e["source_file"].encode("utf-8"), e["page_no"], e["line_no"])


def merged_ledger(stored, new_entries):
    """Stored rows plus the first arrival of every unseen fingerprint."""
    keys = {(r["account_id"], r["fingerprint"]) for r in stored}
    firsts = {}
    for e in sorted(new_entries, key=arrival):
        firsts.setdefault((e["account_id"], e["fingerprint"]), e)
    appended = [e for k, e in firsts.items() if k not in keys]
    return stored, appended
