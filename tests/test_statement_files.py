"""Reading statement files from a folder or a table of uploads, and importing them."""

import os
import zlib

import pytest
from ledgerspark.session import scratch_path
from ledgerspark.sources import store
from ledgerspark.sources.tables import read_table

# Made-up statement text for the test.
PAGES = ["Extrato (1\\2)\n02/01/2024  PIX São João 1,00", "03/01/2024 SALDO DO DIA 9,00", ""]
FILES = "account_id string, batch_seq long, source_file string, content binary"


def make_pdf(pages: list[str], compressed=True) -> bytes:
    """A made-up PDF that prints each line of each page."""
    kids = " ".join(f"{2 * i + 3} 0 R" for i in range(len(pages)))
    out = b"%%PDF-1.4\n1 0 obj\n<< /Type /Catalog /Pages 2 0 R >>\nendobj\n2 0 obj\n<< /Kids [%s] >>\nendobj\n" % kids.encode()
    for i, text in enumerate(pages):
        data = text.encode("cp1252")
        for c in (b"\\", b"(", b")"):
            data = data.replace(c, b"\\" + c)
        data = b"BT\n" + b"".join(b"(%s) Tj\n0 -10 Td\n" % line for line in data.split(b"\n") if line) + b"ET"
        data = zlib.compress(data) if compressed else data
        kind = b" /Filter /FlateDecode" if compressed else b""
        out += b"%d 0 obj\n<< /Type /Page /Contents %d 0 R >>\nendobj\n" % (2 * i + 3, 2 * i + 4)
        out += b"%d 0 obj\n<< /Length %d%s >>\nstream\n%s\nendstream\nendobj\n" % (2 * i + 4, len(data), kind, data)
    return out + b"%%EOF\n"


def _write(folder, account, name, data: bytes):
    os.makedirs(os.path.join(folder, f"account_id={account}"), exist_ok=True)
    with open(os.path.join(folder, f"account_id={account}", name), "wb") as f:
        f.write(data)


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def _one_page(contents: bytes, *streams: bytes) -> bytes:
    out = b"%PDF-1.4\n1 0 obj\n<< /Type /Catalog /Pages 2 0 R >>\nendobj\n2 0 obj\n<< /Type /Pages /Kids [3 0 R] /Count 1 >>\nendobj\n"
    out += b"3 0 obj\n<< /Type /Page /Contents " + contents + b" >>\nendobj\n9 0 obj\n[4 0 R 5 0 R]\nendobj\n"
    for i, stream in enumerate(streams):
        out += b"%d 0 obj\n<< /Length %d >>\nstream\n%s\nendstream\nendobj\n" % (i + 4, len(stream), stream)
    return out


def test_uploads_one_by_one_all_at_once_or_again_give_one_ledger(spark):
    first = "02/01/2024 PIX ANA 1,00\n02/01/2024 SALDO DO DIA 5,00\n31/02/2024 PIX 2,00"
    uploads = [
        ("a", 1, "jan.pdf", make_pdf([first])),
        ("a", 2, "jan.pdf", make_pdf(["02/01/2024 pix  ana 1,00\n02/01/2024 SALDO DO DIA 4,00"])),
        ("b", 3, "JAN.PDF", make_pdf(["02/01/2024 PIX ANA 1,00"])),
        ("b", 4, "jan.pdf", b""),
    ]

    def after(*calls):
        root = scratch_path(spark, "uploads-test")
        for files in calls:
            store.import_statement_files(spark, root, spark.createDataFrame(files, FILES))
        opened = store.open_ledger(spark, root, register_views=False)
        unreadable = store.read_store_table(spark, root, store.UNREADABLE_TABLE)
        return [sorted(map(str, df.collect())) for df in (opened.transactions, opened.daily_balances, opened.rejects, unreadable)]

    whole = after(uploads)
    assert [len(x) for x in whole] == [3, 2, 1, 1]
    assert after(*[[u] for u in uploads]) == whole
    assert after(*[[u] for u in reversed(uploads)], uploads) == whole
