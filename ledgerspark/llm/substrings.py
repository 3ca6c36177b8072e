"""Removing long byte passages that an earlier document already has.

Every byte that lies in a ``width``-byte string which also starts in a document
with a smaller id is removed. Telling this for each position by sorting all
suffixes would move many times the size of the corpus. Instead, positions are
sampled, ranked, and only disputed ones looked at closely:

1. Each window of ``width`` bytes picks the substring of under half its
   length that has the smallest hash. The choice depends on content alone, so equal windows pick the same
   one, and neighbouring windows mostly share it. A run of windows with one
   anchor is represented by the anchor and by the hash of the text the run spans.
2. Runs are dealt into buckets by anchor. A bucket is sorted by itself: a run whose
   whole span occurs in an earlier document is settled, however long the
   repetition goes on around it. A run whose anchor occurs elsewhere with another
   span lies at the edge of a repetition.
3. The windows of edge runs are compared one by one, in buckets again.

Tasks combine what their own documents share before anything moves, so a passage
that most documents have reaches its bucket once per task and batch.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.scratch import Scratch
from ledgerspark.llm.text_arrays import byte_spans, text_bytes, window_hashes

#: Bytes of anchors and hashes that a task combines at once.
BATCH_BYTES = 32 << 20


def anchor_length(width: int) -> int:
    """Under half of a window. A window has at most 63 anchors to choose from."""
    return max(width * 22 // 50, width - 62, 1)


def anchor_runs(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same anchor: anchor hash, first and last window."""
    length = anchor_length(width)
    hashes = window_hashes(data, length)
    n = len(data) - width + 1
    if n <= 0:
        return (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 2)
    # The low bits tell how far right a position is, so the smallest value also names its place.
    reach = width - length + 1
    places = np.arange(len(hashes), dtype=np.uint64) & np.uint64(63)
    least = (hashes & ~np.uint64(63)) | places
    done = 1
    while done < reach:
        step = min(done, reach - done)
        a, b = least[: len(least) - step], least[step:]
        # Ties go to the left one; the place bits must not decide.
        least = np.where((b >> np.uint64(6)) < (a >> np.uint64(6)), b, a)
        done += step
    least = least[:n]
    at = np.arange(n)
    anchor = at + ((least - at.astype(np.uint64)) & np.uint64(63)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    last = np.r_[first[1:], n] - 1
    return hashes[anchor[first]], first, last


def _run_keys(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    anchors, first, last = anchor_runs(data, width)
    return anchors, byte_spans(data, first, last + width)


def _combine(docs: np.ndarray, groups: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the first document of each group and key stands among those of one
    batch, and where later ones do, which are settled."""
    order = np.lexsort((docs, keys, groups))
    g, k, docs = groups[order], keys[order], docs[order]
    new = np.r_[True, (g[1:] != g[:-1]) | (k[1:] != k[:-1])]
    first = docs == docs[np.flatnonzero(new)[np.cumsum(new) - 1]]
    return order[first], order[~first]


_LONGS = pa.list_(pa.int64())


def _deal(texts: DataFrame, entries, buckets: int) -> DataFrame:
    """Rows ``bucket, docs, marks, groups, keys, settled``: arrays, as bytes.

    ``entries(row)`` gives the group hashes, key hashes and marks of a document.
    """

    def run(batches):
        docs, parts, size = [], [], 0

        def flush():
            ids = np.concatenate(docs)
            groups, keys, marks = (np.concatenate(x) for x in zip(*parts))
            keep, settled = _combine(ids, groups, keys)
            for chosen, done in ((keep, False), (settled, True)):
                bucket = (groups[chosen] >> np.uint64(40)) % np.uint64(buckets)
                order = np.lexsort((ids[chosen], bucket))
                chosen, bucket = chosen[order], bucket[order]
                cuts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(bucket) else []
                at = [*cuts, len(bucket)]
                rows = [chosen[a:b] for a, b in zip(at, at[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(bucket[cuts].astype(np.int64) if len(bucket) else [], pa.int64()),
                        pa.array([done] * len(rows), pa.bool_()),
                        pa.array([ids[r].tobytes() for r in rows], pa.binary()),
                        pa.array([marks[r].astype(np.uint32).tobytes() for r in rows], pa.binary()),
                        # Within a bucket, half of the group's hash is enough: a chance
                        # match only has windows compared that need not be.
                        pa.array([b"" if done else groups[r].astype(np.uint32).tobytes() for r in rows], pa.binary()),
                        pa.array([b"" if done else keys[r].tobytes() for r in rows], pa.binary()),
                    ],
                    names=["bucket", "settled", "docs", "marks", "groups", "keys"],
                )

        for batch in batches:
            for row in zip(*batch.columns):
                groups, keys, marks = entries(*[x.as_py() for x in row[1:]])
                if len(groups):
                    docs.append(np.full(len(groups), row[0].as_py(), np.int64))
                    parts.append((groups, keys, marks))
                    size += 24 * len(groups)
                if size > BATCH_BYTES:
                    yield from flush()
                    docs, parts, size = [], [], 0
        if docs:
            yield from flush()

    schema = "bucket long, settled boolean, docs binary, marks binary, groups binary, keys binary"
    return texts.mapInArrow(run, schema)


def _settle(dealt: DataFrame) -> DataFrame:
    """``doc_id, repeated, edges``: marks whose key an earlier document has, and
    marks whose group occurs with several keys, but not with theirs before."""

    def read(table, name, kind):
        return np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table.column(name)] or [np.zeros(0, kind)])

    def run(table: pa.Table) -> pa.Table:
        done = table.filter(table.column("settled"))
        table = table.filter(pa.compute.invert(table.column("settled")))
        docs, marks = read(table, "docs", np.int64), read(table, "marks", np.uint32)
        groups, keys = read(table, "groups", np.uint32), read(table, "keys", np.uint64)
        order = np.lexsort((docs, keys, groups))
        docs, marks, groups, keys = docs[order], marks[order], groups[order], keys[order]
        new_group = np.r_[True, groups[1:] != groups[:-1]][: len(groups)]
        new_key = new_group | np.r_[True, keys[1:] != keys[:-1]][: len(groups)]
        starts = np.flatnonzero(new_key)
        repeated = docs > docs[starts[np.cumsum(new_key) - 1]] if len(docs) else np.zeros(0, bool)
        several = np.bincount(np.cumsum(new_group) - 1, weights=new_key) > 1 if len(docs) else np.zeros(0, bool)
        edge = several[np.cumsum(new_group) - 1] & ~repeated if len(docs) else repeated
        ids = np.concatenate([docs[repeated], read(done, "docs", np.int64), docs[edge]])
        at = np.concatenate([marks[repeated], read(done, "marks", np.uint32), marks[edge]]).astype(np.int64)
        is_edge = np.arange(len(ids)) >= len(ids) - int(edge.sum())
        order = np.lexsort((is_edge, ids))
        ids, at, is_edge = ids[order], at[order], is_edge[order]
        cuts = np.flatnonzero(np.r_[True, (ids[1:] != ids[:-1]) | (is_edge[1:] != is_edge[:-1])]) if len(ids) else np.zeros(0, int)
        lists = pa.ListArray.from_arrays(pa.array(np.r_[cuts, len(ids)], pa.int32()), pa.array(at))
        return pa.table([pa.array(ids[cuts]), pa.array(is_edge[cuts]), lists], names=["doc_id", "edge", "marks"])

    found = dealt.groupBy("bucket").applyInArrow(run, "doc_id long, edge boolean, marks array<long>")
    of = lambda edge: F.flatten(F.collect_list(F.when(F.col("edge") == edge, F.col("marks"))))
    return found.groupBy("doc_id").agg(of(False).alias("repeated"), of(True).alias("edges"))


def remove_repeats(docs: DataFrame, width: int = 50, buckets: int | None = None) -> DataFrame:
    """``doc_id, n_bytes, spans, kept_text`` of every document.

    ``spans`` are the removed stretches as ``start, end`` in bytes of the UTF-8
    text, ``kept_text`` the remaining bytes joined. Strings are judged on the
    texts as given, and never reach across documents. A null text counts as
    empty; texts under ``width`` bytes keep everything. ``docs`` needs unique
    ``doc_id`` and ``text``; other columns are not read, and rows without an id
    are left out. ``buckets`` sets how many pieces are sorted, each by itself; by
    default there are two per shuffle partition.
    """
    spark = docs.sparkSession
    buckets = buckets or 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    scratch = Scratch(spark, "repeats")
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").where("doc_id is not null")

    def runs(text):
        anchors, spans = _run_keys(text_bytes(text), width)
        return anchors, spans, np.arange(len(anchors))

    def edge_windows(text, edges):
        data = text_bytes(text)
        _, first, last = anchor_runs(data, width)
        hashes = window_hashes(data, width)
        at = np.concatenate([np.arange(first[k], last[k] + 1) for k in edges])
        return hashes[at], hashes[at], at

    settled = scratch.keep(_settle(_deal(docs, runs, buckets)), "runs")
    edges = docs.join(settled.where(F.size("edges") > 0).select("doc_id", "edges"), "doc_id")
    windows = _settle(_deal(edges.select("doc_id", "text", "edges"), edge_windows, buckets))
    windows = scratch.keep(windows.select("doc_id", F.col("repeated").alias("windows")), "windows")
    marks = settled.select("doc_id", "repeated").join(windows, "doc_id", "left")

    def cut(batches):
        for batch in batches:
            out = []
            for text, repeated, single in zip(*[batch.column(c) for c in ("text", "repeated", "windows")]):
                data = text_bytes(text.as_py())
                change = np.zeros(len(data) + 1, np.int64)
                if repeated.is_valid and len(repeated.values):
                    _, first, last = anchor_runs(data, width)
                    k = repeated.values.to_numpy()
                    np.add.at(change, first[k], 1)
                    np.add.at(change, last[k] + width, -1)
                if single.is_valid and len(single.values):
                    k = single.values.to_numpy()
                    np.add.at(change, k, 1)
                    np.add.at(change, k + width, -1)
                gone = np.cumsum(change)[:-1] > 0
                edge = np.flatnonzero(np.diff(np.r_[False, gone, False]))
                out.append((len(data), edge.reshape(-1, 2).tolist(), data[~gone].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([x[0] for x in out], pa.int64()),
                    pa.array([x[1] for x in out], pa.list_(_LONGS)),
                    pa.array([x[2] for x in out], pa.binary()),
                ],
                names=["doc_id", "n_bytes", "spans", "kept_text"],
            )

    return docs.join(marks, "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, spans array<array<long>>, kept_text binary"
    )
