"""Documents that quote benchmark items, word for word or with a few edits.

An edit changes one place of an item. So if an item is cut into one piece more
than the edits it may have, every quote of it holds a piece word for word. The
hashes of these pieces serve as keys: all quotes within the allowed distance are
candidates, whatever their edits. Candidates are confirmed by exact edit distance.

Any pieces that don't overlap will do. So where items share a phrase, such as the
opening of all questions of one kind, their pieces are laid where few other items
have the same words: a text that holds the phrase then isn't compared with all of
them. An item that shares more than that with many others keeps even pieces.

Item keys are folded into a filter of fixed size that every task holds; a
document only moves the surroundings of pieces that pass it.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.text_arrays import mix, text_bytes, word_bounds, word_hashes

FILTER_BITS = 1 << 26
#: Bytes of text that are searched at once; short texts would cost a call each.
GROUP_BYTES = 1 << 18
#: Items that may share a piece, in order of preference.
SHARED_BY = (4, 64, 1024)
#: Words of the longest piece that is moved.
WIDEST = 8


def window_keys(words: np.ndarray, width: int) -> np.ndarray:
    """The key of every window of ``width`` words."""
    n = max(0, len(words) - width + 1)
    out = np.full(n, width, np.uint64)
    for k in range(width):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[k : k + n]
    return mix(out)


def item_pieces(n_words: int, edits: float) -> list[tuple[int, int]]:
    """Start and width of the pieces of an item: one more than its words may have edits."""
    n = min(n_words, int(edits * n_words + 1e-9) + 1)
    cuts = [n_words * k // n for k in range(n + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def piece_widths(n_words: int, edits: float) -> range:
    """Widths of pieces that an item of ``n_words`` may be given, besides even ones."""
    widest = min(WIDEST, n_words // len(item_pieces(n_words, edits)))
    return range(min(2, widest), widest + 1)


def selective_pieces(words: np.ndarray, edits: float, common: dict[int, int]) -> list[tuple[int, int]]:
    """Start and width of as many pieces as ``item_pieces`` gives, shared by few items.

    ``common`` has the number of items by key, for windows that more than a few share.
    """
    even = item_pieces(len(words), edits)
    if not common:
        return even

    def shared(width):
        return np.array([common.get(k, 1) for k in window_keys(words, width).tolist()])

    of = {width: shared(width) for width in {w for _, w in even} | {*piece_widths(len(words), edits)}}
    if all(of[width][start] <= SHARED_BY[0] for start, width in even):
        return even
    for most in SHARED_BY:
        for width in reversed(piece_widths(len(words), edits)):
            found, end = [], 0
            for start in np.flatnonzero(of[width] <= most).tolist():
                if start >= end and len(found) < len(even):
                    found.append((start, width))
                    end = start + width
            if len(found) == len(even):
                return found
    return even


def edit_distance_within(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """Fewest word edits between ``item`` and any stretch of ``words``, and where that ends."""
    steps = np.arange(len(words) + 1)
    row = np.zeros(len(words) + 1, np.int64)
    for k, word in enumerate(item):
        new = np.empty_like(row)
        new[0] = k + 1
        new[1:] = np.minimum(row[:-1] + (words != word), row[1:] + 1)
        row = np.minimum.accumulate(new - steps) + steps
    end = int(row.argmin())
    return int(row[end]), end


def _item_tables(items: DataFrame, edits: float) -> tuple[DataFrame, DataFrame]:
    """Words of every item, and the width and key of its pieces."""

    def read(batches):
        for batch in batches:
            words = [word_hashes(text_bytes(x.as_py())).view(np.int64) for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id"), pa.array(list(words), pa.list_(pa.int64()))], names=["item_id", "item_words"]
            )

    def windows(batches):
        for batch in batches:
            ids, keys = [], [np.zeros(0, np.uint64)]
            for i, words in zip(batch.column("item_id").to_pylist(), batch.column("item_words")):
                words = words.values.to_numpy().view(np.uint64)
                widths = {w for _, w in item_pieces(len(words), edits)} | {*piece_widths(len(words), edits)}
                keys.append(np.unique(np.concatenate([window_keys(words, w) for w in widths])))
                ids += [i] * len(keys[-1])
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(np.concatenate(keys).view(np.int64))], names=["item_id", "key"])

    def index(batches):
        for batch in batches:
            found = []
            for i, words, common in zip(batch.column("item_id").to_pylist(), batch.column("item_words"), batch.column("common").to_pylist()):
                words = words.values.to_numpy().view(np.uint64)
                common = {c["key"] % 2**64: c["n"] for c in common or []}
                for start, width in selective_pieces(words, edits, common):
                    found.append((i, width, window_keys(words[start : start + width], width).view(np.int64)[0]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[k] for x in found], t) for k, t in enumerate((pa.int64(), pa.int32(), pa.int64()))],
                names=["item_id", "width", "key"],
            )

    named = items.selectExpr("cast(item_id as long) item_id", "cast(text as string) text").where("item_id is not null").distinct()
    words = named.mapInArrow(read, "item_id long, item_words array<long>").where(F.size("item_words") > 0)
    held = words.mapInArrow(windows, "item_id long, key long")
    often = held.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > SHARED_BY[0])
    common = held.join(often, "key").groupBy("item_id").agg(F.collect_set(F.struct("key", "n")).alias("common"))
    return words, words.join(common, "item_id", "left").mapInArrow(index, "item_id long, width int, key long").distinct()


def _filter_bits(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return keys % np.uint64(FILTER_BITS), (keys >> np.uint64(32)) % np.uint64(FILTER_BITS)


def find_benchmark_text(docs: DataFrame, items: DataFrame, edits: float = 0.2) -> DataFrame:
    """``doc_id, item_id, distance, item_words``: documents that hold an item.

    An item is held if some stretch of the document is at most ``edits`` times
    its word count away from it, in inserted, dropped or changed words; letter
    case A-Z is ignored. Each document and item is reported once, with the
    smallest distance. ``docs`` needs ``doc_id`` and ``text``, ``items`` needs
    ``item_id`` and ``text``; other columns are not read. Null or blank texts
    and items match nothing, rows without an id are left out.
    """
    spark = docs.sparkSession
    words, keys = _item_tables(items, edits)
    widths = sorted(keys.agg(F.collect_set("width")).first()[0])
    longest = words.agg(F.max(F.size("item_words"))).first()[0] or 0
    bits = F.explode(F.array(F.pmod("key", F.lit(FILTER_BITS)), F.pmod(F.shiftrightunsigned("key", 32), F.lit(FILTER_BITS))))
    cells = keys.select(bits.alias("at")).groupBy(F.expr("at div 32").alias("cell"))
    held = np.zeros(FILTER_BITS // 32, np.uint32)
    for r in cells.agg(F.expr("bit_or(shiftleft(1L, cast(at % 32 as int)))").alias("bits")).toLocalIterator():
        held[r["cell"]] = r["bits"]
    shared = spark.sparkContext.broadcast(held)
    reach = int(longest * (1 + edits)) + 1

    def passes(places):
        return (shared.value[places >> np.uint64(5)] >> (places & np.uint64(31)).astype(np.uint32)) & 1 == 1

    def regions_of(ids, texts):
        """Surroundings of the windows that pass, for texts read as one."""
        data = text_bytes(b"\n".join(texts))
        all_words = word_hashes(data)
        offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
        edges = np.searchsorted(word_bounds(data)[0], offsets)
        hits, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for width in widths:
            k = window_keys(all_words, width)
            first, second = _filter_bits(k)
            near = np.flatnonzero(passes(first))
            near = near[passes(second[near])]
            # A window lies within one text.
            text = np.searchsorted(edges, near, side="right")
            near = near[near + width <= edges[text]]
            hits.append(k[near])
            at.append(near)
        hits, at = np.concatenate(hits), np.concatenate(at)
        order = np.argsort(at, kind="stable")
        hits, at = hits[order], at[order]
        text = np.searchsorted(edges, at, side="right") - 1
        # Hits whose surroundings overlap are looked at together.
        cuts = np.flatnonzero((np.diff(at) > reach) | (np.diff(text) > 0)) + 1
        for part in np.split(np.arange(len(at)), cuts) if len(at) else []:
            start, end = edges[text[part[0]]], edges[text[part[0]] + 1]
            low = max(start, at[part[0]] - reach)
            region = all_words[low : min(end, at[part[-1]] + reach + widths[-1])]
            yield ids[text[part[0]]], low - start, region.view(np.int64), np.unique(hits[part]).view(np.int64)

    def search(batches):
        for batch in batches:
            found, ids, texts, size = [], [], [], 0
            for i, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids.append(i)
                texts.append(text_bytes(text.as_py()).tobytes())
                size += len(texts[-1])
                if size > GROUP_BYTES:
                    found += regions_of(ids, texts)
                    ids, texts, size = [], [], 0
            found += regions_of(ids, texts)
            longs = pa.list_(pa.int64())
            columns = zip(*found) if found else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), t) for c, t in zip(columns, [pa.int64(), pa.int64(), longs, longs])],
                names=["doc_id", "start", "region", "keys"],
            )

    def verify(batches):
        for batch in batches:
            far = []
            for item, region in zip(batch.column("item_words"), batch.column("region")):
                item, region = item.values.to_numpy(), region.values.to_numpy()
                # Each edit costs one of the item's words at most: without enough of them the rest needn't be compared.
                lost = len(item) - int(np.isin(item, region).sum())
                far.append(lost if lost > edits * len(item) else edit_distance_within(item, region)[0])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("item_id"), pa.array(far, pa.int64()),
                 pa.array([len(x.values) for x in batch.column("item_words")], pa.int64())],
                names=["doc_id", "item_id", "distance", "item_words"],
            )

    texts = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").where("doc_id is not null")
    regions = texts.mapInArrow(search, "doc_id long, start long, region array<long>, keys array<long>")
    # Items met in a region, before its words are copied for each of them.
    met = regions.withColumn("key", F.explode("keys")).drop("keys").join(keys.drop("width"), "key").drop("key")
    pairs = met.groupBy("doc_id", "start", "item_id").agg(F.first("region").alias("region")).join(words, "item_id")
    checked = pairs.select("doc_id", "item_id", "item_words", "region").mapInArrow(
        verify, "doc_id long, item_id long, distance long, item_words long"
    )
    return (
        checked.where(F.col("distance") <= edits * F.col("item_words"))
        .groupBy("doc_id", "item_id").agg(F.min("distance").alias("distance"), F.max("item_words").alias("item_words"))
    )
