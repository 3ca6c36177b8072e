"""Groups of documents whose sets of word shingles nearly agree.

1. Each text becomes a set of hashed five-word shingles, and documents with
   equal sets one class, stood for by its smallest id.
2. A class gets MinHash samples, banded into keys, and an odd sketch: every
   sample flips one bit of a small bitmap. Two classes that share a key are
   candidates, and the XOR of their sketches tells by its population count
   whether they can be as similar as asked.
3. Every class is compared with the smallest one under each of its keys, on
   full sets. That links nearly all of a large group without pairing it up.
4. What remains are keys whose classes still lie in different groups. These are
   compared exhaustively, in blocks of bounded size.
"""

import hashlib
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.components import connected_components
from ledgerspark.llm.scratch import Scratch
from ledgerspark.llm.text_arrays import shingle_set, text_bytes, word_hashes

BANDS, ROWS = 24, 5  # a pair at 0.85 is missed with probability 8e-7, one at 0.8 with 8e-5
SKETCH_BITS = 256
#: Shingles for each bit of a parity bitmap, at most; and its least size.
PARITY_LOAD, PARITY_BITS = 2, 64
BLOCK = 256

_RNG = np.random.default_rng(61)
_SEEDS = _RNG.integers(0, 2**32, (BANDS * ROWS, 1), dtype=np.uint32)
_FACTORS = _RNG.integers(0, 2**31, (BANDS * ROWS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_PLACES = _RNG.integers(0, 2**31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def minhashes(shingles: np.ndarray) -> np.ndarray:
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 2**32 - 1, dtype=np.uint32)
    for at in range(0, len(x), 2048):
        np.minimum(least, ((x[None, at : at + 2048] ^ _SEEDS) * _FACTORS).min(axis=1), out=least)
    return least


def parity_bitmap(places: np.ndarray, bits: int) -> bytes:
    """Bit i tells whether an odd number of ``places`` is i."""
    return np.packbits(np.bincount(places, minlength=bits).astype(np.uint8) & 1).tobytes()


def odd_sketch(samples: np.ndarray) -> list[int]:
    """The parity bitmap of the samples, as 64-bit numbers."""
    mixed = (samples ^ np.roll(_PLACES, 1)) * _PLACES
    places = ((mixed >> np.uint32(7)) % np.uint32(SKETCH_BITS)).astype(np.int64)
    return np.frombuffer(parity_bitmap(places, SKETCH_BITS), np.int64).tolist()


def set_parity(shingles: np.ndarray) -> bytes:
    """Odd sketch of the whole set. Two sets differ in at least as many
    shingles as their bitmaps differ in bits, so it can rule a pair out."""
    bits = max(PARITY_BITS, 1 << (len(shingles) // PARITY_LOAD).bit_length())
    return parity_bitmap((shingles & np.uint64(bits - 1)).astype(np.int64), bits)


@lru_cache
def sketch_limit(similarity: float, miss: float = 1e-7) -> int:
    """Most differing bits of two odd sketches whose sets are ``similarity``
    alike, but for a chance of ``miss``: samples differ independently, and each
    that does flips two random bits."""
    n, p = BANDS * ROWS, 1 - similarity
    differing = np.zeros(n + 1)
    differing[0] = 1
    for _ in range(n):
        differing[1:] = differing[1:] * (1 - p) + differing[:-1] * p
        differing[0] *= 1 - p
    ones, total = np.zeros(SKETCH_BITS + 1), np.zeros(SKETCH_BITS + 1)
    ones[0] = 1
    k = np.arange(SKETCH_BITS + 1)
    for chance in differing:
        total += chance * ones
        for _ in range(2):
            step = np.zeros_like(ones)
            step[1:] += (ones * (SKETCH_BITS - k) / SKETCH_BITS)[:-1]
            step[:-1] += (ones * k / SKETCH_BITS)[1:]
            ones = step
    return int(np.searchsorted(np.cumsum(total), 1 - miss))


def _bit_counts(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Differing bits of every row of ``a`` from every row of ``b``."""
    return sum(np.bitwise_count(a[:, k, None] ^ b[None, :, k]).astype(np.int32) for k in range(a.shape[1]))


def _folded(bitmap: bytes, size: int) -> bytes:
    x = np.frombuffer(bitmap, np.uint8)
    # Places keep their low bits when a bitmap shrinks, so its parts add up.
    return np.bitwise_xor.reduce(x.reshape(-1, size), axis=0).tobytes()


def describe(docs: DataFrame, width: int = 5) -> DataFrame:
    """``doc_id, n_shingles, set_id, keys, sketch, parity`` of every document."""

    def one(text):
        s = shingle_set(word_hashes(text_bytes(text)), width)
        if not len(s):
            return 0, None, [], [], b""
        m = minhashes(s)
        keys = [
            int.from_bytes(hashlib.blake2b(m[k * ROWS : (k + 1) * ROWS].tobytes(), digest_size=8, salt=b"%d" % k).digest(), "little", signed=True)
            for k in range(BANDS)
        ]
        return len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest(), keys, odd_sketch(m), set_parity(s)

    def run(batches):
        for batch in batches:
            rows = [one(x.as_py()) for x in batch.column("text")]
            types = [pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            columns = [pa.array(list(c), t) for c, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *columns], names=["doc_id", "n_shingles", "set_id", "keys", "sketch", "parity"]
            )

    schema = "doc_id long, n_shingles long, set_id binary, keys array<long>, sketch array<long>, parity binary"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _confirmed(pairs: DataFrame, docs: DataFrame, percent: int, width: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are at least ``percent`` alike."""

    @F.pandas_udf("boolean")
    def alike(x: pd.Series, y: pd.Series) -> pd.Series:
        out, last, p = [], None, None
        for s, t in zip(x, y):
            if s is not last:
                last, p = s, shingle_set(word_hashes(text_bytes(s)), width)
            q = shingle_set(word_hashes(text_bytes(t)), width)
            both = len(np.intersect1d(p, q, assume_unique=True))
            out.append(100 * both >= percent * (len(p) + len(q) - both))
        return pd.Series(out, dtype=bool)

    text = docs.select("doc_id", "text")
    return (
        pairs.join(text.toDF("a", "text_a"), "a").join(text.toDF("b", "text_b"), "b")
        .where(alike("text_a", "text_b")).select("a", "b")
    )


def _remaining_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a key, lie in different groups and may be alike.

    ``members`` has ``key, id, component, least, n`` (rows under the key),
    ``n_shingles, keys, sketch`` and ``parity``. The rows of a key are dealt into
    blocks, and every two blocks meet in one group of at most about 2 * BLOCK rows.
    """
    limit = sketch_limit(percent / 100)

    def compare(table: pa.Table) -> pa.Table:
        t = table.to_pydict()
        ids, size, comp = np.array(t["id"]), np.array(t["n_shingles"]), np.array(t["component"])
        side, low, high = np.array(t["block"]), t["low"][0], t["high"][0]
        rows, cols = np.flatnonzero(side == low), np.flatnonzero(side == high)
        a = b = np.zeros(0, np.int64)
        if len(rows) and len(cols):
            keys = np.array(t["keys"], dtype=np.int64)
            sketches = np.array(t["sketch"], dtype=np.int64).view(np.uint64)
            near = _bit_counts(sketches[rows], sketches[cols]) <= limit
            near &= comp[rows][:, None] != comp[cols][None]
            # Pairs with the smallest id under the key were compared before.
            near &= (ids[rows] != t["least"][0])[:, None] & (ids[cols] != t["least"][0])[None]
            if low == high:
                near &= ids[rows][:, None] < ids[cols][None]
            i, j = np.nonzero(near)
            i, j = rows[i], cols[j]
            # Each pair counts under the first key it shares.
            first = (keys[i] == keys[j]).argmax(axis=1)
            i, j = (x[keys[i, first] == t["key"][0]] for x in (i, j))
            total = size[i] + size[j]
            most = (100 - percent) * total // (100 + percent)  # shingles that may differ
            keep = np.abs(size[i] - size[j]) <= most
            i, j, most = i[keep], j[keep], most[keep]
            parity, folds = t["parity"], {}

            def bits(k, n):
                if (k, n) not in folds:
                    folds[k, n] = np.frombuffer(_folded(parity[k], n), np.uint64)
                return folds[k, n]

            fits = np.zeros(len(i), bool)
            for k, (p, q) in enumerate(zip(i.tolist(), j.tolist())):
                n = min(len(parity[p]), len(parity[q]))
                fits[k] = np.bitwise_count(bits(p, n) ^ bits(q, n)).sum() <= most[k]
            a, b = ids[i[fits]], ids[j[fits]]
        return pa.table({"a": pa.array(np.minimum(a, b), pa.int64()), "b": pa.array(np.maximum(a, b), pa.int64())})

    blocks = F.ceil(F.col("n") / BLOCK)
    dealt = members.withColumn("block", F.pmod(F.xxhash64("id"), blocks))
    met = dealt.select("*", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
    met = met.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    return met.groupBy("key", "low", "high").applyInArrow(compare, "a long, b long").distinct()


def group_near_duplicates(docs: DataFrame, percent: int = 85, width: int = 5) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every document.

    Documents are linked if their shingle sets share at least ``percent``
    hundredths of their union; groups are what links connect. ``component_id``
    is the smallest id of the group and ``kept`` marks that document. A text
    with fewer words than ``width`` is one shingle; null and blank texts have
    none and stand alone. ``docs`` needs unique ``doc_id`` and ``text``; other
    columns are not read, and rows without an id are left out.
    """
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").where("doc_id is not null")
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    described = scratch.keep(describe(docs, width), "described")
    light = described.select("doc_id", "n_shingles", "set_id")
    heads = light.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("id"))
    heads = scratch.keep(heads, "heads")
    classes = described.join(heads.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    keyed = classes.select(F.explode("keys").alias("key"), F.col("doc_id").alias("id"))
    shared = keyed.groupBy("key").agg(F.min("id").alias("least"), F.count("*").alias("n")).where("n > 1")
    members = scratch.keep(keyed.join(shared, "key"), "members")

    about = classes.select("doc_id", "sketch")
    differing = sum(
        F.bit_count(F.get("sketch_a", F.lit(k)).bitwiseXOR(F.get("sketch_b", F.lit(k)))) for k in range(SKETCH_BITS // 64)
    )
    first = (
        members.where("id <> least").select(F.col("least").alias("a"), F.col("id").alias("b")).distinct()
        .join(about.toDF("a", "sketch_a"), "a").join(about.toDF("b", "sketch_b"), "b")
        .where(differing <= sketch_limit(percent / 100)).select("a", "b")
    )
    links = scratch.keep(_confirmed(first, docs, percent, width), "links")
    groups = scratch.keep(connected_components(links, scratch), "groups")

    placed = members.where("n > 2").join(groups, "id", "left")
    placed = placed.withColumn("component", F.coalesce("component", "id"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    facts = classes.select(F.col("doc_id").alias("id"), "n_shingles", "keys", "sketch", "parity")
    open_keys = placed.join(mixed.select("key"), "key", "left_semi").join(facts, "id")
    more = scratch.keep(_confirmed(_remaining_pairs(open_keys, percent), docs, percent, width), "more-links")
    if not more.isEmpty():
        stars = groups.where("id <> component").select(F.col("id").alias("a"), F.col("component").alias("b"))
        groups = connected_components(stars.union(more), scratch)

    head_group = heads.join(groups, "id", "left").select("set_id", F.coalesce("component", "id").alias("component"))
    found = light.join(head_group, "set_id", "left").withColumn("component_id", F.coalesce("component", "doc_id"))
    return found.select(
        "doc_id", "n_shingles", "component_id", (F.col("component_id") == F.col("doc_id")).alias("kept")
    )
