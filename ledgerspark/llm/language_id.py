"""Language identification by multinomial naive Bayes over character n-grams.

A text's lower-cased characters are hashed as 1-, 2- and 3-grams into a fixed
number of buckets. Labelled documents give each language a log-probability per
bucket; the matrix is broadcast, and a text is scored by adding up its columns.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15


def char_ngrams(text: str, buckets: int = BUCKETS) -> np.ndarray:
    """Bucket of every 1-, 2- and 3-gram of the lower-cased text."""
    c = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    # Digits say nothing about a language, and neither does how often they change.
    c = np.where((c >= 48) & (c < 58), np.uint32(48), c)
    one = c * np.uint32(0x9E3779B1)
    two = (one[:-1] ^ np.uint32(0x7FEB352D)) * np.uint32(0x85EBCA6B) + one[1:]
    three = (two[:-1] ^ np.uint32(0x68E31DA4)) * np.uint32(0xC2B2AE35) + one[2:]
    grams = np.concatenate([one, two, three])
    return ((grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(8)) % np.uint32(buckets)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def fit_languages(labelled: DataFrame, docs_per_language: int = 5_000, smoothing: float = 0.1):
    """Languages and their log-probability matrix (buckets x languages).

    ``labelled`` has ``doc_id``, ``text`` and ``lang``; rows with a null in text
    or lang teach nothing. Of each language about ``docs_per_language``
    documents are used, chosen by a hash of their id; that bounds the work. All
    languages count as equally likely beforehand.
    """
    known = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    langs = sorted(sizes)
    if not langs:
        return [], np.zeros((BUCKETS, 0))
    share = F.lit(0.0)
    for lang, n in sizes.items():
        share = F.when(F.col("lang") == lang, F.lit(min(1.0, docs_per_language / n))).otherwise(share)
    chosen = known.where(F.xxhash64(F.lit(5), F.col("doc_id")) / F.lit(2.0**64) + 0.5 < share)

    def count(batches):
        sums = np.zeros((len(langs), BUCKETS), np.int64)
        for batch in batches:
            for text, lang in zip(batch.column("text"), batch.column("lang")):
                sums[langs.index(lang.as_py())] += np.bincount(char_ngrams(text.as_py()), minlength=BUCKETS)
        at, bucket = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays(
            [pa.array(at, pa.int32()), pa.array(bucket, pa.int32()), pa.array(sums[at, bucket])],
            names=["at", "bucket", "n"],
        )

    counts = np.full((BUCKETS, len(langs)), smoothing)
    parts = chosen.select("text", "lang").mapInArrow(count, "at int, bucket int, n long")
    for r in parts.groupBy("at", "bucket").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[r["bucket"], r["at"]] += r["n"]
    return langs, np.log(counts / counts.sum(axis=0))


def predict_languages(docs: DataFrame, langs: list[str], log_probabilities: np.ndarray) -> DataFrame:
    """``doc_id, lang_pred, score``: the likeliest language and its posterior.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read. A text
    that is null or has no letter gets ``und`` and score 0, as does every text
    if no language was learned. Of equally likely languages the first by name wins.
    """
    model = docs.sparkSession.sparkContext.broadcast(log_probabilities)

    def one(text):
        if not langs or not has_letter(text):
            return "und", 0.0
        logs, grams = np.zeros(len(langs)), char_ngrams(text)
        for at in range(0, len(grams), 1 << 16):
            logs += model.value.take(grams[at : at + (1 << 16)], axis=0).sum(axis=0)
        best = int(logs.argmax())
        return langs[best], float(1 / np.exp(logs - logs[best]).sum())

    def predict(batches):
        for batch in batches:
            rows = [one(x.as_py()) for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([r[0] for r in rows], pa.string()),
                    pa.array([r[1] for r in rows], pa.float64()),
                ],
                names=["doc_id", "lang_pred", "score"],
            )

    docs = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    return docs.mapInArrow(predict, "doc_id long, lang_pred string, score double")
