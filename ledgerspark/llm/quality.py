"""Document quality: repetition counts and an n-gram likelihood ratio.

Every document gets plain counts (words, symbols, repeated lines, repeated
word windows) and a score: the mean, over its hashed n-grams, of the log
ratio between two multinomials, one counted on trusted documents and one on
the whole corpus. The n-grams are all words and all pairs of neighbouring words,
so odd words count as well as ordinary words in an odd order. Text that reads
like the corpus at large scores near 0; text full of n-grams that trusted
documents avoid scores below.

Only built-in functions are used. Counting and scoring are narrow: no shuffle
moves a text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.scratch import Scratch

#: Buckets that n-grams are hashed into, however large the corpus is: a document
#: gets the same n-grams, and the model the same size, in every corpus.
BUCKETS = 1 << 18
#: Trusted documents that teach the target side: about so many at most, chosen by a hash of their id.
TRUSTED_DOCUMENTS = 100_000

#: Characters that separate words.
WORD_BREAKS = " \t\n\x0b\x0c\r"
SYMBOLS = r"[#*$%&|<>]"


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def word_windows(hashes: Column, width: int = 5) -> Column:
    """A hash for each window of ``width`` words, from the words' hashes."""
    following = lambda i: [F.get(hashes, i + k) for k in range(1, width)]
    starts = F.slice(hashes, 1, F.greatest(F.size(hashes) - width + 1, F.lit(0)))
    return F.transform(starts, lambda x, i: F.xxhash64(x, *following(i)))


def repeated_words(windows: Column, width: int = 5) -> Column:
    """How many words lie in a window that occurs twice or more, from the result of ``word_windows``."""

    def repeated_starts(s):  # s: (window, start), sorted, so equal windows are neighbours
        starts = F.transform(
            s, lambda e, k: F.when((F.get(s, k - 1)["g"] == e["g"]) | (F.get(s, k + 1)["g"] == e["g"]), e["i"])
        )
        return F.array_sort(F.filter(starts, lambda i: i.isNotNull()))

    def covered(starts):
        spans = F.transform(starts, lambda i, k: F.least(F.lit(width), F.coalesce(F.get(starts, k + 1) - i, F.lit(width))))
        return F.aggregate(spans, F.lit(0), lambda a, n: a + n)

    pairs = F.transform(windows, lambda x, i: F.struct(x.alias("g"), i.alias("i")))
    count = let(let(F.array_sort(pairs), repeated_starts), covered)
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), count).otherwise(0).cast("long")


def split_words(text: Column) -> Column:
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WORD_BREAKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{WORD_BREAKS}]+"))


def _bucket(hashed: Column, buckets: int) -> Column:
    return F.pmod(hashed, F.lit(buckets)).cast("int")


def _pair(first: Column, second: Column) -> Column:
    """Hash of two neighbouring words from the words' hashes."""
    return F.shiftleft(first, 1).bitwiseXOR(second)


def ngram_buckets(hashes: Column, buckets: int) -> Column:
    """The buckets of all words, then of all pairs of neighbours (null for the last word), from the words' hashes."""
    pairs = F.zip_with(hashes, F.slice(hashes, 2, F.size(hashes)), lambda x, following: _bucket(_pair(x, following), buckets))
    return F.concat(F.transform(hashes, lambda x: _bucket(x, buckets)), pairs)


def fit_ratio(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS, most: int = TRUSTED_DOCUMENTS) -> DataFrame:
    """One row, ``ratios``: the log ratio of trusted to corpus frequency for each n-gram bucket.

    The corpus side counts every document of ``docs`` (``doc_id``, ``text``). The
    trusted side counts those whose id ``trusted`` lists; if it lists more than
    ``most``, about that many. Their ids are broadcast, so no text is moved, and
    what each task sends on is bounded by ``buckets``. Without trusted or other
    text, every ratio is 0. The row is written to the shared checkpoint folder.
    """
    ids = trusted.select("doc_id").where("doc_id is not null").distinct()
    share = most / max(1, ids.count())
    if share < 1:
        ids = ids.where(F.xxhash64(F.lit(3), F.col("doc_id")) / F.lit(2.0**64) + 0.5 < share)
    words = split_words(F.col("text"))
    grams = (
        docs.select("doc_id", "text")
        .join(F.broadcast(ids.withColumn("is_trusted", F.lit(1))), "doc_id", "left")
        .select("is_trusted", words.alias("words"))
        .select("is_trusted", F.inline(F.arrays_zip("words", F.slice("words", 2, F.size("words")))).alias("word", "following"))
        .select("is_trusted", F.xxhash64("word").alias("word"), F.when(F.col("following").isNotNull(), F.xxhash64("following")).alias("following"))
        .select("is_trusted", F.explode(F.array(_bucket(F.col("word"), buckets), _bucket(_pair(F.col("word"), F.col("following")), buckets))).alias("bucket"))
        .where("bucket is not null")
        .groupBy("bucket")
        .agg(F.count("*").alias("corpus"), F.count("is_trusted").alias("trusted"))
    )
    every = docs.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"), F.lit(0).alias("corpus"), F.lit(0).alias("trusted"))
    counts = grams.union(every).groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted"))
    # Smoothing adds one n-gram at the corpus rate, so rare buckets stay near 0.
    ratio = lambda c: F.log((c["trusted"] + 1) / (c["corpus"] / F.col("all") * F.col("good") + 1))
    fitted = counts.agg(
        F.sum("corpus").alias("all"), F.sum("trusted").alias("good"), F.collect_list(F.struct("bucket", "corpus", "trusted")).alias("counts"),
    ).select(
        F.transform(F.array_sort("counts"), lambda c: F.when(F.col("good") > 0, ratio(c)).otherwise(0.0)).alias("ratios")
    )
    return Scratch(docs.sparkSession, "quality").keep(fitted, "ratios")


def judge(docs: DataFrame, ratios: DataFrame, threshold: float = -0.25) -> DataFrame:
    """Counts, score and verdict of every document, as ``doc`` and ``quality``.

    ``docs`` needs ``text``; ``doc`` is the whole input row; ``ratios`` is what
    ``fit_ratio`` returned. ``quality`` holds
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``score``, ``base_failed`` and ``kept``. A document
    fails the base rules with under 10 words, or when over a fifth of its words
    lie in repeated 5-word windows; others are kept from ``threshold`` upward.
    A null text counts as empty, and so is rejected. Rows are judged one by one:
    copies all get the same verdict.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    has_word = f"[^{WORD_BREAKS}]"
    buckets = ratios.select(F.size("ratios")).first()[0]
    weigh = lambda total, at: total + F.coalesce(F.get("ratios", at), F.lit(0.0))
    total = F.aggregate(ngram_buckets(F.col("hashes"), buckets), F.lit(0.0), weigh)

    parts = docs.select(
        F.struct("*").alias("doc"),
        text.alias("text"),
        split_words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(has_word)).alias("lines"),
    )
    hashed = parts.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    hashed = hashed.withColumn("windows", word_windows(F.col("hashes")))
    counted = hashed.select(
        "doc",
        "hashes",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size(F.regexp_extract_all("text", F.lit(SYMBOLS), F.lit(0))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("windows")).alias("n_repeat_words"),
        ratios.scalar().alias("ratios"),
    )
    # As only the score names the ratios, the optimizer puts the subquery in their
    # place: each task then holds them once, and neither rows nor the plan's text carry them.
    measured = counted.select(
        "doc", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (total / F.greatest(2 * F.size("hashes") - 1, F.lit(1))).alias("score"),
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    verdict = F.struct(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score",
        failed.alias("base_failed"),
        (~failed & (F.col("score") >= threshold)).alias("kept"),
    )
    # Exploded from an array of one, so that a filter on the verdict isn't pushed below
    # the measures: there it would repeat their nested expressions many times over.
    return measured.select("doc", F.explode(F.array(verdict)).alias("quality"))
