"""Mixing documents so that domains reach target shares of all tokens.

Few documents belong to one domain for sure, so membership is soft: a
classifier trained on a labelled table predicts each document's domain
posteriors. Rates then say how often to use each document. They are fitted so
that the expected tokens of every domain, summed over all documents, come as
near to their shares as they can, with each gap weighed by the target: a domain
that should be rare counts as much as a large one.

The fit is least squares by projected gradient. Each round adds up the expected
tokens at the current rates, and every rate moves against the gaps of the
domains its document may belong to, and back into its bounds. Moves are scaled by
how far the gaps give way to rates that are still free to move, so a few rounds
do. A rate depends on nothing but the rounded posteriors: a round is a sum over
groups of documents that share them, and a document's rate is worked out from the
moves of all rounds where the document is.
"""

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.scratch import Scratch

#: Tasks that train the classifier. Its rows are bounded in number, however many partitions they come from.
FIT_TASKS = 8
#: Posteriors are rounded to this many steps, which bounds the number of groups.
STEPS = 100


def _features(docs: DataFrame, buckets: int) -> DataFrame:
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[\s.,;:!?]+"), "")
    return HashingTF(binary=True, numFeatures=buckets, inputCol="words", outputCol="features").transform(
        docs.withColumn("words", words)
    )


class DomainClassifier:
    """Logistic regression on the hashed words of labelled documents.

    ``labelled`` has ``doc_id`` and ``domain``. At most ``max_labelled`` of its
    rows are used, those with the smallest id hash; rows with nulls are not.
    With fewer than two domains every document belongs to the one there is.
    """

    def __init__(self, docs: DataFrame, labelled: DataFrame, max_labelled: int = 8_000, buckets: int = 1 << 16):
        chosen = (
            labelled.select("doc_id", "domain").dropna().dropDuplicates(["doc_id"])
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
        )
        self.buckets, self.model = buckets, None
        # Bounded by max_labelled, and read many times over.
        rows = _features(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), buckets)
        rows = rows.select("domain", "features").repartition(FIT_TASKS).cache()
        self.domains = sorted(r["domain"] for r in rows.select("domain").distinct().collect())
        if len(self.domains) > 1:
            label = F.array_position(F.array(*map(F.lit, self.domains)), F.col("domain")) - 1
            fit = LogisticRegression(regParam=0.0005, maxIter=25, standardization=False)
            self.model = fit.fit(rows.select(label.cast("double").alias("label"), "features"))
        rows.unpersist()

    def posteriors(self, docs: DataFrame) -> DataFrame:
        """``doc_id, tokens, posteriors``: one probability per domain, in the order of ``domains``."""
        rows = _features(docs.select("doc_id", "text"), self.buckets)
        if self.model is None:
            one = F.array(*[F.lit(1.0)] * len(self.domains)).cast("array<double>")
            return rows.select("doc_id", F.size("words").alias("tokens"), one.alias("posteriors"))
        scored = self.model.setProbabilityCol("probability").transform(rows)
        return scored.select("doc_id", F.size("words").alias("tokens"), vector_to_array("probability").alias("posteriors"))


def rate(posteriors: Column, moves: list[list[float]], most: float) -> Column:
    """The rate after all ``moves``, starting from 1 and kept within 0 and ``most``."""
    steps = F.from_json(F.lit(str(moves)), "array<array<double>>")

    def move(r, m):
        shift = F.aggregate(F.zip_with(posteriors, m, lambda p, x: p * x), F.lit(0.0), lambda a, b: a + b)
        return F.greatest(F.lit(0.0), F.least(F.lit(float(most)), r - shift))

    return F.aggregate(steps, F.lit(1.0), move)


def fit_rates(
    described: DataFrame, domains: list[str], weights: dict[str, float], most: float = 1.0, rounds: int = 20, slack: float = 0.0
) -> DataFrame:
    """Add ``rate`` and ``missed`` to ``doc_id, tokens, posteriors``.

    ``weights`` gives each domain's target share of tokens; domains without one
    get none. ``most`` bounds every rate: at 1 documents are thinned out and never
    repeated, and a domain that is too small stays below its target without
    holding back the others. With ``slack``, domains other than the leading one may
    end that part of their share above or below it, which keeps more documents. ``missed``, the same in every row, names the domains
    that end more than a tenth off their share. Without domains or tokens every
    rate is 1; if no domain has a weight, every rate is 0. Null ids and repeated
    rows get rates like any others.
    """
    spark = described.sparkSession
    rounded = F.transform("posteriors", lambda p: F.round(p * STEPS) / STEPS)
    cells = described.select(rounded.alias("p"), "posteriors", "tokens").groupBy("p").agg(
        F.array(*[F.sum(F.col("tokens") * F.get("posteriors", F.lit(k))) for k in range(len(domains))]).cast("array<double>").alias("held")
    )
    # Read back, the groups take as many tasks as their size asks for, in every round.
    cells = Scratch(spark, "mixing").keep(cells, "cells").cache()
    of = [F.get("held", F.lit(k)) for k in range(len(domains))]
    start = F.lit(1.0)

    def rated(moves):
        return rate(F.col("p"), moves, most) if moves else start

    def sums(rows, columns):
        return np.array([x or 0.0 for x in rows.agg(F.lit(0), *map(F.sum, columns)).first()[1:]])

    def result(moves, missed):
        now = rate(rounded, moves, most) if moves else start
        return described.withColumns({"rate": now, "missed": F.array(*map(F.lit, missed)).cast("array<string>")})

    held = sums(cells, of)
    wanted = np.array([max(0.0, weights.get(d, 0.0)) for d in domains])
    if not held.sum() or not wanted.any():
        cells.unpersist()
        start = F.lit(0.0 if held.sum() else 1.0)
        return result([], [])
    # The leading domain keeps what it has; no other can be asked for more than it can give.
    lead = wanted.argmax()
    targets = np.minimum(held[lead] * wanted / wanted[lead], most * held)
    targets = targets / targets.sum() if targets.any() else wanted / wanted.sum()
    targets = np.clip(held / held.sum(), (1 - slack) * targets, (1 + slack) * targets)
    targets[lead] += 1 - targets.sum()
    scale = 1 / np.maximum(targets, 1 / STEPS**2)
    moves, best = [], (np.inf, [], held / held.sum())
    for _ in range(rounds):
        now = sums(cells.withColumn("rate", rated(moves)), [F.col("rate") * x for x in of])
        total = now.sum()
        if not total:
            break
        share = now / total
        gaps = scale * (share - targets)
        if (gaps**2).sum() < best[0]:
            best = ((gaps**2).sum(), list(moves), share)
        if abs(gaps).max() < 0.01:
            break
        # Using all documents less often changes no share: moves leave that direction out.
        turn = np.eye(len(domains)) - share
        push = F.aggregate(
            F.zip_with("p", F.array(*map(F.lit, (turn @ (scale * gaps)).tolist())), lambda p, x: p * x), F.lit(0.0), lambda a, b: a + b
        )
        free = cells.withColumn("rate", rated(moves)).where(((F.col("rate") > 0) | (push < 0)) & ((F.col("rate") < most) | (push > 0)))
        give = sums(free, [F.get("p", F.lit(j)) * x for j in range(len(domains)) for x in of]).reshape(len(domains), -1)
        give = scale[:, None] * (turn.T @ give @ turn) * scale / total
        moves.append((turn @ (scale * (np.linalg.pinv(give.T, rcond=1e-6) @ gaps))).tolist())
    cells.unpersist()
    _, moves, share = best
    goal = wanted / wanted.sum()
    return result(moves, [d for d, x, g in zip(domains, share, goal) if abs(x - g) > 0.1 * g])


def copies(rate: Column, doc_id: Column, seed: int = 23) -> Column:
    """How often to use a document: its rate, rounded up or down by a hash of its id."""
    chance = F.xxhash64(F.lit(seed), doc_id) / F.lit(2.0**64) + 0.5
    return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("int")).cast("int")
