"""Centroid clustering of embeddings in exact integer arithmetic.

Nearest centroids are found by a tournament over bisectors: for two centroids
``a`` and ``b``, a vector ``x`` is nearer to ``b`` exactly if ``x . 2(b - a)``
exceeds ``|b|^2 - |a|^2``. These normals and thresholds are integers, computed
once for every pair of centroids. A vector then needs one sign test less than
there are centroids: the winner so far meets the next one, and a tie goes to
the smaller number. Only the distance to the last winner is computed.

Vectors never leave their tasks: a round sends on one sum per centroid and
component from each task.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.scratch import Scratch

#: Largest magnitude of a component; with up to 512 components, no product below leaves 64 bits.
LARGEST = 1 << 25


def integer_vectors(column: pa.Array, dims: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors have ``dims`` finite components, and those as ``floor(scale * x)``."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    right = np.asarray(column.value_lengths().fill_null(-1)) == dims
    values = column.filter(pa.array(right)).flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    values = values.reshape(-1, dims)
    finite = np.isfinite(values).all(axis=1)
    right[right] = finite
    return right, np.floor(scale * values[finite]).clip(-LARGEST, LARGEST).astype(np.int64)


class Bisectors:
    """The tournament between a set of integer centroids."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        norms = (centroids**2).sum(axis=1)
        self.normals = 2 * (centroids[None, :, :] - centroids[:, None, :])
        self.thresholds = norms[None, :] - norms[:, None]

    def nearest(self, x: np.ndarray) -> np.ndarray:
        """The number of the centroid nearest to each row of ``x``; of equally near ones the smallest."""
        won = np.zeros(len(x), np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", x, self.normals[won, rival]) - self.thresholds[won, rival]
            won[side > 0] = rival
        return won

    def distances(self, x: np.ndarray, won: np.ndarray) -> np.ndarray:
        return ((x - self.centroids[won]) ** 2).sum(axis=1)


def _points(batch: pa.RecordBatch, dims: int) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().astype(np.int64).reshape(-1, dims)


def _next_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the floor of its vectors' mean; one without vectors stays."""
    k, dims = centroids.shape
    contest = Bisectors(centroids)

    def add_up(batches):
        sums, counts = np.zeros((k, dims), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            x = _points(batch, dims)
            won = contest.nearest(x)
            counts += np.bincount(won, minlength=k)
            for c in np.unique(won):
                sums[c] += x[won == c].sum(axis=0)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))],
            names=["cluster", "n", "sums"],
        )

    parts = points.select("x").mapInArrow(add_up, "cluster int, n long, sums array<long>")
    exact = lambda column: F.sum(F.col(column).cast("decimal(38,0)")).alias(column)
    rows = parts.select("cluster", "n", F.posexplode("sums").alias("at", "sum")).groupBy("cluster", "at").agg(exact("n"), exact("sum"))
    moved = centroids.copy()
    for r in rows.collect():  # one row per centroid and component
        moved[r["cluster"], r["at"]] = int(r["sum"]) // int(r["n"])
    return moved


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, seed: int = 1, dims: int = 64, scale: int = 64) -> DataFrame:
    """The cluster of every vector: ``vec_id, cluster, distance, cluster_inertia, inertia, centroid``.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are not read.
    Vectors that are null, have another number of components than ``dims``, or a
    null or non-finite one, are left out. The others become integers,
    ``floor(scale * x)``, held within ``LARGEST``. The first centroids are the
    vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, fewer than ``k`` if
    there are fewer vectors; a null id comes last, and rows that share an id go by
    their components. Repeated rows count each time. Without vectors there are no rows.

    The integers are written once to the shared checkpoint folder and read in
    each round; so are the final assignments, which add up to the ``inertia``.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "clusters")

    def to_integers(batches):
        for batch in batches:
            right, x = integer_vectors(batch.column("embedding"), dims, scale)
            ids = batch.column("vec_id").filter(pa.array(right))
            flat = pa.ListArray.from_arrays(pa.array(np.arange(0, x.size + 1, dims), pa.int32()), pa.array(x.ravel().astype(np.int32)))
            yield pa.RecordBatch.from_arrays([ids, flat], names=["vec_id", "x"])

    source = vectors.selectExpr("cast(vec_id as long) vec_id", "cast(embedding as array<double>) embedding")
    points = scratch.keep(source.mapInArrow(to_integers, "vec_id long, x array<int>"), "points")

    first = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = points.orderBy(first.asc_nulls_last(), "x").limit(k).select("x").collect()
    schema = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"
    if not chosen:
        return spark.createDataFrame([], schema)
    centroids = np.array([r["x"] for r in chosen], np.int64)
    for _ in range(rounds):
        centroids = _next_centroids(points, centroids)
    contest = Bisectors(centroids)

    def assign(batches):
        for batch in batches:
            x = _points(batch, dims)
            won = contest.nearest(x)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(won, pa.int32()), pa.array(contest.distances(x, won))],
                names=["vec_id", "cluster", "distance"],
            )

    assigned = scratch.keep(points.mapInArrow(assign, "vec_id long, cluster int, distance long"), "assigned")
    totals = {r[0]: int(r[1]) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()}
    facts = [(c, n, sum(totals.values()), centroids[c].tolist()) for c, n in totals.items()]
    facts = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    scratch.drop("points")
    return assigned.join(F.broadcast(facts), "cluster").select(*[f.split()[0] for f in schema.split(", ")])

