"""Which opening turns conversations share, as a trie of turn sequences.

Every sequence of first turns is a node, and the conversations that begin with
it are its members. A node is named by a hash of its whole sequence, so members,
children and parents are plain groupings and joins. What a subtree holds takes
more: its leaves, and the text that members need not repeat.

For that, the paths of shared nodes are sorted and cut into shards. A shard
writes its part of the trie as balanced parentheses, one pair per node. The
excess of opening over closing ones, with minima over blocks of it, finds where
a node closes; the leaf pairs and running totals between the two places give the
subtree. Shards meet only on the spine of nodes that are open where one ends and
the next begins: such nodes get one partial result from each, to be added up.

A node belongs to one conversation, its smallest member, whose path alone
carries the node's own figures, so nothing counts twice. What only one
conversation has is a single branch that needs no counting: of it the paths hold
one node, however long it is.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.scratch import Scratch

#: Places along all paths of a shard, on average.
SHARD_STEPS = 1 << 19
#: Turns of a conversation that one window orders or adds up.
TURN_BLOCK = 1 << 12
#: Range of conversation ids that are put in order together.
ID_BLOCK = 1 << 9
#: Parentheses per block of excess.
BLOCK = 64


class Parentheses:
    """Balanced parentheses (1 opens, 0 closes) with minima of their excess over blocks and ranges of blocks."""

    def __init__(self, bits: np.ndarray):
        self.excess = np.cumsum(2 * bits.astype(np.int64) - 1)
        size = BLOCK << max(0, -(-len(bits) // BLOCK) - 1).bit_length()
        padded = np.full(size, len(bits), np.int64)
        padded[: len(bits)] = self.excess
        self.least = [padded.reshape(-1, BLOCK).min(axis=1)]
        while len(self.least[-1]) > 1:
            self.least.append(self.least[-1].reshape(-1, 2).min(axis=1))
        self.padded = padded

    def _scan(self, at: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first place from ``at`` on, within its block, where the excess is under ``below``; and whether there is one."""
        at, found, open_ = at.copy(), np.zeros(len(at), bool), np.arange(len(at))
        while len(open_):
            hit = self.padded[at[open_]] < below[open_]
            found[open_[hit]] = True
            open_ = open_[~hit]
            at[open_] += 1
            open_ = open_[at[open_] % BLOCK != 0]
        return at, found

    def find_close(self, opens: np.ndarray) -> np.ndarray:
        """Where each of these opening parentheses is closed."""
        below = self.excess[opens]
        closes, found = opens + 1, np.zeros(len(opens), bool)
        inside = np.flatnonzero(closes % BLOCK)
        closes[inside], found[inside] = self._scan(closes[inside], below[inside])
        left = np.flatnonzero(~found)
        node, below = closes[left] // BLOCK, below[left]
        level = np.full(len(left), -1)
        for height, least in enumerate(self.least):  # upwards: pass over ranges without such a place
            here = np.flatnonzero((level < 0) & ((node & 1 == 1) | (len(least) == 1)))
            hit = least[node[here]] < below[here]
            level[here[hit]] = height
            node[here[~hit]] += 1
            node[level < 0] >>= 1
        for height in range(len(self.least) - 1, 0, -1):  # downwards: to the first block with one
            here = np.flatnonzero(level == height)
            first = 2 * node[here]
            node[here] = first + (self.least[height - 1][first] >= below[here])
            level[here] -= 1
        closes[left], _ = self._scan(node * BLOCK, below)
        return closes


def subtree_sums(keys: np.ndarray, lengths: np.ndarray, saved: np.ndarray, leaf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Leaves and savings below every node of one shard.

    ``keys`` holds the nodes of all paths one after the other, each from the root
    down, the paths in order; ``saved`` what each place adds, and ``leaf`` whether
    a path ends in a leaf of the trie. Returns the place where each node first
    stands, and the two sums.
    """
    row = np.repeat(np.arange(len(lengths)), lengths)
    starts = np.cumsum(lengths) - lengths
    depth = np.arange(len(keys)) - starts[row]
    above = np.where((row > 0) & (depth < lengths[row - 1]), starts[row - 1] + depth, -1)
    new = (above < 0) | (keys[above] != keys)
    first = np.flatnonzero(new)
    # The node that stands at each place: the last new one at that depth.
    order = np.lexsort((row, depth))
    latest = np.maximum.accumulate(np.where(new[order], np.arange(len(order)), 0))
    node = np.empty(len(keys), np.int64)
    node[order] = (np.cumsum(new) - 1)[order][latest]

    opened = depth[first]
    closed_before = np.append(0, opened[:-1] + 1 - opened[1:])
    opens = np.arange(len(first)) + np.cumsum(closed_before)
    bits = np.zeros(2 * len(first), np.int8)
    bits[opens] = 1
    closes = Parentheses(bits).find_close(opens)

    is_leaf = np.zeros(len(first), bool)
    is_leaf[node[(starts + lengths - 1)[leaf]]] = True
    pairs = np.zeros(len(bits) + 1, np.int64)
    pairs[opens + 1] = is_leaf & (bits[opens + 1] == 0)
    pairs = np.cumsum(pairs)
    totals = np.append(0, np.cumsum(np.bincount(node, weights=saved, minlength=len(first)).astype(np.int64)))
    number = np.arange(len(first))
    return first, pairs[closes] - pairs[opens], totals[number + (closes - opens + 1) // 2] - totals[number]


def _running(rows: DataFrame, block: Column, order: list, values: dict[str, Column]) -> DataFrame:
    """Add running totals of ``values`` over each conversation, and of each the whole as ``<name>_all``.

    They are taken in two steps, so no window holds a whole long conversation.
    """
    rows = rows.withColumn("_block", block).withColumns({f"_{n}": v for n, v in values.items()})
    parts = rows.groupBy("conv_id", "_block").agg(*[F.sum(f"_{n}").alias(f"_{n}_part") for n in values])
    blocks = Window.partitionBy("conv_id").orderBy(F.col("_block").asc_nulls_first())
    before = parts.select(
        F.col("conv_id").alias("_conv"), F.col("_block").alias("_of"),
        *[(F.sum(f"_{n}_part").over(blocks) - F.col(f"_{n}_part")).alias(f"_{n}_before") for n in values],
        *[F.sum(f"_{n}_part").over(Window.partitionBy("conv_id")).alias(f"{n}_all") for n in values],
    )
    within = Window.partitionBy("conv_id", "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    totals = {n: F.sum(f"_{n}").over(within) for n in values}
    joined = rows.withColumns(totals).join(before, F.col("conv_id").eqNullSafe(F.col("_conv")) & F.col("_block").eqNullSafe(F.col("_of")))
    out = joined.withColumns({n: F.col(n) + F.col(f"_{n}_before") for n in values})
    return out.drop("_conv", "_of", "_block", *[f"_{n}{x}" for n in values for x in ("", "_before")])


def _texts(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])


def _numbered(rows: DataFrame, *content: str) -> DataFrame:
    order = [F.col("turn").asc_nulls_first(), *content]
    numbered = _running(rows, F.expr(f"turn div {TURN_BLOCK}"), order, {"at": F.lit(1).cast("long")})
    return numbered.withColumnRenamed("at_all", "turns").drop("turn")


def number_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, at, turns, role, text``: each turn's place in its conversation, from 1, and the number of all.

    Turns go by ``turn``, null first, equal ones by role and text; a null role or text is an empty one.
    """
    return _numbered(_texts(turns), "role", "text").select("conv_id", "at", "turns", "role", "text")


def _key(depth: Column, sums: list[Column]) -> Column:
    return F.unhex(F.md5(F.concat_ws(":", depth.cast("string"), *[s.cast("string") for s in sums])))


def _steps(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Each conversation's nodes from the root down: ``conv_id, depth, key, parent, bytes, ends``."""
    # Two hashes stand for a turn from here on, so no text is moved. Hashed again with
    # the turn's place and added up, they tell sequences apart.
    content = [F.xxhash64(F.lit(seed), "role", "text").alias(f"hash_{seed}") for seed in (1, 2)]
    rows = _texts(turns).select("conv_id", "turn", *content, F.octet_length("text").cast("long").alias("bytes"))
    term = lambda seed: F.xxhash64("depth", f"hash_{seed}").cast("decimal(20,0)")
    rows = _numbered(rows, "hash_1", "hash_2").withColumnRenamed("at", "depth")
    rows = _running(rows, F.expr(f"(depth - 1) div {TURN_BLOCK}"), ["depth"], {"one": term(1), "two": term(2)})
    sums = [F.col("one"), F.col("two")]
    below = rows.select(
        "conv_id", "depth", _key(F.col("depth"), sums).alias("key"),
        _key(F.col("depth") - 1, [sums[0] - term(1), sums[1] - term(2)]).alias("parent"),
        "bytes", (F.col("depth") == F.col("turns")).alias("ends"),
    )
    nothing = F.lit(0).cast("decimal(31,0)")
    with_turns = below.where("depth = 1").select("conv_id", F.lit(False).alias("ends"))
    roots = with_turns.union(ids.select("conv_id", F.lit(True))).groupBy("conv_id").agg(F.bool_and("ends").alias("ends"))
    root = roots.select(
        "conv_id", F.lit(0).cast("long").alias("depth"), _key(F.lit(0), [nothing, nothing]).alias("key"),
        F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("bytes"), "ends",
    )
    return below.union(root)


def _shard_sums(steps: DataFrame, nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """``key, n_leaves, saved`` of every node with several members, and of the root."""
    own = F.col("steps.conv_id") == F.col("nodes.conv_id")
    shared = (F.col("n_convs") > 1) | (F.col("nodes.depth") == 0)
    places = steps.alias("steps").join(nodes.alias("nodes"), "key").select(
        "steps.conv_id", "key", "steps.depth", shared.alias("shared"), own.alias("own"),
        F.when(own, (F.col("n_convs") - 1) * F.col("nodes.bytes")).otherwise(0).alias("saved"),
        (F.col("n_ends") == F.col("n_convs")).alias("childless"),
    )
    paths = places.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("shared"), F.struct("depth", "key", "saved", "childless")))).alias("path"),
        F.min(F.when(~F.col("shared"), F.struct("depth", "key"))).alias("branch"),
        F.bool_or("own").alias("own"),
    ).where("own")
    paths = paths.select(
        F.when(F.col("branch").isNull(), F.col("path.key")).otherwise(F.concat("path.key", F.array("branch.key"))).alias("keys"),
        F.when(F.col("branch").isNull(), F.col("path.saved")).otherwise(F.concat("path.saved", F.array(F.lit(0).cast("long")))).alias("saved"),
        F.col("branch").isNotNull().alias("branches"),
        (F.col("branch").isNotNull() | F.element_at("path.childless", -1)).alias("leaf"),
    )
    paths = scratch.keep(paths, "paths")
    total = paths.agg(F.sum(F.size("keys"))).first()[0] or 0

    def add_up(batches):
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches).combine_chunks()
        column = lambda name: table.column(name).chunk(0)
        lengths = column("keys").value_lengths().to_numpy()
        keys = np.frombuffer(b"".join(column("keys").flatten().to_pylist()), "V16")
        leaf = column("leaf").to_numpy(zero_copy_only=False)
        halves = keys.view(np.uint64).reshape(-1, 2)
        numbers = np.unique(halves, axis=0, return_inverse=True)[1].ravel()
        first, leaves, saved = subtree_sums(numbers, lengths, column("saved").flatten().to_numpy(), leaf)
        branch_at = (np.cumsum(lengths) - 1)[column("branches").to_numpy(zero_copy_only=False)]
        told = ~np.isin(first, branch_at)
        yield pa.RecordBatch.from_arrays(
            [pa.array([k.tobytes() for k in keys[first[told]]], pa.binary()), pa.array(leaves[told]), pa.array(saved[told])],
            names=["key", "n_leaves", "saved"],
        )

    shards = paths.repartitionByRange(total // SHARD_STEPS + 1, "keys").sortWithinPartitions("keys")
    parts = shards.mapInArrow(add_up, "key binary, n_leaves long, saved long")
    return parts.groupBy("key").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved"))


def _end_digests(steps: DataFrame) -> DataFrame:
    """``key, ends_sha256`` of the nodes where conversations end.

    Ids are ordered and joined in ranges first, so a node where very many end
    takes one task only the hashing, which has no order but one after the other.
    """
    ids = steps.where("ends").withColumn("block", F.expr(f"conv_id div {ID_BLOCK}")).groupBy("key", "block")
    listed = ids.agg(F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))

    def digest(batches):
        now, running = None, None
        for batch in batches:
            keys, digests = [], []
            for key, text in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
                if key != now:
                    if now is not None:
                        keys.append(now)
                        digests.append(running.hexdigest())
                    now, running = key, hashlib.sha256(text.encode())
                else:
                    running.update(b"," + text.encode())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(digests, pa.string())], names=["key", "ends_sha256"])
        if now is not None:
            yield pa.RecordBatch.from_arrays([pa.array([now], pa.binary()), pa.array([running.hexdigest()])], names=["key", "ends_sha256"])

    ordered = listed.repartition("key").sortWithinPartitions("key", "block").select("key", "ids")
    return ordered.mapInArrow(digest, "key binary, ends_sha256 string")


def build_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per node: what its members share and what sharing it saves.

    ``turns`` has ``conv_id, turn, role, text``. Turns go by ``turn``, null first,
    equal ones in a fixed order of their content; a null role or text is an empty
    one. Other columns are not read, rows without ``conv_id`` are left out, and repeated
    rows are turns of their own. ``ids`` may name conversations without any turn,
    which belong to the root alone. Without conversations there are no rows.

    Columns: ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id`` (null
    for the root), ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes of the
    subtree), ``saved_bytes`` (over the subtree, the bytes of a node's last text
    once for every member but one) and ``ends_sha256`` (SHA-256 of the ids of the
    conversations that end at the node, in order, joined by commas).
    """
    turns = turns.where("conv_id is not null")
    ids = turns.select("conv_id").limit(0) if ids is None else ids.select("conv_id").where("conv_id is not null")
    scratch = Scratch(turns.sparkSession, "trie")
    steps = scratch.keep(_steps(turns, ids), "steps")
    nodes = steps.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("bytes").alias("bytes"),
        F.max("parent").alias("parent"), F.count("*").alias("n_convs"), F.count_if("ends").alias("n_ends"),
    )
    nodes = scratch.keep(nodes, "nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(children, "key", "left")
        .join(_shard_sums(steps, nodes, scratch), "key", "left")
        .join(_end_digests(steps), "key", "left")
        .join(parents, "parent", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
            F.coalesce("n_leaves", F.lit(1)).cast("long").alias("n_leaves"), F.coalesce("saved", F.lit(0)).cast("long").alias("saved_bytes"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
