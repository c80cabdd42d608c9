"""Prefix trie of conversations: every distinct opening, with what its sharing saves.

A conversation becomes its *path*, one fixed-width code a turn, so that sorting conversations by path walks the trie
depth first. Splitters taken from a sample cut this order into even shards. Only openings of a splitter can have
conversations in several shards; these nodes are the skeleton, which every task knows. A shard finishes all its other
nodes in one pass over its sorted conversations. For skeleton nodes it leaves partial aggregates, which are then added up
over the shards and rolled up along the skeleton.
"""

from __future__ import annotations

import hashlib
import sys
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediascope.session import checkpoint_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bytes of a turn's code: half a SHA-256 of role and text, and the number of words.
CODE = 20
# Conversations in a shard, and those sampled for each splitter.
SHARD = 50_000
SAMPLE = 8
# Bytes of all splitters; very long conversations get fewer shards.
SKELETON_BYTES = 8_000_000

TOTALS = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def paths(conversations: DataFrame, id: str = "conv_id", turns: str = "turns") -> DataFrame:
    """(conv_id, path) of each conversation."""
    def code(turn):
        role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
        # The role's length keeps role and text apart.
        return F.concat(F.substring(F.sha2(F.concat_ws(":", F.length(role).cast("string"), role, text), 256), 1, 32), F.lpad(F.hex(words), 8, "0"))

    coded = F.transform(F.coalesce(F.col(turns), F.array()), code)
    return conversations.where(F.col(id).isNotNull()).select(F.col(id).cast("long").alias("conv_id"), F.unhex(F.array_join(coded, "")).alias("path"))


def skeleton_of(splitters: list[tuple[bytes, int]]) -> dict[tuple[int, bytes], int]:
    """Numbers the openings of all splitters: (parent's number, code of the turn) to number. The root is 0, and parents come first."""
    nodes: dict[tuple[int, bytes], int] = {}
    for path, _ in splitters:
        at = 0
        for i in range(0, len(path), CODE):
            at = nodes.setdefault((at, path[i : i + CODE]), len(nodes) + 1)
    return nodes


class Node:
    """An open node of the pass over a shard: sums over the members and closed children seen so far."""

    __slots__ = ("number", "words", "least", "count", "children", "leaves", "saved", "ids", "digest", "closed")

    def __init__(self, number: int, words: int):
        self.number, self.words, self.least = number, words, None
        self.count = self.children = self.leaves = self.saved = 0
        self.ids: list[int] = []
        self.digest = None
        self.closed: list[tuple] = []

    def end(self, conv: int) -> None:
        """Adds a conversation that ends here; they come in ascending order."""
        self.count += 1
        self.least = conv if self.least is None else min(self.least, conv)
        if self.number >= 0:
            self.ids.append(conv)
        elif self.digest is None:
            self.digest = hashlib.sha256(str(conv).encode())
        else:
            self.digest.update(f",{conv}".encode())


def shard_nodes(rows: Iterator[tuple[bytes, int]], skeleton: dict[tuple[int, bytes], int]) -> Iterator[tuple]:
    """Nodes below sorted (path, conversation) ``rows``.

    Yields (number, ids, *totals): -1 and None for a finished node, the number and the ids that end there for a skeleton
    node's partial aggregate. A finished node right below the skeleton has minus two minus its parent's number instead of -1.
    """
    stack, before = [Node(0, 0)], b""

    def close() -> Iterator[tuple]:
        node = stack.pop()
        depth, above = len(stack), stack[-1] if stack else None
        if node.number >= 0:
            yield node.number, node.ids, node.least, depth, None, node.count, node.children, node.leaves, node.saved, None
            if above:
                # All members count for the skeleton nodes above, but subtrees are rolled up later.
                above.count += node.count
                above.least = node.least if above.least is None else min(above.least, node.least)
            return
        node.leaves += not node.children
        node.saved += (node.count - 1) * node.words
        digest = (node.digest or hashlib.sha256()).hexdigest()
        for child in node.closed:
            yield -1, None, *child[:2], node.least, *child[3:]
        own = (node.least, depth, None, node.count, node.children, node.leaves, node.saved, digest)
        if above.number >= 0:
            yield -2 - above.number, None, *own
        else:
            above.closed.append(own)
        above.count += node.count
        above.least = node.least if above.least is None else min(above.least, node.least)
        above.children += 1
        above.leaves += node.leaves
        above.saved += node.saved

    some = False
    for path, conv in rows:
        some = True
        shared, most = 0, min(len(path), len(before))
        while shared < most and path[shared : shared + CODE] == before[shared : shared + CODE]:
            shared += CODE
        while len(stack) - 1 > shared // CODE:
            yield from close()
        for i in range(shared, len(path), CODE):
            code, above = path[i : i + CODE], stack[-1].number
            stack.append(Node(skeleton.get((above, code), -1) if above >= 0 else -1, int.from_bytes(code[-4:], "big")))
        stack[-1].end(conv)
        before = path
    while some and stack:
        yield from close()


def rolled_up(skeleton: dict[tuple[int, bytes], int], sums: dict[int, tuple]) -> list[tuple]:
    """Final (number, *totals) of the skeleton nodes from their aggregates over all shards."""
    above = {number: (parent, int.from_bytes(code[-4:], "big")) for (parent, code), number in skeleton.items()}
    extra = {number: [0, 0, 0] for number in sums}
    out = []
    for number in sorted(sums, reverse=True):
        least, depth, count, children, leaves, saved, digest = sums[number]
        parent, words = above.get(number, (None, 0))
        more = extra[number]
        children, saved = children + more[0], saved + more[2] + (count - 1) * words
        leaves = leaves + more[1] + (not children)
        if parent is not None:
            for i, x in enumerate((1, leaves, saved)):
                extra[parent][i] += x
        out.append((number, least, depth, sums[parent][0] if parent is not None else None, count, children, leaves, saved, digest))
    return out


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def prefix_trie(conversations: DataFrame, id: str = "conv_id", turns: str = "turns") -> DataFrame:
    """One row for each distinct opening of the ``conversations``, the empty one included.

    ``turns`` is an array of structs with role and text, in order. Members of a node are the conversations that start with
    it. Returns conv_id (the smallest member), depth (turns), parent_conv_id (that of the opening one turn shorter), n_convs
    (members), n_children, n_leaves (childless nodes in the subtree), saved_tokens (over the subtree, each node's members
    but one times the words of its last text: what need not be processed again) and ends_sha256 (digest of the ids of the
    members that end here, ascending, joined by commas).

    A null role or text counts as empty, null turns as none. Rows without an id are left out. An id that comes twice counts
    as two conversations. Other columns are ignored, and without conversations there is no node.
    """
    spark = conversations.sparkSession
    checkpoint_dir(spark)
    rows = paths(conversations, id, turns).checkpoint()
    total, longest = rows.agg(F.count("*"), F.coalesce(F.max(F.length("path")), F.lit(0))).first()
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // SHARD)
    shards = max(1, min(shards, total, SKELETON_BYTES // max(longest, CODE)))
    sample = sorted((bytes(r.path), r.conv_id) for r in rows.orderBy(F.xxhash64("path", "conv_id")).limit(SAMPLE * shards).collect())
    splitters = [sample[i * len(sample) // shards] for i in range(1, shards)]
    known = spark.sparkContext.broadcast(splitters)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist())
            shard = pa.array([bisect_right(known.value, key) for key in keys], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, shard], names=[*batch.schema.names, "shard"])

    totals = [("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
              ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string())]
    found = pa.schema([("node", pa.int32()), ("ids", pa.list_(pa.int64())), *totals])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ordered = (row for b in batches for row in zip(b.column("path").to_pylist(), b.column("conv_id").to_pylist()))
        yield from _batches(shard_nodes(ordered, skeleton_of(known.value)), found)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def nodes() -> Iterator[tuple]:
            node, sums, digest = None, None, None
            for row in (x for b in batches for x in b.to_pylist()):
                if row["node"] != node:
                    if sums:
                        yield node, None, *sums, digest.hexdigest()
                    node, sums, digest, comma = row["node"], None, hashlib.sha256(), ""
                # Later shards have larger ids, so a node's ids come in order.
                if row["ids"]:
                    digest.update((comma + ",".join(map(str, row["ids"]))).encode())
                    comma = ","
                part = [row[name] for name, _ in totals[:-1]]
                sums = part if not sums else [min(sums[0], part[0]), part[1], None, *(a + b for a, b in zip(sums[3:], part[3:]))]
            if sums:
                yield node, None, *sums, digest.hexdigest()

        yield from _batches(nodes(), found)

    placed = rows.mapInArrow(place, "conv_id long, path binary, shard int").repartitionById(shards, "shard")
    form = f"node int, ids array<long>, {TOTALS}"
    nodes = placed.sortWithinPartitions("path", "conv_id").mapInArrow(finish, form).withColumn("shard", F.spark_partition_id()).checkpoint()
    parts = nodes.where("node >= 0").repartition("node").sortWithinPartitions("node", "shard").drop("shard").mapInArrow(reduce, form)
    sums = {r.node: (r.conv_id, r.depth, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in parts.collect()}
    skeleton = spark.createDataFrame(rolled_up(skeleton_of(splitters), sums), f"number int, {TOTALS}")
    above = F.broadcast(skeleton.select("number", F.col("conv_id").alias("above")))
    rest = nodes.where("node < 0").join(above, F.col("number") == -2 - F.col("node"), "left")
    rest = rest.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    columns = [name for name, _ in totals]
    return rest.select(columns).unionByName(skeleton.select(columns))
