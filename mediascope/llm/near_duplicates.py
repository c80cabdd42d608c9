"""Near-duplicate documents from bottom-k sketches.

One hash function codes every shingle; a document retains its ``SKETCH`` smallest codes. Documents that share retained
values meet in inverted lists, the sketch of their union estimates how alike they are, and full shingle sets confirm
each link. Documents with equal sets count as one class, so copies never multiply the pairs.

The inverted lists are kept by runs of ``RUN`` neighbouring retained values. Two sets with a similarity of 0.85 or more
differ in at most 15 % of their union, so some run is left intact: always if the union has no more codes than a sketch,
and but for one pair in a million at the very threshold otherwise. Unrelated documents with a common passage hardly
ever share one.

Pairs are made sparingly, as only connected groups are asked for. First each list links its members to its head, the one
that meets most others over all lists, which is most like an original amid its altered copies. The lists of one head then
form a crowd. Where a crowd still spans several groups, every member outside the head's group is compared with all of the
crowd, on full sets, in tiles of bounded size: no list is too long to be searched whole, and only links leave a tile.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mediascope.llm import codes
from mediascope.llm.segments import NO_ID, keyed
from mediascope.session import checkpoint_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SKETCH = 32
RUN = 3
# Shingles in each of the two blocks that make up a tile, on average. A document counts as DOCUMENT more, so that short ones don't crowd a block.
BLOCK = 30_000
DOCUMENT = 200
# The estimate from a sketch strays less than this from the true similarity, but for a few pairs in a thousand at the very threshold.
# Those are found when the crowds are compared on full sets.
MARGIN = 0.2


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle codes of all texts in one array, and where each text's codes begin."""
    sets, sizes = [], []
    for _, raw, rows in codes.text_slices(texts):
        found = codes.words_of(raw, rows, ~codes.SPACE, lower=True)
        gram = codes.grams(found.code, words)
        count = np.diff(found.first)
        row = np.repeat(np.arange(len(count)), np.maximum(count - words + 1, 0))
        if len(row):
            begins = np.cumsum(np.maximum(count - words + 1, 0)) - np.maximum(count - words + 1, 0)
            gram = gram[found.first[row] + np.arange(len(row)) - begins[row]]
        else:
            gram = np.empty(0, np.uint64)
        short = np.flatnonzero((count > 0) & (count < words))
        if len(short):
            # A text with fewer words is one shingle.
            whole = [codes.grams(found.code[found.first[i] : found.first[i + 1]], int(count[i]))[0] for i in short]
            row, gram = np.append(row, short), np.append(gram, np.array(whole, np.uint64))
        gram >>= np.uint64(1)
        order = np.lexsort((gram, row))
        row, gram = row[order], gram[order]
        new = np.ones(len(row), dtype=bool)
        new[1:] = (row[1:] != row[:-1]) | (gram[1:] != gram[:-1])
        sets.append(gram[new].view(np.int64))
        sizes.append(np.bincount(row[new], minlength=len(count)))
    size = np.concatenate([*sizes, np.empty(0, np.int64)])
    return np.concatenate([*sets, np.empty(0, np.int64)]), np.concatenate(([0], np.cumsum(size))).astype(np.int64)


def components(links: DataFrame) -> DataFrame:
    """(node, component) for the nodes of ``links`` (a, b): the smallest node reachable. Every round is checkpointed."""
    least = F.least("a", F.min("b").over(Window.partitionBy("a")))

    def round_of(edges: DataFrame) -> DataFrame:
        # First each node's larger neighbours, then its smaller ones and itself, are joined to the smallest of them all.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.withColumn("least", least).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        ends = F.explode(F.array("a", "b"))
        return large.withColumn("least", least).select(ends.alias("a"), F.col("least").alias("b")).where("a != b").distinct()

    def mark(edges: DataFrame):
        return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    # A few links need few tasks, however many partitions a shuffle has.
    tasks = links.count() // 200_000 + 4
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().coalesce(tasks).checkpoint()
    before = mark(edges)
    while True:
        edges = round_of(edges).coalesce(tasks).checkpoint()
        if (after := mark(edges)) == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _sketched(texts: DataFrame, words: int) -> DataFrame:
    """(_a, _b, owner, set_id, n_shingles, sketch) of ``keyed`` texts; a text without words has set_id null."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, first = shingle_sets(batch.column("text"), words)
            size = np.diff(first)
            kept = np.minimum(size, SKETCH)
            begins = np.concatenate(([0], np.cumsum(kept)))
            lowest = values[np.repeat(first[:-1], kept) + np.arange(int(kept.sum())) - np.repeat(begins[:-1], kept)]
            total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes.mixed(values.view(np.uint64)), dtype=np.uint64)))
            number = codes.mixed(total[first[1:]] - total[first[:-1]] + size.astype(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("_a"), batch.column("_b"), batch.column("owner"), pa.array(number, mask=size == 0), pa.array(size),
                 pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(lowest))],
                names=["_a", "_b", "owner", "set_id", "n_shingles", "sketch"])

    return texts.mapInArrow(sketch, "_a long, _b long, owner long, set_id long, n_shingles long, sketch array<long>")


def _sets(texts: DataFrame, words: int) -> DataFrame:
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, first = shingle_sets(batch.column("text"), words)
            yield pa.RecordBatch.from_arrays(
                [batch.column("set_id"), pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values))], names=["set_id", "shingles"])

    return texts.select("set_id", "text").mapInArrow(collect, "set_id long, shingles array<long>")


def linked_in_tile(first: np.ndarray, values: np.ndarray, component: np.ndarray, outer: np.ndarray, percent: int) -> np.ndarray:
    """For each set the first one of those it is connected with, by links of ``outer`` sets or as they share a component."""
    size, count = np.diff(first), len(first) - 1
    row = np.repeat(np.arange(count), size)
    _, code, found = np.unique(values, return_inverse=True, return_counts=True)
    column = np.cumsum(found > 1) - 1
    row, code = row[found[code] > 1], column[code[found[code] > 1]]
    order = np.argsort(code, kind="stable")
    row, code = row[order], code[order]
    probes = np.flatnonzero(outer)
    both = np.zeros((len(probes), count), np.float32)
    # Some columns at a time, as long texts have many codes.
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        some = slice(*np.searchsorted(code, (at, at + 4096)))
        held = np.zeros((count, 4096), np.float32)
        held[row[some], code[some] - at] = 1
        both += held[probes] @ held.T
    linked = 100 * both.astype(np.int64) >= percent * (size[probes][:, None] + size - both.astype(np.int64))
    _, label = np.unique(component, return_inverse=True)
    group = np.arange(label.max() + 1)
    probe, other = np.nonzero(linked)
    pairs = np.unique(np.stack((label[probes[probe]], label[other]), axis=1), axis=0)
    while len(pairs):
        least = np.minimum(group[pairs[:, 0]], group[pairs[:, 1]])
        before = group.copy()
        np.minimum.at(group, pairs[:, 0], least)
        np.minimum.at(group, pairs[:, 1], least)
        if np.array_equal(before, group):
            break
    _, begins, place = np.unique(group[label], return_index=True, return_inverse=True)
    return begins[place]


def _crowd_links(crowds: DataFrame, groups: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """(a, b) that connect the ``groups`` which any two linked members of a list belong to."""
    weight = F.col("n_shingles") + DOCUMENT
    crowds = crowds.join(groups, F.col("set_id") == groups["node"], "left").select(
        "head", "set_id", "n_shingles", F.coalesce("component", "set_id").alias("component")).checkpoint()
    parts = crowds.groupBy("head", "component").agg(
        F.sum(weight).alias("weight"), F.count("*").alias("members"), F.max(F.col("set_id") == F.col("head")).alias("main"),
        F.min("n_shingles").alias("fewest"), F.max("n_shingles").alias("most"))
    blocks = lambda main: F.ceil(F.coalesce(F.sum(F.when(F.col("main") == main, F.col("weight"))), F.lit(0)) / BLOCK).cast("int")
    # Two sets of too different a size can't be linked. Other pairs may have been rejected by the estimate alone.
    possible = 100 * F.min("fewest") >= percent * F.max("most")
    contested = parts.groupBy("head").agg(
        F.max(F.when(F.col("main"), F.col("component"))).alias("main"), blocks(False).alias("outer"), blocks(True).alias("inner"),
        (possible | (F.sum("members") > 2)).alias("open")).where("outer > 0 and open").drop("open").checkpoint()  # so that Spark can split a large crowd in the join
    outside = F.col("component") != F.col("main")
    block = F.when(outside, F.pmod(F.xxhash64("set_id"), "outer")).otherwise(F.col("outer") + F.pmod(F.xxhash64("set_id"), "inner")).cast("int")
    # Blocks from 0 on hold the members outside the head's group, those from ``outer`` on its own. Each of the former meets all blocks.
    tile = lambda other: F.struct(F.least("block", other).alias("x"), F.greatest("block", other).alias("y"))
    tiles = F.filter(F.transform(F.sequence(F.lit(0), F.col("outer") + F.col("inner") - 1), tile), lambda t: t["x"] < F.col("outer"))
    placed = crowds.join(contested, "head").withColumn("block", block).select(
        "head", "set_id", "component", outside.alias("outside"), F.explode(tiles).alias("tile"))

    def links(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        number = table["set_id"].to_numpy()
        first = np.concatenate(([0], np.cumsum(pc.list_value_length(table["shingles"]).to_numpy())))
        to = linked_in_tile(first, pc.list_flatten(table["shingles"]).to_numpy(), table["component"].to_numpy(), table["outside"].to_numpy(), percent)
        new = table["component"].to_numpy() != table["component"].to_numpy()[to]
        return pa.table({"a": number[new], "b": number[to][new]})

    found = placed.join(full, "set_id").select("head", "tile.x", "tile.y", "set_id", "component", "outside", "shingles")
    return found.groupBy("head", "x", "y").applyInArrow(links, "a long, b long").checkpoint()


def short_runs(percent: int) -> dict[int, list[int]]:
    """Lengths below ``RUN`` of the runs that some small sets need as well, and the sizes of these sets."""
    sizes: dict[int, set[int]] = {}
    for union in range(1, SKETCH + 1):
        for changes in range(1, union):
            # The changes part what is shared into one more run than there are changes.
            shared = union - changes
            longest = -(-shared // (changes + 1))
            if 100 * shared >= percent * union and longest < RUN:
                sizes.setdefault(longest, set()).update(range(shared, union + 1))
    return {length: sorted(found) for length, found in sizes.items()}


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents linked by shingle sets with a Jaccard similarity of ``percent`` or more.

    Returns (``id``, n_shingles, component_id, kept, _a, _b) for each row. A shingle is ``words`` consecutive words,
    parted by ASCII white space, with A-Z in lower case; a text with fewer words is one shingle. ``component_id`` is the
    smallest id that can be reached over links, the row's own included, and ``kept`` tells whether it is the row's own.
    A text without words, or null, is linked with nothing. A null id counts as larger than all others. Further columns
    are ignored. ``_a`` and ``_b`` are the key that ``segments.keyed`` gives the row.
    """
    checkpoint_dir(docs.sparkSession)
    texts = keyed(docs, id, text)
    rows = _sketched(texts, words).checkpoint()
    sets = (
        rows.where("set_id is not null").groupBy("set_id")
        .agg(F.min(F.struct("owner", "_a", "_b", "n_shingles", "sketch")).alias("x"), F.count("*").alias("copies")).select("set_id", "x.*").checkpoint()
    )
    runs_of = lambda length: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("sketch") - length, F.lit(0))), lambda i: F.xxhash64(F.slice("sketch", i + 1, length)))
    runs = F.when(F.size("sketch") < RUN, F.array(F.xxhash64("sketch"))).otherwise(runs_of(RUN))
    for length, sizes in short_runs(percent).items():
        runs = F.when(F.col("n_shingles").isin(sizes), F.array_union(runs, runs_of(length))).otherwise(runs)
    lists = sets.select("set_id", "n_shingles", F.explode(runs).alias("value"))
    lists = lists.withColumn("members", F.count("*").over(Window.partitionBy("value"))).where("members > 1")
    lists = lists.withColumn("met", F.sum("members").over(Window.partitionBy("set_id"))).checkpoint()
    # Written first, so that Spark can split a long list in the join.
    heads = lists.groupBy("value").agg(F.max(F.struct("met", "set_id"))["set_id"].alias("head")).checkpoint()
    crowds = lists.select("value", "set_id", "n_shingles").join(heads, "value").select("head", "set_id", "n_shingles").distinct().checkpoint()
    listed = sets.join(crowds.select("set_id").distinct(), "set_id").checkpoint()
    full = _sets(texts.join(listed.select("_a", "_b", "set_id"), ["_a", "_b"]), words).dropDuplicates(["set_id"]).checkpoint()

    def side(name: str) -> DataFrame:
        return listed.select(F.col("set_id").alias(name), F.col("sketch").alias(f"sketch_{name}"), F.col("n_shingles").alias(f"n_{name}"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
        shared = F.size(F.array_intersect(F.array_intersect(union, "sketch_a"), "sketch_b"))
        likely = pairs.join(side("a"), "a").join(side("b"), "b").where(
            (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")) & (shared >= (percent / 100 - MARGIN) * F.size(union)))
        exact = likely.select("a", "b", "n_a", "n_b").join(full.select(F.col("set_id").alias("a"), F.col("shingles").alias("set_a")), "a").join(
            full.select(F.col("set_id").alias("b"), F.col("shingles").alias("set_b")), "b")
        both = F.size(F.array_intersect("set_a", "set_b"))
        return exact.where(100 * both >= percent * (F.col("n_a") + F.col("n_b") - both)).select("a", "b").checkpoint()

    links = confirmed(crowds.where("set_id != head").select(F.least("head", "set_id").alias("a"), F.greatest("head", "set_id").alias("b")).distinct())
    groups = components(links)
    found = _crowd_links(crowds, groups, full, percent)
    if not found.isEmpty():
        groups = components(links.unionByName(found))

    member = sets.join(groups, sets["set_id"] == groups["node"], "left").select("set_id", "owner", F.coalesce("component", "set_id").alias("component"))
    least = member.groupBy("component").agg(F.min("owner").alias("least"))
    found = member.join(least, "component").select("set_id", "least")
    own = F.when(F.col("owner") != NO_ID, F.col("owner"))
    component = F.coalesce("least", "owner")
    return rows.join(found, "set_id", "left").select(
        own.alias(id), "n_shingles", F.when(component != NO_ID, component).alias("component_id"), (F.col("owner") == component).alias("kept"), "_a", "_b")


def near_duplicate_documents(spark, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents over three-word shingles with a similarity of 0.85 or more."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), words=3, percent=85).drop("_a", "_b")
