"""Near-duplicate vectors by neighbour descent.

Every vector keeps a list of its nearest ones so far. The first lists come from blocks of vectors that lie on the same
sides of random planes. Then all vectors on or around a list meet, as neighbours of a neighbour are likely neighbours, and
each takes over those that are nearer than its own. Rounds go on until a sample compared with all vectors shows that the
lists hold its links, or until no list changes.

A list is saturated if all its places are taken by links. Where this happens, vectors within half the allowed angle of a
common *head* are all linked with each other: they become its *cell*, the head alone goes on, and the lists of the heads
grow. This repeats until no list is saturated. Links between two cells are counted without looking at the members where
the angles leave no doubt, and by exact comparison in tiles of bounded size otherwise. So a large group of near copies
costs no more than its size.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mediascope.llm.groups import connected
from mediascope.llm.segments import NO_ID
from mediascope.session import checkpoint_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Places in a list at first, orders by random planes that fill it, and vectors in a block of such an order.
PLACES = 10
ORDERS = 4
BLOCK = 256
# Vectors compared with all others to measure recall, and the recall asked for.
SAMPLE = 500
RECALL = 0.99
# Searches use half-precision vectors. Their cosines, in units of 1 / ONE, are off by less than SLACK.
ONE = 100_000
SLACK = 200
# Members of each side of a tile.
TILE = 1000

LISTS = "point long, near array<struct<c:int,o:long>>"


def matrix(column: pa.Array, kind: type = np.float32) -> np.ndarray:
    """Rows of packed half-precision numbers."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.frombuffer(b"".join(column.to_pylist()), np.float16).reshape(len(column), -1).astype(kind)


def packed(dims: int):
    """Adds each vector's unit vector in half precision, null for those that can't have links."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            good = column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False) == dims
            values = column.filter(pa.array(good)).flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
            most = np.abs(values).max(axis=1, initial=0)
            fine = np.isfinite(values).all(axis=1) & (most > 0)
            good[good] = fine
            unit = values[fine] / most[fine, None]
            unit /= np.sqrt((unit * unit).sum(axis=1, keepdims=True))
            short = np.full(len(good), None, object)
            short[good] = [x.tobytes() for x in unit.astype(np.float16)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(short, pa.binary())], names=[*batch.schema.names, "short"])

    return pack


def _best(places: int):
    """Aggregate: the nearest of all lists of a point."""
    return F.slice(F.sort_array(F.array_distinct(F.flatten(F.collect_list("near"))), asc=False), 1, places).alias("near")


def first_lists(points: DataFrame, places: int, dims: int, seed: int) -> DataFrame:
    """Lists from blocks of neighbours in several orders by random planes."""
    planes = np.random.default_rng(seed).standard_normal((ORDERS, dims, 24)).astype(np.float32)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column("short"))
            for order in range(ORDERS):
                side = ((rows @ planes[order]) > 0) @ (1 << np.arange(24))
                yield pa.RecordBatch.from_arrays([pa.array(side + (order << 24)), *batch.columns], names=["side", "point", "short"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(seed)
        for batch in batches:
            rows, number = matrix(batch.column("short")), batch.column("point").to_numpy()
            take = min(places, len(rows) - 1)
            for at in range(0, len(rows) if take > 0 else 0, BLOCK):
                # The last block is filled up from the one before.
                some = slice(max(0, min(at, len(rows) - BLOCK)), at + BLOCK)
                alike = rows[some] @ rows[some].T
                np.fill_diagonal(alike, -3)
                # Of equal vectors each takes others, or all would take the same.
                alike += rng.random(alike.shape, np.float32) * 1e-5
                best = np.argpartition(-alike, take - 1, axis=1)[:, :take]
                c = np.round(np.take_along_axis(alike, best, axis=1) * ONE).astype(np.int32)
                near = pa.StructArray.from_arrays([pa.array(c.ravel()), pa.array(number[some][best].ravel())], names=["c", "o"])
                ends = pa.array(np.arange(len(c) + 1) * take, pa.int32())
                yield pa.RecordBatch.from_arrays([pa.array(number[some]), pa.ListArray.from_arrays(ends, near)], names=["point", "near"])

    sides = points.select("point", "short").mapInArrow(placed, "side long, point long, short binary").withColumn("tie", F.xxhash64("point"))
    sides = sides.repartitionByRange("side", "tie").sortWithinPartitions("side", "tie").select("point", "short")
    found = sides.mapInArrow(blocks, LISTS).unionByName(points.select("point", F.array().cast("array<struct<c:int,o:long>>").alias("near")))
    return found.groupBy("point").agg(_best(places)).checkpoint()


def descend(points: DataFrame, lists: DataFrame, places: int) -> tuple[DataFrame, DataFrame]:
    """(lists, found): the lists after one round, and the new pairs that went into it."""
    pairs = lists.select("point", F.explode("near").alias("x")).select(F.col("point").alias("at"), F.col("x.o").alias("point"), "x.c")
    # As many vectors whose lists hold this one as there are places; the others meet it in their own lists.
    back = pairs.select(F.col("point").alias("at"), F.col("at").alias("point"), "c")
    back = back.withColumn("rank", F.row_number().over(Window.partitionBy("at").orderBy(F.xxhash64("point", F.lit(places))))).where(F.col("rank") <= places)
    around = pairs.select("at", "point").unionByName(back.select("at", "point")).unionByName(lists.select(F.col("point").alias("at"), "point")).distinct()
    known = points.select("point", "short").join(lists, "point").select(
        "point", "short", F.col("near.o").alias("old"), F.when(F.size("near") >= places, F.element_at("near", -1)["c"]).otherwise(-2 * ONE).alias("floor"))
    meetings = around.join(known, "point").groupBy("at").agg(F.collect_list(F.struct("point", "short", "old", "floor")).alias("met"))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 500):
                met = whole.column("met").slice(at, 500)
                size, all_met = met.value_lengths().to_numpy(), met.flatten()
                row = np.repeat(np.arange(len(size)), size)
                place = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
                most, rows = int(size.max()), matrix(all_met.field("short"))
                group = np.zeros((len(size), most, rows.shape[1]), np.float32)
                group[row, place] = rows
                number = np.full((len(size), most), -1)
                number[row, place] = all_met.field("point").to_numpy()
                floor = np.full((len(size), most), 9 * ONE)
                floor[row, place] = all_met.field("floor").to_numpy()
                alike = np.round(group @ group.transpose(0, 2, 1) * ONE).astype(np.int32)
                new = (alike > floor[:, :, None]) & (number[:, None, :] >= 0)
                new[:, np.arange(most), np.arange(most)] = False
                i, j, k = np.nonzero(new)
                # What a list holds already is not new.
                old = all_met.field("old")
                held, first = old.flatten().to_numpy(), np.concatenate(([0], np.cumsum(old.value_lengths().to_numpy())))
                owner = np.repeat(number[row, place], np.diff(first))
                pair = np.stack((number[i, j], number[i, k]), axis=1)
                pair, index = np.unique(pair, axis=0, return_index=True)
                have = np.unique(np.stack((owner, held), axis=1), axis=0)
                both, inverse = np.unique(np.concatenate((have, pair)), axis=0, return_inverse=True)
                seen = np.zeros(len(both), bool)
                seen[inverse.ravel()[: len(have)]] = True
                fresh = ~seen[inverse.ravel()[len(have) :]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(pair[fresh, 0]), pa.array(pair[fresh, 1]), pa.array(alike[i, j, k][index][fresh])], names=["point", "o", "c"])

    found = meetings.mapInArrow(meet, "point long, o long, c int")
    rank = F.dense_rank().over(Window.partitionBy("point").orderBy(F.desc("c"), "o"))
    found = found.withColumn("rank", rank).where(F.col("rank") <= places).groupBy("point").agg(F.collect_set(F.struct("c", "o")).alias("near")).checkpoint()
    return lists.unionByName(found).groupBy("point").agg(_best(places)).checkpoint(), found


def recall(points: DataFrame, lists: DataFrame, places: int, least: int) -> float:
    """Share of the links of a sample that its lists hold, as far as they have places, by comparison with all vectors."""
    sample = points.select("point", "short").orderBy(F.xxhash64("point")).limit(SAMPLE).collect()
    if not sample:
        return 1.0
    chosen = np.frombuffer(b"".join(bytes(r.short) for r in sample), np.float16).reshape(len(sample), -1).astype(np.float32)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(chosen), np.int64)
        for batch in batches:
            total += (np.round(matrix(batch.column(0)) @ chosen.T * ONE) >= least).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(chosen))), pa.array(total)], names=["i", "n"])

    true = {r.i: r.n - 1 for r in points.select("short").mapInArrow(count, "i long, n long").groupBy("i").agg(F.sum("n").alias("n")).collect()}
    own = lists.where(F.col("point").isin([r.point for r in sample])).select("point", F.size(F.filter("near", lambda x: x["c"] >= least)).alias("n"))
    held = {r.point: r.n for r in own.collect()}
    links = sum(min(true[i], places) for i in range(len(sample)))
    return sum(min(held[r.point], true[i]) for i, r in enumerate(sample)) / links if links else 1.0


def neighbours(points: DataFrame, places: int, dims: int, least: int, seed: int = 1) -> DataFrame:
    """Lists of ``places`` nearest vectors, good enough to hold nearly all pairs with a cosine of ``least`` / ONE."""
    lists = first_lists(points, places, dims, seed)
    while True:
        lists, found = descend(points, lists, places)
        if recall(points, lists, places, least) >= RECALL or found.isEmpty():
            return lists


def _cosines(pairs: DataFrame, points: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with their cosine in double precision."""
    side = lambda name: points.select(F.col("point").alias(name), F.col("vector").alias(f"vector_{name}"))

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x, y = (batch.column(i).flatten().to_numpy().reshape(len(batch), -1) for i in (2, 3))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(cosine(x, y))], names=["a", "b", "cosine"])

    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "vector_a", "vector_b").mapInArrow(exact, "a long, b long, cosine double")


def cosine(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    unit = lambda v: v / np.abs(v).max(axis=1, keepdims=True)
    x, y = unit(x), unit(y)
    return (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))


def _hidden(points: DataFrame, lists: DataFrame, members: DataFrame, dims: int, angle: float) -> DataFrame:
    """(component, crowd): components that may have links which saturated lists had no place for share a crowd."""
    places, bound = PLACES, math.cos(angle) * ONE - SLACK
    full = lambda lists, bound: lists.where((F.size("near") >= places) & (F.element_at("near", -1)["c"] >= bound)).select("point")
    saturated = members.join(full(lists, bound), "point")
    heads = saturated.groupBy("component", "head").agg(F.lit(0).alias("n")).join(
        members.where("core").groupBy("component").agg(F.max("off").alias("reach")), "component").select(F.col("head").alias("point"), "component", "reach")
    others = saturated.where("not core").select("point", "component", F.lit(0.0).alias("reach"))
    some = heads.unionByName(others).join(points, "point").checkpoint()
    side = lambda name: some.select(F.col("point").alias(name), F.col("component").alias(f"of_{name}"), F.col("reach").alias(f"reach_{name}"))
    before = -1
    while True:
        widest = some.agg(F.max("reach")).first()[0]
        if widest is None:
            return members.select("component", F.col("component").alias("crowd")).limit(0)
        places *= 2
        bound = math.cos(min(math.pi, angle + 2 * widest)) * ONE - SLACK
        near = neighbours(some.select("point", "short"), places, dims, int(bound))
        pairs = near.select(F.col("point").alias("a"), F.explode("near").alias("x")).select("a", F.col("x.o").alias("b"), "x.c").join(side("a"), "a").join(side("b"), "b")
        possible = F.acos(F.least((F.col("c") + SLACK) / ONE, F.lit(1.0))) <= angle + F.col("reach_a") + F.col("reach_b")
        crowds = connected(pairs.where(possible & (F.col("of_a") != F.col("of_b"))).select(F.col("of_a").alias("a"), F.col("of_b").alias("b")))
        joined = crowds.where("node != component").count()
        # Lists grow until none is full, or growing them joins nothing more.
        if joined == before or full(near, bound).isEmpty():
            return crowds.select(F.col("node").alias("component"), F.col("component").alias("crowd"))
        before = joined


def tile_links(rows: np.ndarray, group: np.ndarray, first: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """(links of each row, linked pairs of groups) between the rows marked ``first`` and the others, or among all if all are marked."""
    unit = rows / np.abs(rows).max(axis=1, keepdims=True)
    unit /= np.sqrt((unit * unit).sum(axis=1, keepdims=True))
    count = np.zeros(len(rows), np.int64)
    if first.all():
        x = y = np.arange(len(rows))
    else:
        x, y = np.flatnonzero(first), np.flatnonzero(~first)
    linked = unit[x] @ unit[y].T >= least
    if first.all():
        np.fill_diagonal(linked, False)
        count[x] = linked.sum(axis=1)
    else:
        count[x], count[y] = linked.sum(axis=1), linked.sum(axis=0)
    i, j = np.nonzero(linked)
    pairs = np.stack((group[x[i]], group[y[j]]), axis=1)
    return count, np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0)


def _counted(points: DataFrame, members: DataFrame, least: float) -> DataFrame:
    """(point, n, a, b): links found in each tile, and pairs of components that they join.

    The members of a crowd's largest core are all linked with each other. Each other member is compared with the whole crowd.
    """
    cores = members.groupBy("crowd", "component").agg(F.count(F.when(F.col("core"), 1)).alias("size"))
    main = cores.groupBy("crowd").agg(F.max(F.struct("size", "component")).alias("main")).select("crowd", "main.component", F.lit(True).alias("main"))
    placed = members.join(main, ["crowd", "component"], "left").select("crowd", "point", "component", (~(F.col("core") & F.coalesce("main", F.lit(False)))).alias("outside"))
    blocks = lambda side: F.ceil(F.count(F.when(side, 1)) / TILE).cast("int")
    crowds = placed.groupBy("crowd").agg(blocks(F.col("outside")).alias("outer"), blocks(~F.col("outside")).alias("inner")).where("outer > 0")
    number = F.xxhash64("point")
    block = F.when(F.col("outside"), F.pmod(number, "outer")).otherwise(F.col("outer") + F.pmod(number, F.greatest("inner", F.lit(1)))).cast("int")
    tile = lambda other: F.struct(F.least("block", other).alias("x"), F.greatest("block", other).alias("y"), (F.col("block") <= other).alias("first"))
    tiles = F.filter(F.transform(F.sequence(F.lit(0), F.col("outer") + F.col("inner") - 1), tile), lambda t: t["x"] < F.col("outer"))
    dealt = placed.join(crowds, "crowd").withColumn("block", block).select("crowd", "point", "component", F.explode(tiles).alias("t"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        point, group = table["point"].to_numpy(), table["component"].to_numpy()
        rows = pc.list_flatten(table["vector"]).to_numpy().reshape(len(table), -1)
        # In a tile of one block every row is first; a block without a partner has nothing to be compared with.
        alone = table["x"][0].as_py() != table["y"][0].as_py() and len(set(table["first"].to_pylist())) == 1
        count, pairs = (np.zeros(len(table), np.int64), np.empty((0, 2), np.int64)) if alone else tile_links(rows, group, table["first"].to_numpy(), least)
        none, blank = pa.nulls(len(pairs), pa.int64()), pa.nulls(len(point), pa.int64())
        found = [(pa.array(point), pa.array(count), blank, blank), (none, none, pa.array(pairs[:, 0]), pa.array(pairs[:, 1]))]
        return pa.table([pa.concat_arrays(x) for x in zip(*found)], names=["point", "n", "a", "b"])

    full = dealt.join(points.select("point", "vector"), "point").select("crowd", "t.x", "t.y", "t.first", "point", "component", "vector")
    return full.groupBy("crowd", "x", "y").applyInArrow(compare, "point long, n long, a long, b long").checkpoint()


def linked_vectors(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", least: float = 0.9) -> DataFrame:
    """Links vectors with a cosine of ``least`` or more, which has to be above 0.

    Returns (``id``, n_links, component_id, kept) for each row: the number of other vectors linked with it, the smallest id
    that can be reached over links, its own included, and whether that is its own. A vector that is null, empty, zero, or
    holds null or non-finite components has no links, nor has one of another length than most. Rows with the same id count
    as different vectors; a null id comes after all others. Other columns are ignored.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    angle = math.acos(least)
    common = vectors.where(F.size(vector) > 0).groupBy(F.size(vector).alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    dims = common.dims if common else 1
    all_rows = vectors.select(F.coalesce(F.col(id).cast("long"), F.lit(NO_ID)).alias("owner"), F.col(vector).cast("array<double>").alias("vector"))
    rows = all_rows.withColumn("point", F.monotonically_increasing_id()).mapInArrow(packed(dims), "owner long, vector array<double>, point long, short binary").checkpoint()
    # Spark takes an array for a single number, so it would broadcast vectors of any count that look small enough.
    points = rows.where("short is not null").hint("merge")
    lists = neighbours(points, PLACES, dims, round(least * ONE) - SLACK)
    near = lists.select("point", F.explode("near").alias("x")).where(F.col("x.c") >= least * ONE - SLACK)
    pairs = near.select(F.least("point", "x.o").alias("a"), F.greatest("point", "x.o").alias("b")).distinct()
    links = _cosines(pairs, points).where(F.col("cosine") >= least).select("a", "b").checkpoint()

    groups = connected(links)
    ends = links.select(F.col("a").alias("node")).unionByName(links.select(F.col("b").alias("node"))).groupBy("node").count()
    # The member with most links is likely to be in the middle.
    heads = groups.join(ends, "node").groupBy("component").agg(F.max(F.struct("count", "node"))["node"].alias("head"))
    members = groups.join(heads, "component").checkpoint()
    off = _cosines(members.select(F.col("node").alias("a"), F.col("head").alias("b")), points).select(
        F.col("a").alias("node"), F.acos(F.least("cosine", F.lit(1.0))).alias("off"))
    members = members.join(off, "node").select(F.col("node").alias("point"), "component", "head", "off", (F.col("off") <= angle / 2 - 1e-9).alias("core")).checkpoint()
    crowds = _hidden(points, lists, members, dims, angle)
    members = members.join(crowds, "component", "left").withColumn("crowd", F.coalesce("crowd", "component")).checkpoint()
    tiles = _counted(points, members, least)

    joined = connected(tiles.where("a is not null").select("a", "b")).select(F.col("node").alias("component"), F.col("component").alias("last"))
    cores = members.groupBy("crowd", "component").agg(F.count(F.when(F.col("core"), 1)).alias("size"))
    main = cores.groupBy("crowd").agg(F.max(F.struct("size", "component")).alias("main")).select("crowd", "main.*")
    counts = tiles.where("point is not null").groupBy("point").agg(F.sum("n").alias("n"))
    known = members.join(main, ["crowd", "component"], "left").join(joined, "component", "left").join(counts, "point", "left").select(
        "point", F.coalesce("last", "component").alias("component"),
        (F.coalesce("n", F.lit(0)) + F.when(F.col("core") & F.col("size").isNotNull(), F.col("size") - 1).otherwise(0)).alias("n_links"))
    found = rows.select("point", "owner").join(known, "point", "left").select("owner", F.coalesce("component", "point").alias("component"), F.coalesce("n_links", F.lit(0)).alias("n_links")).checkpoint()
    least_id = found.groupBy("component").agg(F.min("owner").alias("component_id"))
    shown = lambda name: F.when(F.col(name) != NO_ID, F.col(name))
    return found.join(least_id, "component").select(
        shown("owner").alias(id), "n_links", shown("component_id").alias("component_id"), (F.col("owner") == F.col("component_id")).alias("kept"))


def linked_embeddings(spark, sf_dir: str) -> DataFrame:
    """Links between all embeddings with a cosine of 0.9 or more, whatever their labels."""
    return linked_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
