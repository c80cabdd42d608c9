"""Shared plan of the jobs that remove passages repeated across a corpus.

1. Each text is cut into segments: runs of consecutive windows with one minimiser. Equal windows share their
   minimiser, so only segments with the same minimiser can hold equal windows.
2. Segments meet by minimiser, as small rows without text. One that equals another in full is known to be repeated;
   only different segments with a common minimiser are *contested*.
3. Contested segments travel with their content to the bucket of their minimiser, where the caller's index compares
   their windows.
4. The ranges found return to their texts.

Copies of one segment within a batch are merged before the shuffle, so a passage that fills a third of the corpus
sends one row for each batch to its bucket.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mediascope.llm.codes import Segments, merged
from mediascope.session import checkpoint_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Content bytes that a bucket's index takes at once, if no single minimiser has more.
BUCKET_BYTES = 1 << 18

NO_ID = (1 << 63) - 1

FOUND = "_a long, _b long, owner long, start int, size int, anchor long, content long, sure boolean, home boolean"
PIECES = "_a long, _b long, owner long, start int, anchor long, whole boolean, body binary"


def keyed(docs: DataFrame, id: str, text: str) -> DataFrame:
    """(_a, _b, owner, text): a 128-bit key of each row's id and text. A null id comes after all others."""
    return docs.select(
        F.xxhash64(text).alias("_a"), F.xxhash64(F.lit(1), id, text).alias("_b"),
        F.coalesce(F.col(id).cast("long"), F.lit(NO_ID)).alias("owner"), F.coalesce(F.col(text), F.lit("")).alias("text"),
    )


def _found(batch: pa.RecordBatch, parts: list[tuple[int, Segments]], earlier_only: bool) -> pa.RecordBatch:
    row = np.concatenate([first + s.row for first, s in parts])
    start, size, anchor, content = (np.concatenate([s[i] for _, s in parts]) for i in (1, 2, 3, 4))
    owner = batch.column("owner").to_numpy()[row]
    order = np.lexsort((owner, content, anchor))
    same = np.zeros(len(order), dtype=bool)
    same[1:] = (anchor[order][1:] == anchor[order][:-1]) & (content[order][1:] == content[order][:-1])
    group = np.cumsum(~same) - 1
    begins = np.flatnonzero(~same)
    sure, home = np.zeros(len(order), dtype=bool), np.ones(len(order), dtype=bool)
    if earlier_only:
        sure[order] = owner[order] > owner[order][begins][group] if len(order) else False
        home = ~sure
    else:
        sure[order] = np.diff(np.append(begins, len(order)))[group] > 1 if len(order) else False
        home[order] = ~same
    # What is known to be repeated needs no further look: neighbouring segments go on as one range.
    known = np.flatnonzero(~home)
    if len(known):
        base = row[known] << 40
        begin, end = merged(base + start[known], base + start[known] + size[known])
        low = (1 << 40) - 1
        nothing = np.zeros(len(begin), anchor.dtype)
        row, start, size = (np.append(x[home], y) for x, y in ((row, begin >> 40), (start, begin & low), (size, end - begin)))
        owner = np.append(owner[home], batch.column("owner").to_numpy()[begin >> 40])
        anchor, content = np.append(anchor[home], nothing), np.append(content[home], nothing)
        sure, home = np.append(sure[home], nothing == 0), np.append(home[home], nothing != 0)
    take = pa.array(row)
    return pa.RecordBatch.from_arrays(
        [batch.column("_a").take(take), batch.column("_b").take(take), pa.array(owner), pa.array(start, pa.int32()), pa.array(size, pa.int32()),
         pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), pa.array(sure), pa.array(home)],
        names=["_a", "_b", "owner", "start", "size", "anchor", "content", "sure", "home"])


def whole_groups(batches: Iterator[pa.RecordBatch], by: str, limit: int) -> Iterator[pa.Table]:
    """Tables of about ``limit`` bytes from batches sorted by ``by``, never parting equal values."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(by).to_numpy()
        if size >= limit:
            # the held rows are complete up to the last value, which may go on in this batch
            last = held[-1].column(by)[-1].as_py()
            cut = int(np.searchsorted(values != last, True))
            if cut < len(values):
                yield pa.Table.from_batches([*held, batch.slice(0, cut)])
                held, size, batch = [], 0, batch.slice(cut)
        held.append(batch)
        size += batch.nbytes
    if held:
        yield pa.Table.from_batches(held)


def repeated_ranges(
    docs: DataFrame,
    segments: Callable[[pa.Array], list[tuple[int, Segments]]],
    cut: Callable[[str, list[tuple[int, int]]], list[bytes]],
    index: Callable[[list[bytes], np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]],
    earlier_only: bool,
) -> DataFrame:
    """(_a, _b, ranges) of the units in repeated windows of ``keyed`` texts.

    ``segments`` cuts a column of texts, ``cut`` takes the contents of some (start, size) of one text, and ``index``
    gets contents, anchors, owners and whether each occurs more than once, and returns (content number, start, end).
    With ``earlier_only`` a window counts as repeated only if it also starts in a text with a smaller owner.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if parts := segments(batch.column("text")):
                yield _found(batch, parts, earlier_only)

    here = Window.partitionBy("slot").orderBy("content", "owner", "_b", "start")
    everywhere = here.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    found = docs.mapInArrow(find, FOUND).withColumn("slot", F.when(F.col("home"), F.col("anchor")).otherwise(F.xxhash64("_b", "start")))
    before, after = F.lag("content").over(here), F.lead("content").over(here)
    several = F.first("content").over(everywhere) != F.last("content").over(everywhere)
    if earlier_only:
        first_owner = F.first("owner").over(Window.partitionBy("slot", "content").orderBy("owner", "_b", "start"))
        whole = F.col("sure") | (first_owner < F.col("owner"))
        contested = ~whole & several
    else:
        same = lambda other: F.coalesce(other == F.col("content"), F.lit(False))
        whole = F.col("sure") | same(before) | same(after)
        contested = ~same(before) & several
    flagged = (
        found.select("_a", "_b", "owner", "start", "size", "anchor", whole.alias("whole"), contested.alias("contested"))
        .where("whole or contested").checkpoint()
    )

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                wanted = row["wanted"]
                bodies = cut(row["text"], [(x["start"], x["size"]) for x in wanted])
                n = len(wanted)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["_a"]] * n, pa.int64()), pa.array([row["_b"]] * n, pa.int64()), pa.array([row["owner"]] * n, pa.int64()),
                     pa.array([x["start"] for x in wanted], pa.int32()), pa.array([x["anchor"] for x in wanted], pa.int64()),
                     pa.array([x["whole"] for x in wanted]), pa.array(bodies, pa.binary())],
                    names=["_a", "_b", "owner", "start", "anchor", "whole", "body"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "anchor", BUCKET_BYTES):
            number, start, end = index(
                table["body"].to_pylist(), table["anchor"].to_numpy(), table["owner"].to_numpy(), table["whole"].to_numpy())
            take = pa.array(number)
            shift = table["start"].to_numpy()[number]
            yield pa.RecordBatch.from_arrays(
                [table["_a"].take(take).combine_chunks(), table["_b"].take(take).combine_chunks(),
                 pa.array(start + shift, pa.int32()), pa.array(end + shift, pa.int32())],
                names=["_a", "_b", "start", "end"])

    wanted = flagged.where("contested").groupBy("_a", "_b").agg(F.collect_list(F.struct("start", "size", "anchor", "whole")).alias("wanted"))
    compared = (
        docs.join(wanted, ["_a", "_b"]).select("_a", "_b", "owner", "text", "wanted")
        .mapInArrow(pieces, PIECES).repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(compare, "_a long, _b long, start int, end int")
    )
    whole = flagged.where("whole").select("_a", "_b", "start", (F.col("start") + F.col("size")).alias("end"))
    return whole.unionByName(compared).groupBy("_a", "_b").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
