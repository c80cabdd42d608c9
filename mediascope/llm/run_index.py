"""Removal of long repeated byte strings with a run-compressed suffix index.

Candidate segments of the corpus are brought together by minimiser (see ``segments``). Each bucket is indexed as a
Burrows-Wheeler transform of which only the runs are used: the suffixes at run ends are sampled with the length they
share with their neighbour in suffix order, and the matching statistics of every other position follow from the
sample before it, streamed in text order. A repetitive bucket has few runs, hence few samples.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediascope.llm import codes
from mediascope.llm.segments import keyed, repeated_ranges

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LENGTH = 200


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start places of all suffixes in their order, by doubling the compared length of those that still tie."""
    n = len(text)
    padded = np.concatenate((text.astype(np.int64) + 1, np.zeros(7, np.int64)))
    key = np.zeros(n, np.int64)
    for i in range(7):
        key = (key << 9) | padded[i : i + n]
    order, rank = np.empty(n, np.int64), np.zeros(n + 1, np.int64)
    place, suffix, span = np.arange(n), np.arange(n), 7
    while True:
        by_key = np.argsort(key)
        suffix, key = suffix[by_key], key[by_key]
        order[place] = suffix
        new = np.concatenate(([True], key[1:] != key[:-1]))
        # A suffix is ranked by the first place of those it ties with; 0 is left for the end of the text.
        rank[suffix] = place[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))] + 1
        tied = ~(new & np.append(new[1:], True))
        if not tied.any():
            return order
        place, suffix = place[tied], suffix[tied]
        key = rank[suffix] * (n + 1) + rank[np.minimum(suffix + span, n)]
        span *= 2


def shared_length(text: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes the suffixes at ``a`` and ``b`` share, pair by pair."""
    padded = np.concatenate((text, np.zeros(16, np.uint8)))
    eight = np.ndarray((len(text) + 8,), "<u8", padded, strides=(1,))
    length = np.zeros(len(a), np.int64)
    active = np.arange(len(a))
    while len(active):
        at_a, at_b = a[active] + length[active], b[active] + length[active]
        inside = np.maximum(at_a, at_b) < len(text)
        active, at_a, at_b = active[inside], at_a[inside], at_b[inside]
        differ = eight[at_a] ^ eight[at_b]
        equal = differ == 0
        low = differ & (~differ + np.uint64(1))
        length[active] += np.where(equal, 8, np.log2(np.maximum(low, 1).astype(np.float64)).astype(np.int64) // 8)
        active = active[equal]
    return np.minimum(length, len(text) - np.maximum(a, b))


def match_lengths(text: np.ndarray) -> np.ndarray:
    """For each place, the length of the longest string starting there that also starts elsewhere."""
    n = len(text)
    if n < 2:
        return np.zeros(n, np.int64)
    order = suffix_order(text)
    transform = text[order - 1]
    # A run of the transform starts wherever its byte changes; the suffixes on both sides are samples.
    heads = np.flatnonzero(transform[1:] != transform[:-1]) + 1
    # The whole text has no byte before it, so it and its neighbours are samples as well.
    first = int(np.flatnonzero(order == 0)[0])
    heads = np.union1d(heads, [i for i in (first, first + 1) if 0 < i < n]).astype(np.int64)
    shared = shared_length(text, order[heads - 1], order[heads])
    best = np.zeros(n, np.int64)
    for sample, end in ((order[heads], order[0]), (order[heads - 1], order[-1])):
        value = np.full(n, -1, np.int64)
        value[sample], value[end] = shared, 0
        last = np.maximum.accumulate(np.where(value >= 0, np.arange(n), 0))
        best = np.maximum(best, value[last] - (np.arange(n) - last))
    return best


def long_matches(length: int):
    """An index for ``repeated_ranges``: ranges of each content covered by strings of ``length`` found twice."""

    def index(bodies: list[bytes], anchors: np.ndarray, owners: np.ndarray, twice: np.ndarray):
        # 0xFF ends each content: no UTF-8 text holds it.
        joined = np.frombuffer(b"\xff".join([*bodies, b""]), np.uint8)
        size = np.fromiter(map(len, bodies), np.int64, len(bodies))
        begins = np.cumsum(size + 1) - size - 1
        left = np.repeat(begins + size, size + 1) - np.arange(len(joined))
        best = np.minimum(match_lengths(joined), left)
        owner = np.repeat(np.arange(len(bodies)), size + 1)
        hit = np.flatnonzero(best >= length)
        # Contents that occur more than once are known to be repeated in full; they are here for the others.
        hit = hit[~twice[owner[hit]]]
        if not len(hit):
            return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
        new = np.concatenate(([True], (hit[1:] != hit[:-1] + 1) | (owner[hit[1:]] != owner[hit[:-1]])))
        start = hit[new]
        stop = hit[np.append(np.flatnonzero(new)[1:] - 1, len(hit) - 1)] + length
        number = owner[start]
        return number, start - begins[number], stop - begins[number]

    return index


def byte_segments(length: int):
    def segments(texts: pa.Array):
        return [(first, codes.segments_of(codes.byte_grams(raw), 32, length, rows)) for first, raw, rows in codes.text_slices(texts)]

    return segments


def cut_bytes(text: str, wanted: list[tuple[int, int]]) -> list[bytes]:
    raw = text.encode()
    return [raw[start : start + size] for start, size in wanted]


def drop_repeated_strings(docs: DataFrame, id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Removes every byte covered by a string of ``length`` bytes that also starts anywhere else in the corpus.

    Returns (``id``, ``kept`` binary, ``removed`` array of maximal byte ranges) for each row. Texts are whole and in
    UTF-8; a null text is empty. Equal rows count as different texts. Matches never cross texts, and strings are judged
    on the input, not on what is left. Further columns are ignored. ``length`` must be 64 at least.
    """
    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    texts = keyed(docs, "id", "text")
    ranges = repeated_ranges(texts, byte_segments(length), cut_bytes, long_matches(length), earlier_only=False)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for value, found in zip(batch.column("text"), batch.column("ranges")):
                raw = (value.as_py() or "").encode()
                if found.is_valid:
                    fields = found.values
                    start, end = codes.merged(fields.field("start").to_numpy(), fields.field("end").to_numpy())
                    kept.append(b"".join(raw[a:b] for a, b in zip([0, *end], [*start, len(raw)])))
                    removed.append([{"start": int(a), "end": int(b)} for a, b in zip(start, end)])
                else:
                    kept.append(raw)
                    removed.append([])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(kept, pa.binary()), pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                names=["id", "kept", "removed"])

    kind = docs.schema["id"].dataType.simpleString()
    rows = docs.select("id", "text", F.xxhash64("text").alias("_a"), F.xxhash64(F.lit(1), "id", "text").alias("_b"))
    return (
        rows.join(ranges, ["_a", "_b"], "left").select("id", "text", "ranges")
        .mapInArrow(remove, f"id {kind}, kept binary, removed array<struct<start:int,end:int>>")
        .withColumnRenamed("id", id)
    )


def repeated_strings(spark, sf_dir: str) -> DataFrame:
    """Size, removed bytes and digest of what is left of each document once repeated strings are gone."""
    found = drop_repeated_strings(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return found.select(
        "doc_id", (F.octet_length("kept") + removed).cast("long").alias("n_bytes"), removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
