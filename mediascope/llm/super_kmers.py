"""Removal of long word passages that an earlier document already has, by super-k-mer partitioning.

Consecutive windows of words that share a minimiser form a super-k-mer. It travels as one packed string of word codes
to the bucket of its minimiser, where the windows are sorted and the earliest document of each distinct window is
known exactly.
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

WINDOW = 50
GRAM = 5


def window_numbers(code: np.ndarray, window: int) -> np.ndarray:
    """A number for each window of ``window`` codes, equal for equal windows only: sorted by halves, quarters and so on."""
    number = np.unique(code, return_inverse=True)[1].astype(np.int64)
    span = 1
    while span < window:
        step = min(span, window - span)
        if len(number) <= step:
            return np.empty(0, np.int64)
        pair = number[:-step] * (int(number.max()) + 1) + number[step:]
        number = np.unique(pair, return_inverse=True)[1].astype(np.int64)
        span += step
    return number


def earlier_windows(window: int):
    """An index for ``repeated_ranges``: ranges of each packed string covered by windows that a smaller owner has."""

    def index(bodies: list[bytes], anchors: np.ndarray, owners: np.ndarray, whole: np.ndarray):
        size = np.fromiter(map(len, bodies), np.int64, len(bodies)) // 8
        code = np.frombuffer(b"".join(bodies), np.uint64)
        number = window_numbers(code, window)
        # Windows that run from one string into the next are no windows of the corpus.
        begins = np.cumsum(size) - size
        count = size - window + 1
        at = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
        string = np.repeat(np.arange(len(bodies)), count)
        number, owner = number[np.repeat(begins, count) + at], owners[string]
        least = np.full(int(number.max()) + 1 if len(number) else 0, np.iinfo(np.int64).max)
        np.minimum.at(least, number, owner)
        hit = np.flatnonzero(least[number] < owner)
        if not len(hit):
            return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
        new = np.concatenate(([True], (hit[1:] != hit[:-1] + 1) | (string[hit[1:]] != string[hit[:-1]])))
        last = hit[np.append(np.flatnonzero(new)[1:] - 1, len(hit) - 1)]
        return string[hit[new]], at[hit[new]], at[last] + window

    return index


def word_segments(window: int):
    def segments(texts: pa.Array):
        parts = []
        for first, raw, rows in codes.text_slices(texts):
            words = codes.words_of(raw, rows, ~codes.SPACE)
            parts.append((first, codes.segments_of(codes.grams(words.code, GRAM), GRAM, window, words.first)))
        return parts

    return segments


def cut_words(text: str, wanted: list[tuple[int, int]]) -> list[bytes]:
    raw = np.frombuffer(text.encode(), np.uint8)
    code = codes.words_of(raw, np.array([0, len(raw)]), ~codes.SPACE).code
    return [code[start : start + size].tobytes() for start, size in wanted]


def drop_repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Removes each word covered by ``window`` words in a row that also start in a row with a smaller id.

    Returns (``id``, n_words, ``kept`` words joined by one space, ``removed`` array of word ranges) for each row. Words
    are what ASCII white space parts. Windows are judged on the input, not on what is left. A null text has no words; a
    null id counts as larger than all others; rows with one id never remove each other's words. Further columns are
    ignored. ``window`` must be 10 at least.
    """
    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    texts = keyed(docs, "id", "text")
    ranges = repeated_ranges(texts, word_segments(window), cut_words, earlier_windows(window), earlier_only=True)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, kept, removed = [], [], []
            for value, found in zip(batch.column("text"), batch.column("ranges")):
                words = (value.as_py() or "").encode().split()
                counts.append(len(words))
                ranges = []
                if found.is_valid:
                    start, end = codes.merged(found.values.field("start").to_numpy(), found.values.field("end").to_numpy())
                    ranges = [{"start": int(a), "end": int(b)} for a, b in zip(start, end)]
                    words = [w for a, b in zip([0, *end], [*start, len(words)]) for w in words[a:b]]
                kept.append(b" ".join(words).decode())
                removed.append(ranges)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), pa.array(kept, pa.string()),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                names=["id", "n_words", "kept", "removed"])

    kind = docs.schema["id"].dataType.simpleString()
    rows = docs.select("id", "text", F.xxhash64("text").alias("_a"), F.xxhash64(F.lit(1), "id", "text").alias("_b"))
    return (
        rows.join(ranges, ["_a", "_b"], "left").select("id", "text", "ranges")
        .mapInArrow(remove, f"id {kind}, n_words long, kept string, removed array<struct<start:int,end:int>>")
        .withColumnRenamed("id", id)
    )


def repeated_passages(spark, sf_dir: str) -> DataFrame:
    """Words, removed words and digest of what is left of each document once passages of earlier documents are gone."""
    found = drop_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
