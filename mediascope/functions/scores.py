"""Numeric helpers on counters and class scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def reaction_count(reactions) -> Column:
    """Sum of every ``count=N,`` in a stringified reactions value; 0 for null or no match."""
    counts = F.regexp_extract_all(_col(reactions), F.lit(r"count=(\d+),"), 1)
    total = F.aggregate(counts, F.lit(0).cast("bigint"), lambda acc, x: acc + x.try_cast("bigint"))
    return F.coalesce(total, F.lit(0).cast("bigint"))


def softmax(logits) -> Column:
    """Probabilities from an array of scores, computed stably."""
    arr = _col(logits)
    top = F.array_max(arr)
    exps = F.transform(arr, lambda x: F.exp(x - top))
    total = F.aggregate(exps, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(exps, lambda x: x / total)


def top_label(probs, labels: list[str]) -> Column:
    """Label of the largest probability; the first index wins a tie."""
    arr = _col(probs)
    return F.element_at(F.array(*[F.lit(l) for l in labels]), F.array_position(arr, F.array_max(arr)).cast("int"))


def rank_labels(probs, labels: list[str]) -> Column:
    """``(label, score)`` structs by descending score, ties in label order."""
    arr = _col(probs)
    zipped = F.arrays_zip(F.array(*[F.lit(l) for l in labels]), arr, F.sequence(F.lit(1), F.size(arr)))
    keyed = F.transform(zipped, lambda z: F.struct((-z["1"]).alias("neg"), z["2"].alias("pos"), z["0"].alias("label"), z["1"].alias("score")))
    return F.transform(F.array_sort(keyed), lambda z: F.struct(z["label"].alias("label"), z["score"].alias("score")))
