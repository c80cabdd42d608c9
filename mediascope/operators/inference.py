"""Batch model scoring: run a caller's model over a text column as a Spark job.

A model is anything with ``predict(texts: list[str]) -> list`` returning one
value per text; a *loader* is a zero-argument callable that builds it. The
runner is an iterator Pandas UDF, so:

- the loader runs once per Python worker (models are cached per process and
  reused across tasks and batches);
- texts travel to Python in Arrow batches and are passed to the model in
  slices of ``batch_size``;
- a slice that raises is retried row by row, and a row that still raises gets
  a null value and status ``error`` while the job carries on.

Scoring is the expensive step, so callers score each distinct text once:
``score_distinct`` groups rows by a 96-bit hash of the text (partial
aggregation absorbs repeated texts before the shuffle), scores the unique
texts, and joins the results back on the hash. The join's probe side carries
only keys, never the text itself.
"""

from __future__ import annotations

import sys
import types
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, StringType, StructField, StructType

from mediascope.functions import scores as SC

# Python workers may not have this package installed, so the functions that run inside them travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _model_cache() -> dict:
    """A per-process model cache that survives across tasks, whichever copy of this module asks for it."""
    holder = sys.modules.get("_mediascope_model_cache")
    if holder is None:
        holder = sys.modules["_mediascope_model_cache"] = types.ModuleType("_mediascope_model_cache")
        holder.models = {}
    return holder.models


SCORES = ArrayType(DoubleType())


def load_once(loader: Callable, key: str):
    """The model built by ``loader`` in this Python process, built on first use of ``key``."""
    cache = _model_cache()
    model = cache.get(key)
    if model is None:
        model = cache[key] = loader()
    return model


def _predict_slice(model, texts: list) -> list[tuple]:
    try:
        values = list(model.predict(texts))
        if len(values) != len(texts):
            raise ValueError("model returned a different number of values")
        return [(v, "ok") for v in values]
    except Exception:
        out = []
        for t in texts:
            try:
                out.append((list(model.predict([t]))[0], "ok"))
            except Exception:
                out.append((None, "error"))
        return out


def model_column(text, loader: Callable, value_type: DataType = SCORES, batch_size: int = 64) -> Column:
    """``struct<value, status>`` of a model run over ``text``; null text gives a null value and ``error``."""
    out_type = StructType([StructField("value", value_type), StructField("status", StringType())])

    # Two loaders can share a name, so each job's model has a key of its own, unless the loader brings one.
    key = str(getattr(loader, "cache_key", None) or uuid.uuid4())

    @F.pandas_udf(out_type)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = load_once(loader, key)
        for texts in batches:
            values: list = [None] * len(texts)
            status: list = ["error"] * len(texts)
            present = [i for i, t in enumerate(texts) if isinstance(t, str)]
            for lo in range(0, len(present), batch_size):
                idx = present[lo:lo + batch_size]
                for i, (v, s) in zip(idx, _predict_slice(model, [texts.iloc[i] for i in idx])):
                    values[i], status[i] = v, s
            yield pd.DataFrame({"value": values, "status": status})

    return run(F.col(text) if isinstance(text, str) else text)


def text_key(text) -> list[Column]:
    """Two independent hashes of a text (96 bits together), used as its join key."""
    c = F.col(text) if isinstance(text, str) else text
    return [F.xxhash64(c).alias("_tk1"), F.hash(c).alias("_tk2")]


def score_distinct(df: DataFrame, text: str, loader: Callable, value_type: DataType = SCORES,
                   batch_size: int = 64) -> DataFrame:
    """``df`` plus ``value`` and ``status`` from scoring each distinct ``text`` once.

    Rows with a null text get ``value`` null and ``status`` ``error``.
    """
    keyed = df.select("*", *text_key(text))
    unique = keyed.where(F.col(text).isNotNull()).groupBy("_tk1", "_tk2").agg(F.any_value(text).alias("_text"))
    scored = unique.select("_tk1", "_tk2", model_column("_text", loader, value_type, batch_size).alias("_m"))
    scored = scored.select("_tk1", "_tk2", F.col("_m.value").alias("value"), F.col("_m.status").alias("status"))
    joined = keyed.join(scored, ["_tk1", "_tk2"], "left")
    return joined.withColumn("status", F.coalesce("status", F.lit("error"))).drop("_tk1", "_tk2")


def classify(df: DataFrame, text: str, loader: Callable, labels: list[str], label_col: str = "label",
             probs_col: str = "probs", batch_size: int = 64) -> DataFrame:
    """Class probabilities (a softmax of the model's scores) and the top label, first label winning ties.

    The softmax and the arg-max are column expressions on the JVM side; only
    the model call itself runs in Python.
    """
    scored = score_distinct(df, text, loader, SCORES, batch_size)
    ok = (F.col("status") == "ok") & (F.size("value") == len(labels))
    probs = F.when(ok, SC.softmax("value"))
    return (
        scored.withColumn(probs_col, probs)
        .withColumn(label_col, F.when(ok, SC.top_label(probs_col, labels)))
        .withColumn("status", F.when(ok | (F.col("status") != "ok"), F.col("status")).otherwise(F.lit("error")))
        .drop("value")
    )
