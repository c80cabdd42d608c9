"""Streaming keyword hit counts per query and UTC time bucket.

Each message counts once, in the version of its latest export. A message can be re-exported with another text or time, so
the count of a bucket can go down as well as up. The stream therefore keeps each message's current version and hits as
keyed state. When a newer version arrives, its old hits are withdrawn (-1), in whatever bucket they were, and its new ones
added (+1). The counts are the sums of these changes.

The changes of a micro-batch are written under its number. State and progress move on together in the checkpoint, so a
batch that comes again after a stop starts from the same state and replaces what it had written.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from mediascope.functions import dates as D
from mediascope.operators.search import padded_tokens, query_match
from mediascope.sources.sinks import path_exists
from mediascope.streaming.ingest import message_stream

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHANGES = "query string, bucket_start timestamp, delta long"
# Messages of a chat that share a state: so many consecutive ids, as Python is called once for each state.
RUN = 64


def hits_of(queries: dict[str, list[list[str]]]) -> Column:
    """The queries that a row matches, none without text or time, as an array of names."""
    padded = padded_tokens("message_text")
    each = [F.when(query_match(padded, groups), F.lit(query)) for query, groups in queries.items()]
    known = F.col("message_text").isNotNull() & F.col("message_datetime").isNotNull()
    return F.when(known, F.array_compact(F.array(*each))).otherwise(F.array().cast("array<string>"))


def _rank(version: dict) -> tuple:
    """Larger for the version that counts: the newest export, most views and forwards, then the earliest time and first text."""
    text = version.get("text")
    first_text = (*(-ord(c) for c in text or ""), 1)
    return version["exported"], version["views"], version["forwards"], -version["time"], text is not None, first_text


def changed_hits(key: tuple, versions: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Withdraws and adds the hits of those messages of a run of which a newer version has come."""
    known = json.loads(state.get[0]) if state.exists else {}
    before = {}
    for part in versions:
        for number, text in zip(part["message_id"], part["version"]):
            new, number = json.loads(text), str(number)
            old = known.get(number)
            if old is None or _rank(new) > _rank(old):
                before.setdefault(number, old)
                known[number] = new
    if before:
        state.update((json.dumps(known),))
    signed = [(version, delta) for number, old in before.items() for version, delta in ((known[number], 1), (old, -1)) if version]
    rows = [(query, version["bucket"], delta) for version, delta in signed for query in version["hits"]]
    if rows:
        changes = pd.DataFrame(rows, columns=["query", "bucket_start", "delta"])
        changes["bucket_start"] = pd.to_datetime(changes["bucket_start"], unit="us")
        yield changes


def hit_changes(messages: DataFrame, queries: dict[str, list[list[str]]], granularity: str) -> DataFrame:
    """Stream of (query, bucket_start, delta) from a stream of exported messages."""
    number = lambda c, default: F.coalesce(c, F.lit(default))
    version = F.to_json(F.struct(
        number(F.unix_micros("exported_at"), -1 << 62).alias("exported"), number(F.col("message_views"), -1).alias("views"),
        number(F.col("message_forwards"), -1).alias("forwards"), number(F.unix_micros("message_datetime"), 1 << 62).alias("time"),
        F.col("message_text").alias("text"), number(F.unix_micros(D.bucket_start("message_datetime", granularity)), 0).alias("bucket"),
        hits_of(queries).alias("hits")))
    rows = messages.where(F.col("chat").isNotNull() & F.col("message_id").isNotNull()).select(
        "chat", F.floor(F.col("message_id") / RUN).alias("run"), "message_id", version.alias("version"))
    return rows.groupBy("chat", "run").applyInPandasWithState(changed_hits, CHANGES, "versions string", "update", GroupStateTimeout.NoTimeout)


def summed(changes: DataFrame) -> DataFrame:
    """The changes of each query and bucket, in one partition as they are few.

    They are gathered after they are summed: with ``coalesce``, one task would hold the sums of every partition at once.
    """
    return changes.groupBy("query", "bucket_start").agg(F.sum("delta").alias("delta")).where("delta != 0").repartition(1)


def write_changes(changes: DataFrame, batch: int, path: str) -> None:
    """Writes the summed changes of a micro-batch, in place of what an earlier attempt at it has written."""
    summed(changes).write.mode("overwrite").parquet(f"{path}/batch={batch}")


def count_stream(spark: SparkSession, landing: str, changes: str, checkpoint: str, queries: dict[str, list[list[str]]],
                 granularity: str = "day") -> None:
    """Process every landed export not yet processed (``availableNow``), then stop.

    ``changes`` belongs to this ``checkpoint``: a new one starts counting anew and needs a folder of its own.
    """
    query = (
        hit_changes(message_stream(spark, landing), queries, granularity).writeStream
        .foreachBatch(lambda df, batch: write_changes(df, batch, changes))
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_counts(spark: SparkSession, changes: str) -> DataFrame:
    """``(query, bucket_start, tweet_count)`` for buckets with hits."""
    if not path_exists(spark, changes):
        return spark.createDataFrame([], "query string, bucket_start timestamp, tweet_count bigint")
    rows = spark.read.schema(CHANGES).parquet(changes)
    sums = rows.groupBy("query", "bucket_start").agg(F.sum("delta").alias("tweet_count"))
    return sums.where(F.col("tweet_count") > 0)
