"""Keep-first deduplication with an explicit order.

``dropDuplicates`` keeps an arbitrary row, which makes reruns disagree. These
operators rank rows inside each key with ``row_number`` over an explicit order
and keep rank 1. Spark plans ``row_number() == 1`` with a partial
``WindowGroupLimit`` before the shuffle, so each map task already drops the
rows that cannot win, and the shuffle is hash-partitioned on the full key:
a hot chat with a tenth of all rows still spreads across partitions because
the key includes the message id or text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mediascope.schemas import MESSAGE_COLUMNS


def _order_cols(order) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def first_per_key(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """One row per ``keys`` (nulls are a value): the first by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*_order_cols(order))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_messages(messages: DataFrame) -> DataFrame:
    """One row per ``(chat, message_id)``: the latest export, then the most views.

    Re-exports of a message carry later ``exported_at`` and higher counters; the
    latest one is the current state. The remaining columns break any further tie
    so that reruns keep the same row.
    """
    order = [
        F.col("exported_at").desc(),
        F.col("message_views").desc_nulls_last(),
        F.col("message_forwards").desc_nulls_last(),
        F.col("message_datetime").asc_nulls_last(),
        F.col("message_text").asc_nulls_last(),
        F.col("message_sender").asc_nulls_last(),
        F.col("message_reply_id").asc_nulls_last(),
        F.col("message_reactions").asc_nulls_last(),
    ]
    # Landed exports always carry both keys; the filter states it and is pushed into the Parquet scan.
    keyed = messages.where(F.col("chat").isNotNull() & F.col("message_id").isNotNull())
    return first_per_key(keyed, ["chat", "message_id"], order)


def dedupe(df: DataFrame, keys: list[str], order: list | None = None) -> DataFrame:
    """Keep the first row per key; ``order`` defaults to all other columns ascending."""
    if order is None:
        order = [F.col(c).asc_nulls_first() for c in df.columns if c not in keys]
    return first_per_key(df, keys, order)


MESSAGE_KEY = ["chat", "message_datetime", "message_text"]


def export_order() -> list[Column]:
    """Oldest export first, then the smallest message id; the other columns break any further tie."""
    rest = [F.col(c).asc_nulls_first() for c in MESSAGE_COLUMNS if c not in ("exported_at", "message_id")]
    return [F.col("exported_at").asc(), F.col("message_id").asc(), *rest]


def merge_messages(messages: DataFrame) -> DataFrame:
    """Merge overlapping chat exports into one row per ``(chat, message_datetime, message_text)``.

    The oldest export wins, then the smallest message id. Rows without a time
    cannot be keyed and must be quarantined by the caller first.
    """
    return first_per_key(messages, MESSAGE_KEY, export_order())
