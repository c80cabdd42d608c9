"""Top-k, extremes and unions. Ties are always broken by ascending ids so reruns agree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mediascope.functions import text as T


def _order(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_per_group(df: DataFrame, group: list[str], order: list, k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered from 1.

    ``row_number() <= k`` lets Spark insert a partial ``WindowGroupLimit`` before
    the shuffle, so each map task forwards at most ``k`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*_order(order))
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= k)


def top_contributors(df: DataFrame, topic: str = "topic", sender: str = "sender", k: int = 10) -> DataFrame:
    """The ``k`` senders with most posts in each topic (``nr_post``), ties by smaller sender id.

    Posts are first counted per ``(topic, sender)`` with a partial aggregate, so
    the ranking window sees one row per pair, never the posts themselves.
    """
    counts = df.where(F.col(sender).isNotNull()).groupBy(topic, sender).agg(F.count("*").alias("nr_post"))
    return top_per_group(counts, [topic], [F.col("nr_post").desc(), F.col(sender).asc()], k)


def extremes_per_group(df: DataFrame, group: list[str], metric: str, tie: list[str], k: int = 3) -> DataFrame:
    """The ``k`` lowest and ``k`` highest rows per group by ``metric`` then ``tie``.

    Each end is its own ``row_number() <= k`` ranking, so each map task keeps at
    most ``k`` rows per group and end before the shuffle; a hot group costs no
    more than any other. A row in both sets is returned once with side ``both``.
    """
    asc = [F.col(metric).asc()] + [F.col(c).asc() for c in tie]
    desc = [F.col(metric).desc()] + [F.col(c).desc() for c in tie]
    low = top_per_group(df, group, asc, k, "_r").drop("_r").withColumn("_side", F.lit(1))
    high = top_per_group(df, group, desc, k, "_r").drop("_r").withColumn("_side", F.lit(2))
    both = low.unionByName(high)
    cols = [c for c in df.columns]
    marked = both.groupBy(*cols).agg(F.sum("_side").alias("_s"))
    side = F.when(F.col("_s") == 3, "both").when(F.col("_s") == 1, "low").otherwise("high")
    return marked.withColumn("side", side).drop("_s")


def top_k(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first ``k`` rows by ``order``, numbered ``rank`` from 1 (a per-partition top-k, then a merge)."""
    top = df.orderBy(*_order(order)).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*_order(order))).cast("int"))


def regional_subset(df: DataFrame, chat: str, text: str, channels: list[str], pattern: str, keep_duplicates: bool = False) -> DataFrame:
    """Posts from local chats plus posts naming the place, ignoring case.

    Each post appears once with ``via`` = ``chat``, ``text`` or ``both``; with
    ``keep_duplicates=True`` a post meeting both tests appears twice, once per test.
    """
    by_chat = F.col(chat).isin(channels)
    by_text = F.coalesce(F.lower(F.col(text)).contains(pattern.lower()), F.lit(False))
    if keep_duplicates:
        a = df.where(by_chat).withColumn("via", F.lit("chat"))
        b = df.where(by_text).withColumn("via", F.lit("text"))
        return a.unionByName(b)
    via = F.when(by_chat & by_text, "both").when(by_chat, "chat").otherwise("text")
    return df.where(by_chat | by_text).withColumn("via", via)


def union_sources(*dfs: DataFrame) -> DataFrame:
    """Union all, aligning columns by name and filling missing ones with nulls."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def mentions_pattern(text: str, pattern: str) -> Column:
    return T.mentions_any(text, [pattern])
