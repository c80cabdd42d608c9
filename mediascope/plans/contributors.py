"""Top contributors and their reach: ranking, replies received, topic breadth and the contributor graph.

Inputs are current chat messages with a ``topic`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediascope.functions import keys as K
from mediascope.operators import graph as G
from mediascope.operators import ranking as R


def top_contributors(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` senders with most non-outlier posts in each topic."""
    scored = posts.where(F.col("topic").isNotNull() & (F.col("topic") != -1))
    top = R.top_contributors(scored, "topic", "message_sender", k)
    return top.select("topic", "message_sender", "nr_post", "rank")


def contributor_ids(posts: DataFrame, k: int = 10) -> DataFrame:
    return top_contributors(posts, k).select("message_sender").distinct()


def avg_replies(posts: DataFrame, k: int = 10) -> DataFrame:
    """Replies received per non-outlier message of each top contributor; self-replies count.

    One pass over the posts gives every message its reply count: each post
    contributes itself as a parent row and, when it replies, a reply row to
    its parent's key; one aggregate per ``(chat, message id)`` (partial before
    the shuffle, so a message with many replies costs one row per task) adds
    them up. The contributor ranking reads the same posts, so Spark reuses
    the posts' exchange for both.
    """
    people = contributor_ids(posts, k)
    both = posts.select(F.explode(F.array(
        F.struct(F.col("chat"), F.col("message_id").alias("id"), F.col("message_sender").alias("sender"),
                 F.col("topic"), F.lit(0).alias("is_reply")),
        F.struct(F.col("chat"), F.col("message_reply_id").alias("id"), F.lit(None).cast("bigint").alias("sender"),
                 F.lit(None).cast("int").alias("topic"), F.lit(1).alias("is_reply")),
    )).alias("r")).select("r.*").where(F.col("id").isNotNull())
    per_msg = both.groupBy("chat", "id").agg(
        F.sum("is_reply").alias("n"), F.max("sender").alias("message_sender"), F.max("topic").alias("topic"),
        F.min("is_reply").alias("_reply_only"),
    )
    own = per_msg.where((F.col("_reply_only") == 0) & F.col("topic").isNotNull() & (F.col("topic") != -1))
    mine = own.join(F.broadcast(people), "message_sender", "left_semi")
    out = mine.groupBy("message_sender").agg(F.count("*").alias("own_messages"), F.sum("n").cast("bigint").alias("replies"))
    return out.withColumn("avg_replies", F.try_divide(F.col("replies").cast("double"), F.nullif("own_messages", F.lit(0))))


def topic_breadth(posts: DataFrame, k: int = 10) -> DataFrame:
    """Distinct non-outlier topics of each top contributor."""
    people = contributor_ids(posts, k)
    mine = posts.join(people, "message_sender", "left_semi")
    return mine.groupBy("message_sender").agg(
        F.count_distinct(F.when(F.col("topic") != -1, F.col("topic"))).alias("topics")
    )


def contributor_graph(posts: DataFrame, k: int = 10) -> tuple[DataFrame, DataFrame]:
    """Vertices and edges linking each top contributor to their non-outlier messages."""
    return G.contributor_graph(posts, contributor_ids(posts, k), "message_sender", "topic",
                               K.message_key("chat", "message_id"))


def most_forwarded(posts: DataFrame, topic: int, k: int = 10) -> DataFrame:
    """The ``k`` most forwarded messages of one topic, ties by ``(chat, message_id)``."""
    rows = posts.where((F.col("topic") == topic) & F.col("message_forwards").isNotNull())
    top = R.top_k(rows, [F.col("message_forwards").desc(), "chat", "message_id"], k)
    return top.select("rank", "chat", "message_id", "message_forwards", "message_text")
