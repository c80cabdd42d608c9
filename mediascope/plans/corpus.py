"""Cross-source jobs: the canonical posts table, the topic-model corpus, and corpus size reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediascope.functions import keys as K
from mediascope.functions import text as T
from mediascope.operators import aggregates as A
from mediascope.operators.dedupe import first_per_key, merge_messages
from mediascope.operators.ranking import union_sources
from mediascope.plans import chats, news, tweets
from mediascope.plans.common import (CURRENT_CTE, NEWS_MERGE_CTE, TWEETS_CTE, WS_SQL, tables, with_sql,
                                     write_stage)
from mediascope.schemas import POSTS_DDL


def _typed_nulls(df: DataFrame) -> DataFrame:
    """Select the canonical posts columns, filling absent ones with typed nulls."""
    cols = []
    for part in POSTS_DDL.split(", "):
        name, typ = part.split(" ")
        cols.append((F.col(name) if name in df.columns else F.lit(None)).cast(typ).alias(name))
    return df.select(*cols)


def conform_chats(merged: DataFrame) -> DataFrame:
    return _typed_nulls(merged.select(
        F.lit("telegram").alias("source"), F.col("chat").alias("channel"), "message_id",
        F.col("message_sender").alias("sender_id"), F.col("message_reply_id").alias("reply_to_id"),
        F.col("message_datetime").alias("ts"), F.col("message_text").alias("text"),
        F.col("message_views").alias("views"), F.col("message_forwards").alias("forwards"),
        F.col("message_reactions").alias("reactions"),
    ))


def conform_tweets(flat: DataFrame) -> DataFrame:
    return _typed_nulls(flat.select(
        F.lit("twitter").alias("source"), F.col("query").alias("channel"),
        F.col("id").try_cast("bigint").alias("message_id"), F.col("created_at").alias("ts"), "text",
    ))


def conform_news(merged_index: DataFrame) -> DataFrame:
    return _typed_nulls(merged_index.select(
        F.lit("news").alias("source"), F.col("search_term").alias("channel"),
        F.col("pub_date").cast("timestamp").alias("ts"), F.col("title").alias("text"),
    ))


def posts_union(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Chats, tweets and news hits in one canonical ``posts`` table (repeats kept)."""
    t = tables(spark, base_dir)
    merged_chats = merge_messages(t.messages.where("message_datetime is not null"))
    posts = union_sources(
        conform_chats(merged_chats),
        conform_tweets(tweets.flatten_tweet_pages(t.tweet_pages)),
        conform_news(news.merge_news_index(t.news_index)),
    )
    return write_stage(posts, output, name="posts_union")


POSTS_UNION_SQL = with_sql(TWEETS_CTE, NEWS_MERGE_CTE) + """
, mg AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY chat, message_datetime, message_text
                                   ORDER BY exported_at, message_id, message_sender NULLS FIRST,
                                            message_reply_id NULLS FIRST, message_views NULLS FIRST,
                                            message_forwards NULLS FIRST, message_reactions NULLS FIRST) AS rn
                        FROM messages WHERE message_datetime IS NOT NULL) WHERE rn = 1)
SELECT 'telegram' AS source, chat AS channel, message_id, message_sender AS sender_id, message_reply_id AS reply_to_id,
       timezone('UTC', message_datetime) AS ts, message_text AS text, message_views AS views, message_forwards AS forwards,
       message_reactions AS reactions FROM mg
UNION ALL
SELECT 'twitter', query, try_cast(id AS BIGINT), NULL, NULL, created_at, text, NULL, NULL, NULL FROM tw
UNION ALL
SELECT 'news', search_term, NULL, NULL, NULL, CAST(pub_date AS TIMESTAMP), title, NULL, NULL, NULL FROM nm
"""


def chat_corpus(messages: DataFrame, lo: int = 100, hi: int = 2500) -> DataFrame:
    """One document per distinct ``(chat, text)``; white space collapsed; ``train`` when ``lo..hi`` characters.

    The dedupe runs on the raw text, before white space is collapsed, and the
    length band limits training only: every document is still scored.
    """
    firsts = first_per_key(
        messages.where(F.col("message_text").isNotNull()), ["chat", "message_text"],
        [F.col("exported_at").asc(), F.col("message_id").asc()],
    )
    text = T.normalize_space("message_text")
    out = firsts.select(F.lit("telegram").alias("source"), K.message_key("chat", "message_id").alias("doc_key"),
                        text.alias("text"), "message_id")
    return out.withColumn("train", F.char_length("text").between(lo, hi))


def tweet_corpus(flat: DataFrame) -> DataFrame:
    kept = tweets.distinct_texts(flat.where(F.col("text").isNotNull() & (F.col("text") != "")))
    return kept.select(F.lit("twitter").alias("source"), F.col("id").alias("doc_key"), T.rstrip("text").alias("text"),
                       F.lit(True).alias("train"))


def news_corpus(index: DataFrame) -> DataFrame:
    kept = first_per_key(index.where(F.col("title").isNotNull()), ["title"], [F.col("link").asc_nulls_last()])
    return kept.select(F.lit("news").alias("source"), F.col("link").alias("doc_key"), T.clean_headline("title").alias("text"),
                       F.lit(True).alias("train"))


def topic_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents topic models train on and score, from chats, tweets and news headlines."""
    t = tables(spark, base_dir)
    return union_sources(
        chat_corpus(t.messages).drop("message_id"),
        tweet_corpus(tweets.flatten_tweet_pages(t.tweet_pages)),
        news_corpus(t.news_index),
    ).select("source", "doc_key", "text", "train")


CHAT_CORPUS_CTE = f"""
cc AS (SELECT 'telegram' AS source, chat || '_' || message_id AS doc_key, message_id,
              regexp_replace(message_text, '{WS_SQL}+', ' ', 'g') AS text
       FROM (SELECT *, row_number() OVER (PARTITION BY chat, message_text ORDER BY exported_at, message_id) AS rn
             FROM messages WHERE message_text IS NOT NULL) WHERE rn = 1)
"""

TOPIC_CORPUS_SQL = with_sql(TWEETS_CTE, CHAT_CORPUS_CTE) + f"""
SELECT source, doc_key, text, length(text) BETWEEN 100 AND 2500 AS train FROM cc
UNION ALL
SELECT 'twitter', id, regexp_replace(text, '{WS_SQL}+$', ''), true
FROM (SELECT *, row_number() OVER (PARTITION BY text ORDER BY query, id, page) AS rn FROM tw
      WHERE text IS NOT NULL AND text <> '') WHERE rn = 1
UNION ALL
SELECT 'news', link, replace(split_part(regexp_replace(title, '{WS_SQL}+$', ''), ' - ', 1), ' ...', ''), true
FROM (SELECT *, row_number() OVER (PARTITION BY title ORDER BY link NULLS LAST) AS rn FROM news_index
      WHERE title IS NOT NULL) WHERE rn = 1
"""


def stage_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows surviving each stage of the chat and tweet cleaning runs."""
    t = tables(spark, base_dir)
    merged = merge_messages(t.messages.where("message_datetime is not null"))
    corpus = chat_corpus(t.messages)
    flat = tweets.flatten_tweet_pages(t.tweet_pages)
    tw_clean = tweets.clean_tweet_text(tweets.distinct_texts(flat.where(F.col("text").isNotNull() & (F.col("text") != ""))))
    telegram = A.stage_funnel(
        [("raw", t.messages), ("merged", merged), ("cleaned", chats.clean_chat_text(merged)),
         ("corpus", corpus), ("train", corpus.where("train"))],
        "telegram",
    )
    twitter = A.stage_funnel([("raw", flat), ("cleaned", tw_clean), ("corpus", tweet_corpus(flat))], "twitter")
    return telegram.unionByName(twitter).withColumn("stage_no", F.col("stage_no").cast("int"))


def corpus_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct texts, null texts and characters of each source's raw corpus."""
    t = tables(spark, base_dir)
    parts = [
        ("telegram", t.messages.select(F.col("message_text").alias("text"))),
        ("twitter", tweets.flatten_tweet_pages(t.tweet_pages).select("text")),
        ("news", t.news_index.select(F.col("title").alias("text"))),
    ]
    out = None
    for name, df in parts:
        s = A.corpus_stats(df, "text").select(F.lit(name).alias("source"), "*")
        out = s if out is None else out.unionByName(s)
    return out


CORPUS_STATS_SQL = with_sql(TWEETS_CTE) + """
SELECT 'telegram' AS source, count(*) AS rows, count(DISTINCT message_text) AS texts,
       CAST(count(*) - count(message_text) AS BIGINT) AS null_texts, CAST(coalesce(sum(length(message_text)), 0) AS BIGINT) AS chars
FROM messages
UNION ALL
SELECT 'twitter', count(*), count(DISTINCT text), count(*) - count(text), CAST(coalesce(sum(length(text)), 0) AS BIGINT) FROM tw
UNION ALL
SELECT 'news', count(*), count(DISTINCT title), count(*) - count(title), CAST(coalesce(sum(length(title)), 0) AS BIGINT) FROM news_index
"""
