"""Shared inputs of the jobs and the SQL that states them.

Jobs take a Spark session and the folder holding the input tables. The SQL
constants here are the same definitions written for DuckDB over views named
after the tables; tests run both and compare.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediascope.operators.dedupe import current_messages
from mediascope.session import stage_path
from mediascope.sources.sinks import write_table
from mediascope.sources.tables import Tables

log = logging.getLogger("mediascope")


def tables(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(spark, base_dir)


def current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current state of every chat message: one row per ``(chat, message_id)``."""
    return current_messages(tables(spark, base_dir).messages)


def write_stage(df: DataFrame, output: str | None, before: DataFrame | None = None, name: str = "stage") -> DataFrame:
    """Write a stage's output (when ``output`` is given) and log rows before and after.

    The returned DataFrame reads the written table back, so later stages start
    from stored data instead of recomputing the lineage.
    """
    if output is None:
        return df
    write_table(df, output)
    written = df.sparkSession.read.parquet(output)
    after = written.count()
    if before is not None:
        log.info("%s: %d rows before, %d after", name, before.count(), after)
    else:
        log.info("%s: %d rows", name, after)
    return written


def write_scored(df: DataFrame, output: str | None, name: str) -> DataFrame:
    """Write a scored table (to ``output``, or a fresh stage folder) and return it read back.

    Model scoring is the expensive step; writing its result once means later
    reads and joins never rerun the models, and a lost executor never
    recomputes them either.
    """
    return write_stage(df, output or stage_path(df.sparkSession, name), name=name)


# Current messages: the latest export of each (chat, message_id), ties broken by every other column.
CURRENT_CTE = """
cur AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY chat, message_id
      ORDER BY exported_at DESC, message_views DESC NULLS LAST, message_forwards DESC NULLS LAST,
               message_datetime ASC NULLS LAST, message_text ASC NULLS LAST, message_sender ASC NULLS LAST,
               message_reply_id ASC NULLS LAST, message_reactions ASC NULLS LAST) AS _rn
    FROM messages) WHERE _rn = 1)
"""

# Tweets, one row per element of every search page.
TWEETS_CTE = """
tw AS (
  SELECT query, page, t.id AS id, t.text AS text, t.edit_history_tweet_ids AS edit_history_tweet_ids,
         CAST(try_strptime(t.created_at, '%Y-%m-%dT%H:%M:%S.%gZ') AS TIMESTAMP) AS created_at
  FROM (SELECT query, page, unnest(data) AS t FROM tweet_pages))
"""

# News index merged to one row per (title, published), the oldest search day winning.
NEWS_MERGE_CTE = """
nm AS (
  SELECT * EXCLUDE (_rn),
         CAST(try_strptime(regexp_extract(published, '^[A-Z][a-z]{2}, (\\d{2} [A-Z][a-z]{2} \\d{4} \\d{2}:\\d{2}:\\d{2}) GMT$', 1), '%d %b %Y %H:%M:%S') AS DATE) AS pub_date
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY title, published
      ORDER BY date ASC NULLS LAST, alpha2_code ASC NULLS FIRST, language_code ASC NULLS FIRST,
               search_term ASC NULLS FIRST, link ASC NULLS FIRST) AS _rn
    FROM news_index WHERE title IS NOT NULL) WHERE _rn = 1)
"""

# Python's whitespace set in RE2 syntax.
WS_SQL = r"[\s\p{Z}\x0b\x1c-\x1f\x85]"


def with_sql(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


def utc_date_sql(col: str) -> str:
    return f"CAST(timezone('UTC', {col}) AS DATE)"
