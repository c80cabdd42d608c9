"""Jobs over stored tweet search pages (``tweet_pages``) and count responses (``count_pages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediascope.functions import dates as D
from mediascope.functions import emoji as EM
from mediascope.functions import text as T
from mediascope.operators.dedupe import first_per_key
from mediascope.plans.common import TWEETS_CTE, WS_SQL, tables, with_sql, write_stage


def flatten_tweet_pages(pages: DataFrame) -> DataFrame:
    """One row per tweet of every page, tagged with the page's query and number; times parsed."""
    exploded = pages.select("query", "page", F.explode("data").alias("t"))
    return exploded.select(
        "query",
        "page",
        F.col("t.id").alias("id"),
        F.col("t.text").alias("text"),
        F.col("t.edit_history_tweet_ids").alias("edit_history_tweet_ids"),
        D.parse_iso_instant(F.col("t.created_at")).alias("created_at"),
    )


def tweets(spark: SparkSession, base_dir: str) -> DataFrame:
    return flatten_tweet_pages(tables(spark, base_dir).tweet_pages)


def tweet_flatten(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """The flat tweet table; no deduplication (a tweet found twice gives two rows)."""
    return write_stage(tweets(spark, base_dir), output, name="tweet_flatten")


TWEET_FLATTEN_SQL = with_sql(TWEETS_CTE) + "SELECT query, page, id, text, edit_history_tweet_ids, created_at FROM tw"


def distinct_texts(df: DataFrame) -> DataFrame:
    """One tweet per distinct raw text: the smallest ``(query, id)``."""
    return first_per_key(df, ["text"], [F.col("query").asc(), F.col("id").asc(), F.col("page").asc()])


def clean_tweet_text(df: DataFrame, legacy: bool = False) -> DataFrame:
    """Strip links, retweet markers, handles and tags; keep tweets with a long word; name emoji.

    Links go first so that a tag inside a link does not leave a fragment.
    """
    step = T.normalize_space(T.strip_tweet_markup(T.strip_urls("text"), legacy))
    marked = df.withColumn("text", step).where(T.has_long_word("text"))
    named = marked.withColumn("text", T.emoji_to_words("text"))
    return named.where(F.col("text") != "")


def twitter_clean(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Cleaned tweets, one per distinct raw text."""
    raw = tweets(spark, base_dir)
    kept = distinct_texts(raw.where(F.col("text").isNotNull() & (F.col("text") != "")))
    out = clean_tweet_text(kept).select("query", "id", "created_at", "text")
    return write_stage(out, output, before=raw, name="twitter_clean")


def _emoji_map_sql() -> str:
    """Names of single emoji, and the one flag that the tables hold; SQL has no list of countries."""
    names = EM.names() | {EM.flag("UA"): "flag_Ukraine"}
    values = ", ".join("('" + k + "', '" + v.replace("'", "''") + "')" for k, v in names.items())
    return f"em AS (SELECT MAP(list(k), list(v)) AS m FROM (VALUES {values}) AS e(k, v))"


TWITTER_CLEAN_SQL = with_sql(TWEETS_CTE, _emoji_map_sql()) + f"""
, d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY text ORDER BY query, id, page) AS rn
                       FROM tw WHERE text IS NOT NULL AND text <> '') WHERE rn = 1)
, s1 AS (SELECT query, id, created_at,
           regexp_replace(translate(
             regexp_replace(regexp_replace(
               regexp_replace(text, 'https?://[^\\s\\p{{Z}}\\x0b\\x1c-\\x1f\\x85]+', ' ', 'g'),
               '(^|[^\\p{{L}}\\p{{N}}_])RT([^\\p{{L}}\\p{{N}}_]|$)', '\\1\\2', 'g'),
               '(^|[^\\p{{L}}\\p{{N}}_])RT([^\\p{{L}}\\p{{N}}_]|$)', '\\1\\2', 'g'),
             '@#', '  '), '{WS_SQL}+', ' ', 'g') AS t
         FROM d)
, s2 AS (SELECT query, id, created_at,
           list_reduce(list_prepend(t, list_distinct(regexp_extract_all(t, '{EM.SEQUENCE}'))),
                       lambda acc, e: replace(acc, e, coalesce(m[regexp_replace(e, '\\x{{FE0F}}', '')], ''))) AS t
         FROM s1, em WHERE len(list_filter(string_split(t, ' '), lambda w: length(w) > 5)) > 0)
, s3 AS (SELECT query, id, created_at,
           regexp_replace(regexp_replace(regexp_replace(t, '[^\\p{{L}}\\p{{N}}_\\s\\p{{Z}}\\x0b\\x1c-\\x1f\\x85]', '', 'g'),
                                         '{WS_SQL}+', ' ', 'g'), '^ | $', '', 'g') AS text
         FROM s2)
SELECT query, id, created_at, text FROM s3 WHERE text <> ''
"""


def tweet_mask_handles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tweets with ``@user`` for handles and ``http`` for links, for a sentiment model."""
    tw = tweets(spark, base_dir).where(F.col("text").isNotNull())
    return tw.select("query", "id", T.mask_handles("text").alias("text"))


TWEET_MASK_HANDLES_SQL = with_sql(TWEETS_CTE) + """
SELECT query, id, array_to_string(list_transform(string_split(text, ' '),
  lambda w: CASE WHEN starts_with(w, '@') AND length(w) > 1 THEN '@user' WHEN starts_with(w, 'http') THEN 'http' ELSE w END), ' ') AS text
FROM tw WHERE text IS NOT NULL
"""


def entity_text(df: DataFrame) -> DataFrame:
    """Text for entity tagging: emoji and ASCII punctuation deleted, white space kept."""
    return df.withColumn("text", T.strip_punctuation(T.strip_emoji("text")))


def tweet_entity_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicated tweets prepared for entity tagging."""
    tw = distinct_texts(tweets(spark, base_dir).where(F.col("text").isNotNull()))
    return entity_text(tw).select("query", "id", "text")


TWEET_ENTITY_TEXT_SQL = with_sql(TWEETS_CTE) + """
SELECT query, id,
       regexp_replace(regexp_replace(text, '[\\x{1F600}-\\x{1F64F}\\x{1F300}-\\x{1F5FF}\\x{1F680}-\\x{1F6FF}\\x{1F1E0}-\\x{1F1FF}]', '', 'g'),
                      '[!"#$%&''()*+,\\-./:;<=>?@\\[\\\\\\]^_`{|}~]', '', 'g') AS text
FROM (SELECT *, row_number() OVER (PARTITION BY text ORDER BY query, id, page) AS rn FROM tw WHERE text IS NOT NULL)
WHERE rn = 1
"""

COUNT_SCHEMA = "struct<data:array<struct<tweet_count:bigint>>>"


def parse_count_lines(lines: DataFrame) -> DataFrame:
    """Parse raw count responses; ``used`` is false for lines that are not an object with a ``data`` array."""
    parsed = lines.withColumn("_j", F.when(F.col("line").rlike(r"^\s*\{(?s:.*)\}\s*$"), F.from_json("line", COUNT_SCHEMA, {"allowSingleQuotes": "false"})))
    used = F.col("_j.data").isNotNull()
    count = F.aggregate(F.col("_j.data"), F.lit(0).cast("bigint"),
                        lambda acc, x: acc + F.coalesce(x["tweet_count"], F.lit(0).cast("bigint")))
    return parsed.select("query", "line", used.alias("used"), F.when(used, count).alias("count"))


def total_counts(lines: DataFrame) -> DataFrame:
    """Matching tweets per query and overall (query null), with used and skipped line counts."""
    parsed = parse_count_lines(lines)
    agg = parsed.rollup("query").agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("total"),
        F.sum(F.col("used").cast("bigint")).alias("used_lines"),
        F.sum((~F.col("used")).cast("bigint")).alias("skipped_lines"),
        F.grouping_id().alias("_g"),
    )
    return agg.select("query", "total", "used_lines", "skipped_lines")


def tweet_count_totals(spark: SparkSession, base_dir: str, quarantine: str | None = None) -> DataFrame:
    """Total tweets per search query and overall from raw count responses; bad lines are skipped."""
    lines = tables(spark, base_dir).count_pages
    if quarantine is not None:
        parse_count_lines(lines).where(~F.col("used")).select("query", "line").write.mode("overwrite").parquet(quarantine)
    return total_counts(lines)


TWEET_COUNT_TOTALS_SQL = """
WITH p AS (SELECT query, line,
             coalesce(try(json_valid(line) AND json_type(line) = 'OBJECT' AND json_type(line, '$.data') = 'ARRAY'), false) AS used
           FROM count_pages),
     c AS (SELECT query, used,
             CASE WHEN used THEN coalesce(list_sum(list_transform(CAST(json_extract(line, '$.data[*].tweet_count') AS BIGINT[]),
                                                          lambda x: coalesce(x, 0))), 0) END AS n
           FROM p)
SELECT query, CAST(coalesce(sum(n), 0) AS BIGINT) AS total, CAST(count(*) FILTER (WHERE used) AS BIGINT) AS used_lines,
       CAST(count(*) FILTER (WHERE NOT used) AS BIGINT) AS skipped_lines
FROM c GROUP BY ROLLUP (query)
"""
