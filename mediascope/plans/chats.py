"""Jobs over the chat exports (``messages``).

Each job takes a session and the folder of input tables and returns a lazy
DataFrame; jobs that produce a stage table also take an output path. The
``*_SQL`` constants state the same results in DuckDB SQL over views named
after the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediascope import vocab
from mediascope.functions import dates as D
from mediascope.functions import keys as K
from mediascope.functions import text as T
from mediascope.operators import aggregates as A
from mediascope.operators import filters as FL
from mediascope.operators import lookups as L
from mediascope.operators import ranking as R
from mediascope.operators.dedupe import MESSAGE_KEY, dedupe, export_order
from mediascope.operators.graph import degrees
from mediascope.operators.search import keyword_search as search_keywords
from mediascope.operators.search import match_counts as count_matches
from mediascope.operators.text_ops import chunk_text, split_sentences
from mediascope.plans.common import CURRENT_CTE, WS_SQL, current, stage_path, tables, with_sql, write_stage
from mediascope.schemas import MESSAGE_COLUMNS
from mediascope.sources.stoplists import stoplist_words
from mediascope.sources.stored import StoredTable, merge_increment


def clean_chat_text(messages: DataFrame) -> DataFrame:
    """Drop empty messages, turn links into spaces, collapse white space, keep messages with a long word."""
    cleaned = messages.where(F.col("message_text").isNotNull()).withColumn(
        "message_text", T.normalize_space(T.strip_urls("message_text"))
    )
    return FL.with_long_word(cleaned, "message_text")


def telegram_clean(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Cleaned chat text, one row per exported message with text (repeats kept)."""
    messages = tables(spark, base_dir).messages
    out = clean_chat_text(messages).select("chat", "message_id", "message_sender", "message_datetime", "message_text")
    return write_stage(out, output, before=messages, name="telegram_clean")


TELEGRAM_CLEAN_SQL = f"""
SELECT chat, message_id, message_sender, timezone('UTC', message_datetime) AS message_datetime, t AS message_text
FROM (SELECT *, regexp_replace(regexp_replace(message_text, 'https?://[^\\s\\p{{Z}}\\x0b\\x1c-\\x1f\\x85]+', ' ', 'g'),
                               '{WS_SQL}+', ' ', 'g') AS t
      FROM messages WHERE message_text IS NOT NULL)
WHERE len(list_filter(string_split(t, ' '), lambda w: length(w) > 5)) > 0
"""


def merge_exports(exports: DataFrame, merged: StoredTable, undated: StoredTable) -> int:
    """Adds a batch of chat exports to the ``merged`` table; returns the number of new rows.

    A key ``(chat, message_datetime, message_text)`` is stored once and never replaced. Rows without a time have no key
    and go to ``undated``, each distinct row once. Merging a batch again, or after a stop half-way, adds nothing twice.
    """
    rows = exports.select(MESSAGE_COLUMNS)
    merge_increment(undated, rows.where(F.col("message_datetime").isNull()), MESSAGE_COLUMNS, ["chat"])
    dated = rows.where(F.col("message_datetime").isNotNull()).withColumn("message_month", F.trunc("message_datetime", "month"))
    return merge_increment(merged, dated, ["message_month", *MESSAGE_KEY], export_order())


def merged_messages(spark: SparkSession, path: str) -> StoredTable:
    """The table of merged exports at ``path``, partitioned by the message's UTC month."""
    return StoredTable(spark, path, ["message_month"])


def telegram_ingest_merge(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """All exports merged into the table at ``output`` (a new one if not given), which is returned.

    Rows without a time go to the table ``<output>_undated``.
    """
    output = output or stage_path(spark, "messages_merged")
    merged = merged_messages(spark, output)
    merge_exports(tables(spark, base_dir).messages, merged, StoredTable(spark, f"{output}_undated"))
    return merged.read().select(MESSAGE_COLUMNS)


TELEGRAM_INGEST_MERGE_SQL = """
SELECT chat, message_id, message_sender, message_reply_id, timezone('UTC', message_datetime) AS message_datetime,
       message_views, message_forwards, message_reactions, message_text, timezone('UTC', exported_at) AS exported_at
FROM (SELECT *, row_number() OVER (PARTITION BY chat, message_datetime, message_text
                                   ORDER BY exported_at, message_id, message_sender NULLS FIRST,
                                            message_reply_id NULLS FIRST, message_views NULLS FIRST,
                                            message_forwards NULLS FIRST, message_reactions NULLS FIRST) AS rn
      FROM messages WHERE message_datetime IS NOT NULL)
WHERE rn = 1
"""


def telegram_resume_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each chat's next export starts: newest stored message time, null for an unseen chat."""
    t = tables(spark, base_dir)
    return resume_points(t.messages, t.chat_regions)


def resume_points(messages: DataFrame, known_chats: DataFrame) -> DataFrame:
    chats = messages.select("chat").union(known_chats.select("chat")).distinct()
    stats = messages.groupBy("chat").agg(
        F.max("message_datetime").alias("resume_from"), F.count("*").alias("message_count")
    )
    return chats.join(stats, "chat", "left").select(
        "chat", "resume_from", F.coalesce("message_count", F.lit(0)).cast("bigint").alias("message_count")
    )


TELEGRAM_RESUME_POINTS_SQL = """
WITH c AS (SELECT chat FROM messages UNION SELECT chat FROM chat_regions),
     s AS (SELECT chat, max(message_datetime) AS r, count(*) AS n FROM messages GROUP BY chat)
SELECT c.chat, timezone('UTC', s.r) AS resume_from, CAST(coalesce(s.n, 0) AS BIGINT) AS message_count
FROM c LEFT JOIN s USING (chat)
"""


def length_band(spark: SparkSession, base_dir: str, lo: int = 100, hi: int = 2500) -> DataFrame:
    """Messages whose raw text has ``lo`` to ``hi`` characters, both inclusive."""
    m = tables(spark, base_dir).messages
    return FL.length_band(m, "message_text", lo, hi).select("chat", "message_id", "message_text")


LENGTH_BAND_SQL = """
SELECT chat, message_id, message_text FROM messages
WHERE message_text IS NOT NULL AND length(message_text) BETWEEN 100 AND 2500
"""


def relevance_filter(spark: SparkSession, base_dir: str, ignore_case: bool = True) -> DataFrame:
    """Messages mentioning any of the relevance terms."""
    m = tables(spark, base_dir).messages
    return FL.relevant(m, "message_text", vocab.RELEVANCE_TERMS, ignore_case).select("chat", "message_id", "message_text")


RELEVANCE_FILTER_SQL = (
    "SELECT chat, message_id, message_text FROM messages WHERE message_text IS NOT NULL AND ("
    + " OR ".join(f"contains(lower(message_text), '{t}')" for t in vocab.RELEVANCE_TERMS)
    + ")"
)


def dedupe_messages(spark: SparkSession, base_dir: str, keys: list[str] | None = None) -> DataFrame:
    """First row per key (default text, sender and chat) by export time, then message id."""
    keys = keys or ["message_text", "message_sender", "chat"]
    m = tables(spark, base_dir).messages
    rest = [c for c in m.columns if c not in keys and c not in ("exported_at", "message_id")]
    order = [F.col("exported_at").asc(), F.col("message_id").asc()] + [F.col(c).asc_nulls_first() for c in rest]
    return dedupe(m, keys, order).select("chat", "message_id", "message_sender", "message_text", "exported_at")


DEDUPE_MESSAGES_SQL = """
SELECT chat, message_id, message_sender, message_text, timezone('UTC', exported_at) AS exported_at
FROM (SELECT *, row_number() OVER (PARTITION BY message_text, message_sender, chat
        ORDER BY exported_at, message_id, message_reply_id NULLS FIRST, message_datetime NULLS FIRST,
                 message_views NULLS FIRST, message_forwards NULLS FIRST, message_reactions NULLS FIRST) AS rn
      FROM messages)
WHERE rn = 1
"""


def sample_messages(spark: SparkSession, base_dir: str, n: int = 100_000, seed: int = 42) -> DataFrame:
    """A seeded uniform sample of ``min(n, rows)`` messages over 100 characters."""
    m = tables(spark, base_dir).messages.where(F.char_length("message_text") > 100)
    return FL.sample_rows(m.select("chat", "message_id", "exported_at", "message_text"), n, seed)


def assign_shards(spark: SparkSession, base_dir: str, k: int = 4, seed: int = 42) -> DataFrame:
    """Every message row in exactly one of ``k`` near-equal shards."""
    m = tables(spark, base_dir).messages
    return FL.assign_shards(m, k, seed).select("chat", "message_id", "exported_at", "shard")


def stopword_removal(spark: SparkSession, base_dir: str, extra: bool = False) -> DataFrame:
    """Message text without the corpus languages' stopwords (and country names with ``extra``)."""
    t = tables(spark, base_dir)
    langs = vocab.CORPUS_LANGS + (["country"] if extra else [])
    words = stoplist_words(t.stopwords, langs)
    m = t.messages.where(F.col("message_text").isNotNull())
    return m.select("chat", "message_id", T.remove_stopwords("message_text", words).alias("text"))


STOPWORD_REMOVAL_SQL = f"""
WITH s AS (SELECT list(word) AS sw FROM stopwords WHERE lang IN ('de', 'fr', 'it', 'en', 'ru', 'uk'))
SELECT chat, message_id,
       array_to_string(list_filter(regexp_split_to_array(message_text, '{WS_SQL}+'),
                                   lambda x: x <> '' AND NOT list_contains(sw, x)), ' ') AS text
FROM messages, s WHERE message_text IS NOT NULL
"""


def text_chunks(spark: SparkSession, base_dir: str, size: int = 400, threshold: int = 512) -> DataFrame:
    """Texts over ``threshold`` characters cut into ``size``-character chunks; shorter ones whole."""
    m = tables(spark, base_dir).messages.where(F.col("message_text").isNotNull() & (F.col("message_text") != ""))
    return chunk_text(m.select("chat", "message_id", "exported_at", "message_text"), "message_text", size, threshold)


TEXT_CHUNKS_SQL = """
WITH m AS (
  SELECT chat, message_id, timezone('UTC', exported_at) AS exported_at, message_text AS t,
         CASE WHEN length(message_text) > 512 THEN 400 ELSE length(message_text) END AS sz,
         CASE WHEN length(message_text) > 512 THEN CAST(ceil(length(message_text) / 400.0) AS INTEGER) ELSE 1 END AS n
  FROM messages WHERE message_text IS NOT NULL AND message_text <> '')
SELECT chat, message_id, exported_at, CAST(i AS INTEGER) AS chunk_no, substring(t, i * sz + 1, sz) AS chunk
FROM m, LATERAL (SELECT unnest(range(0, n)) AS i)
"""

SEARCH_GROUPS = [["ukraine", "ukrainer", "#ukraine"], ["wohnung", "housing", "host family"]]
MATCH_QUERIES = {
    "housing": [["wohnung", "housing", "logement", "alloggio"]],
    "asylum": [["asyl", "asylum", "asile", "asilo"]],
}


def keyword_search(
    spark: SparkSession,
    base_dir: str,
    groups: list[list[str]] = SEARCH_GROUPS,
    start: str | None = "2022-03-01",
    end: str | None = "2022-09-01",
    id_range: tuple[int | None, int | None] = (None, None),
) -> DataFrame:
    """Current messages matching every group of alternative words, hashtags or phrases."""
    m = current(spark, base_dir).where(F.col("message_text").isNotNull())
    hits = search_keywords(m, "message_text", groups, ts="message_datetime", start=start, end=end,
                           id_col="message_id", id_range=id_range)
    return hits.select("chat", "message_id", "message_datetime")


def _padded_tokens_sql(col: str) -> str:
    return (
        f"(' ' || array_to_string(list_filter(regexp_split_to_array(lower({col}), '[^\\p{{L}}\\p{{N}}#_]+'), "
        f"lambda x: x <> ''), ' ') || ' ')"
    )


def _group_sql(p: str, group: list[str]) -> str:
    return "(" + " OR ".join(f"contains({p}, ' {t} ')" for t in group) + ")"


KEYWORD_SEARCH_SQL = with_sql(CURRENT_CTE) + f"""
SELECT chat, message_id, timezone('UTC', message_datetime) AS message_datetime FROM (
  SELECT *, {_padded_tokens_sql('message_text')} AS p FROM cur WHERE message_text IS NOT NULL)
WHERE message_datetime >= TIMESTAMPTZ '2022-03-01 00:00:00+00' AND message_datetime < TIMESTAMPTZ '2022-09-01 00:00:00+00'
  AND {' AND '.join(_group_sql('p', g) for g in SEARCH_GROUPS)}
"""


def match_counts(spark: SparkSession, base_dir: str, queries: dict = MATCH_QUERIES, granularity: str = "day") -> DataFrame:
    """Matching current messages per search query and UTC time bucket."""
    m = current(spark, base_dir).where(F.col("message_text").isNotNull())
    return count_matches(m, "message_text", "message_datetime", queries, granularity)


MATCH_COUNTS_SQL = with_sql(CURRENT_CTE) + f"""
, p AS (SELECT *, {_padded_tokens_sql('message_text')} AS p FROM cur
        WHERE message_text IS NOT NULL AND message_datetime IS NOT NULL)
SELECT q AS query, bucket_start, count(*) AS tweet_count FROM (
  SELECT 'housing' AS q, date_trunc('day', timezone('UTC', message_datetime)) AS bucket_start FROM p
  WHERE {_group_sql('p', MATCH_QUERIES['housing'][0])}
  UNION ALL
  SELECT 'asylum' AS q, date_trunc('day', timezone('UTC', message_datetime)) AS bucket_start FROM p
  WHERE {_group_sql('p', MATCH_QUERIES['asylum'][0])})
GROUP BY 1, 2
"""


def regional_subset(spark: SparkSession, base_dir: str, channels: list[str] = ["hilfe_bern_aktuell"],
                    pattern: str = "bern") -> DataFrame:
    """Current messages about one city: from its local chats or naming it, each once."""
    m = current(spark, base_dir)
    return R.regional_subset(m, "chat", "message_text", channels, pattern).select("chat", "message_id", "via")


REGIONAL_SUBSET_SQL = with_sql(CURRENT_CTE) + """
SELECT chat, message_id,
       CASE WHEN chat IN ('hilfe_bern_aktuell') AND coalesce(contains(lower(message_text), 'bern'), false) THEN 'both'
            WHEN chat IN ('hilfe_bern_aktuell') THEN 'chat' ELSE 'text' END AS via
FROM cur WHERE chat IN ('hilfe_bern_aktuell') OR coalesce(contains(lower(message_text), 'bern'), false)
"""


def hot_chat(current_df: DataFrame) -> DataFrame:
    """The chat with most current messages (ties to the smaller name), as a one-row table."""
    counts = current_df.groupBy("chat").agg(F.count("*").alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("chat").asc()).limit(1).select("chat")


def replies_to(spark: SparkSession, base_dir: str, month_start: str = "2022-03-01", month_end: str = "2022-04-01") -> DataFrame:
    """Replies to the hot chat's messages of one month, as ``(reply, parent)`` rows."""
    cur = current(spark, base_dir)
    hot = hot_chat(cur)
    parents = cur.join(F.broadcast(hot), "chat", "left_semi").where(
        (F.col("message_datetime") >= F.lit(month_start).cast("timestamp"))
        & (F.col("message_datetime") < F.lit(month_end).cast("timestamp"))
    )
    pairs = L.replies_to(cur, parents)
    return pairs.select("chat", "message_id", "parent_id", "message_sender")


REPLIES_TO_SQL = with_sql(CURRENT_CTE) + """
, hot AS (SELECT chat FROM cur GROUP BY chat ORDER BY count(*) DESC, chat ASC LIMIT 1)
, par AS (SELECT DISTINCT chat, message_id FROM cur WHERE chat IN (SELECT chat FROM hot)
          AND message_datetime >= TIMESTAMPTZ '2022-03-01 00:00:00+00' AND message_datetime < TIMESTAMPTZ '2022-04-01 00:00:00+00')
SELECT r.chat, r.message_id, par.message_id AS parent_id, r.message_sender
FROM cur r JOIN par ON r.chat = par.chat AND r.message_reply_id = par.message_id
"""


def compare_volume(spark: SparkSession, base_dir: str, stems: list[str] = vocab.SUBSET_STEMS) -> DataFrame:
    """Weekly counts of all current messages and of the refugee subset, weeks present in both."""
    cur = current(spark, base_dir).where(F.col("message_datetime").isNotNull())
    subset = cur.where(F.coalesce(T.mentions_any("message_text", stems), F.lit(False)))
    return A.compare_volume(cur, subset, "message_datetime").select("iso_year", "iso_week", "all_count", "subset_count")


COMPARE_VOLUME_SQL = with_sql(CURRENT_CTE) + """
, w AS (SELECT CAST(isoyear(timezone('UTC', message_datetime)) AS INTEGER) AS iso_year,
               CAST(week(timezone('UTC', message_datetime)) AS INTEGER) AS iso_week,
               coalesce(contains(lower(message_text), 'ukrain') OR contains(lower(message_text), 'flücht')
                        OR contains(lower(message_text), 'asyl'), false) AS hit
        FROM cur WHERE message_datetime IS NOT NULL)
SELECT iso_year, iso_week, count(*) AS all_count, count(*) FILTER (WHERE hit) AS subset_count
FROM w GROUP BY 1, 2 HAVING count(*) FILTER (WHERE hit) > 0
"""


def attach_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country and state of every current message through its chat."""
    t = tables(spark, base_dir)
    cur = current(spark, base_dir).select("chat", "message_id")
    return L.attach_region(cur, t.chat_regions).select("chat", "message_id", "country", "state")


ATTACH_REGION_SQL = with_sql(CURRENT_CTE) + """
SELECT cur.chat, cur.message_id, r.country,
       CASE WHEN r.state = 'general' THEN 'all Cantons' ELSE r.state END AS state
FROM cur LEFT JOIN chat_regions r ON cur.chat = r.chat
"""


def gazetteer_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Region of the first gazetteer place, by rank, occurring in each current message."""
    t = tables(spark, base_dir)
    cur = current(spark, base_dir).where(F.col("message_text").isNotNull()).select("chat", "message_id", "message_text")
    return L.gazetteer_region(cur, "message_text", t.gazetteer).select("chat", "message_id", "region", "matched_place")


GAZETTEER_REGION_SQL = with_sql(CURRENT_CTE) + """
, hits AS (SELECT cur.chat, cur.message_id, arg_min(g.region, g.rank) AS region, arg_min(g.place, g.rank) AS place
           FROM cur JOIN gazetteer g ON contains(cur.message_text, g.place)
           WHERE cur.message_text IS NOT NULL GROUP BY 1, 2)
SELECT cur.chat, cur.message_id, coalesce(h.region, 'general') AS region, h.place AS matched_place
FROM cur LEFT JOIN hits h ON cur.chat = h.chat AND cur.message_id = h.message_id
WHERE cur.message_text IS NOT NULL
"""


def word_frequencies(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent chat words after deleting links and stopwords of every language."""
    t = tables(spark, base_dir)
    docs = t.messages.where(F.col("message_text").isNotNull()).select("chat", "message_text").distinct()
    return A.word_frequencies(docs, "message_text", t.stopwords, k)


WORD_FREQUENCIES_SQL = """
WITH d AS (SELECT DISTINCT chat, message_text FROM messages WHERE message_text IS NOT NULL),
     w AS (SELECT unnest(regexp_extract_all(lower(regexp_replace(message_text, 'http[^\\s\\p{Z}\\x0b\\x1c-\\x1f\\x85]+', '', 'g')),
                                            '[\\p{L}\\p{N}]+')) AS word FROM d),
     c AS (SELECT word, count(*) AS count FROM w WHERE length(word) >= 2
           AND word NOT IN (SELECT lower(word) FROM stopwords) GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word ASC) AS INTEGER) AS rank, word, count
FROM c ORDER BY count DESC, word ASC LIMIT 100
"""


def reply_edges(current_df: DataFrame) -> DataFrame:
    """Undirected reply edges between a message and its parent, when the parent exists."""
    child = current_df.where(F.col("message_reply_id").isNotNull()).select(
        "chat", F.col("message_reply_id").alias("parent"), K.message_key("chat", "message_id").alias("src")
    )
    parent = current_df.select("chat", F.col("message_id").alias("parent")).distinct()
    linked = child.join(parent, ["chat", "parent"], "left_semi")
    return linked.select("src", K.message_key("chat", "parent").alias("dst"))


def vertex_degrees(spark: SparkSession, base_dir: str, scale: float = 1.0) -> DataFrame:
    """Distinct neighbours of every message in the reply graph."""
    return degrees(reply_edges(current(spark, base_dir)), scale)


VERTEX_DEGREES_SQL = with_sql(CURRENT_CTE) + """
, e AS (SELECT c.chat || '_' || c.message_id AS a, c.chat || '_' || c.message_reply_id AS b
        FROM cur c WHERE c.message_reply_id IS NOT NULL
          AND EXISTS (SELECT 1 FROM cur p WHERE p.chat = c.chat AND p.message_id = c.message_reply_id)),
     s AS (SELECT a AS id, b AS nb FROM e WHERE a <> b UNION SELECT b, a FROM e WHERE a <> b)
SELECT id, count(*) AS degree, count(*) * 1.0 AS scaled FROM s GROUP BY id
"""


def sentence_split(spark: SparkSession, base_dir: str, min_chars: int = 500) -> DataFrame:
    """One row per sentence of every current message longer than ``min_chars`` characters."""
    cur = current(spark, base_dir).select("chat", "message_id", "message_text")
    return split_sentences(cur, "message_text", min_chars)
