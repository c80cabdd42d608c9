"""Lookups and joins: topic names, regions, gazetteer places, article bodies, replies.

Lookup tables (labels, chat regions, gazetteers) are small and fixed, but their
size is checked before they are broadcast: ``bounded_broadcast`` counts the
rows and only hints a broadcast under the bound. Beyond it the join is left to
the planner, which picks a sort-merge join and lets AQE split skewed keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediascope.functions import keys as K
from mediascope.operators.inference import text_key

BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


class DuplicateKeyError(ValueError):
    """A lookup lists the same key twice with possibly different values."""


def unique_lookup(lookup: DataFrame, keys: list[str]) -> DataFrame:
    """Fail when ``keys`` repeat in ``lookup``; otherwise return it unchanged.

    The check is an aggregate over the lookup only, so it costs nothing on the
    fact table.
    """
    dupes = lookup.groupBy(*keys).count().where(F.col("count") > 1).limit(5).collect()
    if dupes:
        shown = ", ".join(str(tuple(r[k] for k in keys)) for r in dupes)
        raise DuplicateKeyError(f"lookup lists these keys more than once: {shown}")
    return lookup


def label_topics(df: DataFrame, labels: DataFrame, source: str | None = None, topic: str = "topic",
                 on_missing: str = "null", name: str = "topic_name") -> DataFrame:
    """Attach the curated name of each topic id (many ids may share a name).

    ``labels`` has ``topic`` and ``topic_name`` (and ``source`` when ``source``
    is given). A topic listed twice fails the job. ``on_missing``: ``null``
    keeps unnamed rows with a null name, ``drop`` removes them, ``error`` fails.
    """
    if on_missing not in ("null", "drop", "error"):
        raise ValueError(f"on_missing must be null, drop or error, not {on_missing!r}")
    lk = labels
    if source is not None:
        lk = lk.where(F.col("source") == source)
    lk = unique_lookup(lk.select(F.col("topic").alias(topic), F.col("topic_name").alias(name)), [topic])
    small = bounded_broadcast(lk)
    if on_missing == "drop":
        return df.join(small, topic, "inner")
    out = df.join(small, topic, "left")
    if on_missing == "error":
        missing = out.where(F.col(name).isNull() & F.col(topic).isNotNull()).select(topic).limit(5).collect()
        if missing:
            raise KeyError(f"topics without a name: {[r[topic] for r in missing]}")
    return out


def attach_region(df: DataFrame, regions: DataFrame, key: str = "chat", general_as: str = "all Cantons") -> DataFrame:
    """Attach ``country`` and ``state`` by exact key; a state ``general`` is relabelled ``general_as``."""
    lk = unique_lookup(regions.select(F.col("chat").alias(key), "country", "state"), [key])
    state = F.when(F.col("state") == "general", F.lit(general_as)).otherwise(F.col("state"))
    return df.join(bounded_broadcast(lk), key, "left").withColumn("state", state)


def _letter_groups(text: str, sizes: list[int]) -> Column:
    """All runs of ``sizes`` characters in a text, each once."""
    runs = [F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{size}}}))"), 1) for size in sizes]
    return F.array_distinct(F.concat(*runs))


def gazetteer_region(df: DataFrame, text: str, gazetteer: DataFrame, default: str = "general") -> DataFrame:
    """Region and name of the first place, in ascending ``rank``, that is a substring of ``text``.

    Each place is filed under the rarest group of three letters in it, by the gazetteer itself (shorter places under all
    their letters). A text proposes the places filed under its own letter groups, which are then looked for in full. So a
    text is compared with few places, however many there are. Rows without text or place get ``default`` and null.
    """
    places = gazetteer.where(F.col("place").isNotNull()).select("rank", "place", "region")
    sizes = [r[0] for r in places.select(F.least(F.length("place"), F.lit(3))).distinct().collect()] or [3]
    size = F.least(F.length("place"), F.lit(3))
    groups = [F.when(size == n, _letter_groups("place", [n])) for n in sizes]
    filed = places.select("*", F.explode(F.coalesce(*groups)).alias("group"))
    shared = filed.groupBy("group").agg(F.count("*").alias("n"))
    index = filed.join(shared, "group").groupBy("rank", "place", "region").agg(F.min(F.struct("n", "group"))["group"].alias("group"))
    texts = df.where(F.col(text).isNotNull()).select(*text_key(text), F.col(text).alias("_text"))
    proposed = texts.withColumn("group", F.explode(_letter_groups("_text", sizes))).join(bounded_broadcast(index), "group")
    found = proposed.where(F.contains("_text", "place")).groupBy("_tk1", "_tk2").agg(F.min(F.struct("rank", "place", "region")).alias("_hit"))
    joined = df.withColumns(dict(zip(("_tk1", "_tk2"), text_key(text)))).join(found, ["_tk1", "_tk2"], "left")
    region = F.when(F.col("_hit").isNull(), F.lit(default)).otherwise(F.col("_hit.region"))
    return joined.withColumn("region", region).withColumn("matched_place", F.col("_hit.place")).drop("_tk1", "_tk2", "_hit")


def keep_cleaned(index: DataFrame, articles: DataFrame, key: str = "article_key") -> DataFrame:
    """Index rows whose article survived cleaning (a semi join on the key)."""
    return index.join(articles.select(key), key, "left_semi")


def attach_bodies(index: DataFrame, articles: DataFrame, key: str = "article_key", text: str = "text") -> DataFrame:
    """Left-join each index row to its article text; a miss gets status ``not_found``."""
    bodies = articles.select(key, text)
    out = index.join(bodies, key, "left")
    return out.withColumn("body_status", F.when(F.col(text).isNull(), "not_found").otherwise("ok"))


def replies_to(posts: DataFrame, parents: DataFrame, chat: str = "chat", msg_id: str = "message_id",
               reply_id: str = "message_reply_id") -> DataFrame:
    """Messages replying to one of ``parents``, as ``(reply, parent_id)`` rows.

    An equi-join on the typed key ``(chat, reply_id) = (chat, message_id)``; the
    hot chat's rows spread over partitions because the key includes the id.
    """
    p = parents.select(F.col(chat).alias("_pchat"), F.col(msg_id).alias("parent_id")).distinct()
    r = posts.where(F.col(reply_id).isNotNull())
    joined = r.join(p, (r[chat] == p["_pchat"]) & (r[reply_id] == p["parent_id"]), "inner")
    return joined.drop("_pchat")


def attach_translations(posts: DataFrame, translated: DataFrame, key: str = "doc_id", col: str = "text_en") -> DataFrame:
    """Left-join translations of a subset back by key; untranslated rows stay null."""
    return posts.join(translated.select(key, col), key, "left")


def caption_documents(captions: DataFrame, images: DataFrame, img_id: str = "img_id",
                      caption: str = "img_caption", order: str = "seq") -> DataFrame:
    """Normalise image ids, comma-join captions per image in input order, keep images that exist.

    Ids are compared without directories, extension case or surrounding space,
    and without the caption's number that may follow the file name, as in
    ``7.jpg#2`` or ``7.jpg.1#2``. A row that repeats counts once. One image's
    captions form one group; images themselves are a semi join.
    """
    norm = lambda c: F.lower(F.regexp_extract(F.trim(c), r"([^/\\]+)$", 1))
    file = F.regexp_replace(F.trim(img_id), r"(\.\d+)?#\d+$", "")
    caps = captions.select(norm(file).alias("image_id"), F.col(caption), F.col(order))
    grouped = caps.groupBy("image_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_set(F.struct(order, caption))), lambda s: s[caption]), ",").alias("captions")
    )
    present = images.select(norm(F.col(img_id)).alias("image_id")).distinct()
    return grouped.join(present, "image_id", "inner")


def message_keys(df: DataFrame, chat: str = "chat", msg_id: str = "message_id", reply_id: str = "message_reply_id") -> DataFrame:
    """Add ``unique_id`` and ``reply_key`` (null when there is no reply)."""
    return df.withColumn("unique_id", K.message_key(chat, msg_id)).withColumn("reply_key", K.message_key(chat, reply_id))
