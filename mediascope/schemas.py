"""Declared schemas of the raw inputs, in Spark DDL.

Jobs read every input with one of these schemas instead of inferring one, so a
renamed or retyped column fails at the scan rather than deep inside a job, and
the scan only touches the columns a plan needs.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

TWEET = "struct<id:string,text:string,created_at:string,edit_history_tweet_ids:array<string>>"
TWEET_META = "struct<newest_id:string,oldest_id:string,result_count:int,next_token:string>"

DDL = {
    "messages": (
        "chat string, message_id bigint, message_sender bigint, message_reply_id bigint, "
        "message_datetime timestamp, message_views bigint, message_forwards bigint, "
        "message_reactions string, message_text string, exported_at timestamp"
    ),
    "tweet_pages": f"query string, page int, fetched_at timestamp, data array<{TWEET}>, meta {TWEET_META}",
    "count_pages": "query string, line string",
    "news_index": (
        "title string, link string, published string, alpha2_code string, language_code string, "
        "search_term string, date date"
    ),
    "news_pages": "article_key string, url string, fetched_at timestamp, status int, body binary",
    "gdelt_events": (
        "global_event_id bigint, sql_date string, action_geo_country_code string, event_code string, "
        "num_mentions int, source_url string"
    ),
    "search_terms": "country string, lang string, term string",
    "chat_regions": "chat string, country string, state string",
    "topic_labels": "source string, topic int, topic_name string",
    "gazetteer": "rank int, place string, region string",
    "stopwords": "lang string, word string",
    "region_shapes": "country string, state string, geometry string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

MESSAGE_COLUMNS = [
    "chat", "message_id", "message_sender", "message_reply_id", "message_datetime", "message_views",
    "message_forwards", "message_reactions", "message_text", "exported_at",
]

POSTS_DDL = (
    "source string, channel string, message_id bigint, sender_id bigint, reply_to_id bigint, ts timestamp, "
    "text string, views bigint, forwards bigint, reactions string"
)


def schema(name: str) -> StructType:
    """The declared ``StructType`` of input table ``name``."""
    return StructType.fromDDL(DDL[name])
