"""Chat jobs against their SQL statements, on the regular tables and on the odd copy (nulls, repeats)."""

import pytest

from mediascope.plans import chats
from tests.oracle import assert_same

CASES = [
    ("telegram_clean", chats.telegram_clean, chats.TELEGRAM_CLEAN_SQL),
    ("telegram_ingest_merge", chats.telegram_ingest_merge, chats.TELEGRAM_INGEST_MERGE_SQL),
    ("telegram_resume_points", chats.telegram_resume_points, chats.TELEGRAM_RESUME_POINTS_SQL),
    ("length_band", chats.length_band, chats.LENGTH_BAND_SQL),
    ("relevance_filter", chats.relevance_filter, chats.RELEVANCE_FILTER_SQL),
    ("dedupe_messages", chats.dedupe_messages, chats.DEDUPE_MESSAGES_SQL),
    ("stopword_removal", chats.stopword_removal, chats.STOPWORD_REMOVAL_SQL),
    ("text_chunks", chats.text_chunks, chats.TEXT_CHUNKS_SQL),
    ("keyword_search", chats.keyword_search, chats.KEYWORD_SEARCH_SQL),
    ("match_counts", chats.match_counts, chats.MATCH_COUNTS_SQL),
    ("regional_subset", chats.regional_subset, chats.REGIONAL_SUBSET_SQL),
    ("replies_to", chats.replies_to, chats.REPLIES_TO_SQL),
    ("compare_volume", chats.compare_volume, chats.COMPARE_VOLUME_SQL),
    ("attach_region", chats.attach_region, chats.ATTACH_REGION_SQL),
    ("gazetteer_region", chats.gazetteer_region, chats.GAZETTEER_REGION_SQL),
    ("word_frequencies", chats.word_frequencies, chats.WORD_FREQUENCIES_SQL),
    ("vertex_degrees", chats.vertex_degrees, chats.VERTEX_DEGREES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, name, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), sql, base)
