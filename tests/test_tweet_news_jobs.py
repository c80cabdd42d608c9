"""Tweet and news jobs against their SQL statements."""

import pytest

from mediascope.plans import corpus, tweets
from tests.oracle import assert_same


CORPUS_CASES = [
    ("posts_union", corpus.posts_union, corpus.POSTS_UNION_SQL),
    ("topic_corpus", corpus.topic_corpus, corpus.TOPIC_CORPUS_SQL),
    ("corpus_stats", corpus.corpus_stats, corpus.CORPUS_STATS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CORPUS_CASES, ids=[c[0] for c in CORPUS_CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_corpus_job_matches_sql(spark, request, folder, name, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), sql, base)
