import random
from collections import Counter

import corpus_pipeline
from tests.llm.texts import words


def test_each_stage_takes_effect(spark, tmp_out):
    rng = random.Random(8)
    passage = words(rng, 30)
    good = {i: words(rng, 120) for i in range(40)}
    # made-up data that belongs to nobody
    good[5] += " mail me@example.com please"
    bad = {100: good[3], 101: good[4] + " more", 102: "too short", 103: "again " * 200, 104: " ".join(w + "###" for w in words(rng, 90).split()), 105: words(rng, 60) + " " + passage, 106: None}
    docs = [(i, t, "en", "web", len(t or "")) for i, t in {**good, **bad}.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_out}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_out}/benchmark.parquet")
    kept, left = spark.read.parquet(f"{tmp_out}/documents.parquet"), []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, kept, tmp_out).write.parquet(f"{tmp_out}/{i}")
        kept = spark.read.parquet(f"{tmp_out}/{i}")
        assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append(sorted(r.doc_id for r in kept.select("doc_id").collect()))
    assert left == [[*good, 100, 101, 105], [*good, 105], [*good], [*good]]
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert texts == good | {5: good[5].replace("me@example.com", "[EMAIL]")}
    packed = corpus_pipeline.run(spark, tmp_out).collect()
    assert Counter(r.doc_id for r in packed) == Counter(list(good))
