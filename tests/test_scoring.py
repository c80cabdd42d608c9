"""Scoring jobs: the batch model runner, the built-in stand-in models and their laws."""

from pyspark.sql import functions as F

from mediascope.operators import inference as INF
from mediascope.operators import lexicon as LX
from mediascope.operators.text_ops import fitting_parts
from mediascope.plans import scoring as S

# Clearly polar sentences, made up for the test, with the polarity they were written with.
POLAR = [
    ("This is wonderful, I love it, thank you!", "positive"),
    ("What a great and beautiful day, I am so happy.", "positive"),
    ("Das ist wunderbar, vielen Dank für die tolle Hilfe!", "positive"),
    ("C'est magnifique, merci beaucoup, je suis très heureux.", "positive"),
    ("È bellissimo, grazie mille, sono molto felice.", "positive"),
    ("Это прекрасно, спасибо, я очень рад.", "positive"),
    ("Це чудово, дякую, я дуже щаслива.", "positive"),
    ("This is terrible and awful, I hate it.", "negative"),
    ("Das ist schrecklich und furchtbar, eine Katastrophe.", "negative"),
    ("C'est horrible, affreux et triste.", "negative"),
    ("È terribile, che schifo, sono arrabbiato.", "negative"),
    ("Это ужасно, плохо и страшно.", "negative"),
    ("Це жахливо і погано.", "negative"),
    ("The train leaves at noon from platform four.", "neutral"),
    ("Der Termin ist am Montag im zweiten Stock.", "neutral"),
]


class FailsOnBoom:
    def predict(self, texts):
        if any("boom" in t for t in texts):
            raise RuntimeError("model failure")
        return [[0.0, 1.0, 0.0] for _ in texts]


def failing_model():
    return FailsOnBoom()


def test_polar_texts_get_their_polarity(spark):
    df = spark.createDataFrame([(i, t, p) for i, (t, p) in enumerate(POLAR)], "id int, text string, planted string")
    rows = S.sentiment_of(df, "text").collect()
    agree = sum(r["sentiment"] == r["planted"] for r in rows)
    assert agree / len(rows) >= 0.8
    for r in rows:
        assert abs(sum(r["probs"]) - 1.0) < 1e-6
        assert r["status"] == "ok"


def test_failed_row_does_not_stop_the_job(spark):
    df = spark.createDataFrame([(1, "fine text"), (2, "boom here"), (3, None), (4, "also fine")], "id int, text string")
    rows = {r["id"]: r for r in INF.classify(df, "text", failing_model, LX.SENTIMENT_LABELS).collect()}
    assert rows[1]["status"] == "ok" and rows[1]["label"] == "neutral"
    assert rows[2]["status"] == "error" and rows[2]["label"] is None
    assert rows[3]["status"] == "error"
    assert rows[4]["status"] == "ok"


def test_identical_texts_share_one_score(spark):
    df = spark.createDataFrame([(i, "so happy and glad" if i % 2 else "awful") for i in range(20)], "id int, text string")
    rows = S.sentiment_of(df, "text").collect()
    by_text = {}
    for r in rows:
        by_text.setdefault(r["text"], set()).add(r["sentiment"])
    assert all(len(v) == 1 for v in by_text.values())


def test_first_label_wins_ties(spark):
    df = spark.createDataFrame([([1.0, 1.0, 0.0],), ([0.0, 2.0, 2.0],)], "s array<double>")
    from mediascope.functions import scores as SC
    got = [r[0] for r in df.select(SC.top_label(SC.softmax("s"), LX.SENTIMENT_LABELS)).collect()]
    assert got == ["negative", "neutral"]


def test_emotion_probabilities(spark, sf001):
    rows = S.emotion_scoring(spark, sf001).limit(200).collect()
    assert rows
    for r in rows:
        assert len(r["probs"]) == 4 and abs(sum(r["probs"]) - 1) < 1e-6
        assert r["emotion"] == LX.EMOTION_LABELS[r["probs"].index(max(r["probs"]))]


def test_long_text_law_matches_whole_text_scoring(spark, sf001):
    long_rows = {(r["chat"], r["message_id"]): r["sentiment"] for r in S.long_text_sentiment(spark, sf001).collect()}
    short = S.sentiment_scoring(spark, sf001).join(
        spark.read.parquet(f"{sf001}/messages.parquet").where(F.char_length("message_text") <= 512).select("chat", "message_id"),
        ["chat", "message_id"], "left_semi").collect()
    assert short
    for r in short:
        assert long_rows[(r["chat"], r["message_id"])] == r["sentiment"]


def test_entity_spans_are_ordered_and_exact():
    # Made-up sentence for the test.
    text = "Am 24 Februar 2022 sprach Präsident Selenskyj mit der UNO in Kyiv und Genève"
    spans = LX.RuleEntityTagger().tag(text)
    types = [s["type"] for s in spans]
    assert "DATE" in types and "LOC" in types and "PER" in types and "ORG" in types
    last = 0
    for s in spans:
        assert text[s["start"]:s["end"]] == s["word"]
        assert s["start"] >= last
        last = s["end"]


def test_entity_job_returns_lists(spark, sf001):
    rows = S.entity_tagging(spark, sf001).collect()
    assert rows and all(isinstance(r["entities"], list) for r in rows)


def test_news_sentiment_statuses(spark, sf001):
    rows = S.news_sentiment_job(spark, sf001).collect()
    assert {r["status"] for r in rows} <= {"ok", "not_found", "error"}
    assert all((r["sentiment"] is None) == (r["status"] != "ok") for r in rows)
    keys = [(r["title"], r["published"]) for r in rows]
    assert len(keys) == len(set(keys))


def test_token_cost_total_is_sum_of_chats(spark, sf001):
    rows = S.token_cost(spark, sf001).collect()
    total = [r for r in rows if r["chat"] is None][0]
    assert total["tokens"] == sum(r["tokens"] for r in rows if r["chat"] is not None)
    assert abs(total["cost"] - total["tokens"] * 0.0002 / 1000) < 1e-12


def test_translation_glossary():
    assert LX.GlossaryTranslator().translate("Hilfe für die Familie") == "Help for the Family"


class ShortTextsOnly:
    def predict(self, texts):
        if any(len(t) >= 40 or "boom" in t for t in texts):
            raise RuntimeError("model failure")
        return [t.strip().upper() for t in texts]


def short_texts_only():
    return ShortTextsOnly()


def test_long_texts_are_translated_in_parts(spark):
    # Made-up texts: short, of several sentences, without sentence ends, one long word, and one with a failing part.
    texts = ["short one.", "The first sentence.  The second one is here!\n\nIs this the third? Yes, 3.5 times.", "no end " * 20 + "x", "y" * 100, "",
             "All is well here. " * 3 + "boom"]
    rows = [(i, t) for i, t in enumerate([*texts, texts[1], None])]
    found = {r.id: (r.text_en, r.status) for r in S.translate(spark.createDataFrame(rows, "id int, text string"), "text", short_texts_only, 40).collect()}
    assert found == {i: (None, "error") if t is None or "boom" in t else (t.upper(), "ok") for i, t in rows}


def test_parts_end_with_sentences(spark):
    text = "The first sentence. The second one is here! Is this the third?"
    parts = spark.createDataFrame([(text,)], "text string").select(fitting_parts("text", 39)).first()[0]
    assert parts == ["The first sentence.", " The second one is here!", " Is this the third?"]
