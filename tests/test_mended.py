"""Inputs that once gave wrong results."""

from pyspark.sql import functions as F

from mediascope.operators import inference
from mediascope.operators.filters import filter_members
from mediascope.operators.text_ops import split_sentences
from mediascope.plans.tweets import parse_count_lines


def test_loaders_of_one_factory_keep_their_models(spark):
    def loader_of(value):
        class Model:
            def predict(self, texts):
                return [[value]] * len(texts)

        return lambda: Model()

    texts = spark.createDataFrame([("a",)], "text string")
    assert [texts.select(inference.model_column("text", loader_of(v))["value"][0]).first()[0] for v in (1.0, 2.0)] == [1.0, 2.0]


def test_count_lines_are_whole_json_objects(spark):
    good = '{"data": [{"tweet_count": 3}]}'
    lines = spark.createDataFrame([("q", x) for x in (good, good + " junk", good.replace('"', "'"), "[1]", None)], "query string, line string")
    assert [(r.used, r["count"]) for r in parse_count_lines(lines).collect()] == [(True, 3)] + [(False, None)] * 4


def test_deny_lists_keep_null_rows(spark):
    rows = spark.createDataFrame([("a",), ("b",), (None,)], "x string")
    assert {r.x for r in filter_members(rows, "x", ["a"], keep=False).collect()} == {"b", None}


def test_sentences_end_before_white_space(spark):
    text = "See example.com for 3.5 reasons. \"Really?\" Yes!! No end" + " word" * 3000
    found = split_sentences(spark.createDataFrame([(text,)], "t string"), "t", 10).orderBy("sentence_no").select(F.left("sentence", F.lit(40))).collect()
    assert [r[0] for r in found] == ["See example.com for 3.5 reasons.", '"Really?"', "Yes!!", ("No end" + " word" * 9)[:40]]
