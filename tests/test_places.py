"""Places found in texts, against trying every place in order."""

import random

import pytest

from mediascope.operators.lookups import gazetteer_region

LETTERS = "abcdeäжß -"


@pytest.mark.parametrize("count", [0, 10, 10_000])
def test_first_place_equals_brute_force(spark, count):
    # Made-up places and texts over few letters, so that many places overlap.
    rng = random.Random(count)
    word = lambda low, high: "".join(rng.choice(LETTERS) for _ in range(rng.randint(low, high)))
    places = [(rank, word(1 if rank % 50 == 7 else 4, 9), f"r{rank % 26}") for rank in rng.sample(range(3 * count), count)]
    texts = [word(0, 60) for _ in range(200)] + [places[i][1] for i in range(min(count, 10))] + [None, "", "x\n" * 30_000 + "y"]
    expected = []
    for text in texts:
        hits = [p for p in places if text is not None and p[1] in text]
        expected.append((text, min(hits)[2] if hits else "general", min(hits)[1] if hits else None))
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    gazetteer = spark.createDataFrame([*places, (10**6, None, "none")], "rank int, place string, region string")
    found = [tuple(r) for r in gazetteer_region(df, "t", gazetteer).select("t", "region", "matched_place").collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
