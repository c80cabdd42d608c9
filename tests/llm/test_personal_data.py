import random
import re
import time
from collections import Counter

from tests.llm.texts import mixed_texts

from mediascope.llm.personal_data import find_personal_data, mask_personal_data, masked

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Made-up data: none of it belongs to anybody.
TEXTS = [
    "Write to a.b+c@mail.example.org. or x@y or @z.de, é@ü.de, q@w.er_t@y.ui a@b.c.@d.e", "from 10.0.0.255 and 1.2.3.256, 1.2.3.4.5.6.7.8.9 007.1.2.3",
    "cards 4111 1111 1111 1111, 4111-1111-1111-1112 and 4111111111111111 4242 4242 4242 4242 1", "call +41 (44) 555-01 23. or +1 23 or +1234567890123456",
    "😀😀 me@example.com 😀 +49 30 5550100", "9" * 5000 + "x" * 5000 + " 1 2" * 500, "+1" + " " * 3000, "a" * 60000, "1.1" * 200, "@" * 300, None, "",
]


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def base(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")), "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]:
                out.append((kind, *m.span()))
    return tuple(out)


def spans(values):
    return tuple((x.kind, x.start, x.end) for x in values)


def test_fixed_patterns_equal_a_plain_search(spark):
    texts = TEXTS + mixed_texts(13, 10) + [" ".join(t for t in TEXTS[:5])] * 2
    rows = [(None if i == 2 else i // 2, t, "x") for i, t in enumerate(texts)]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, base string")).collect()
    assert Counter((r.doc_id, spans(r.base)) for r in found) == Counter((i, base(t)) for i, t, _ in rows)
    assert all(spans(r.spans)[: len(r.base)] == spans(r.base) for r in found)


def test_bootstrapping_finds_identifiers_of_known_form_and_context(spark):
    cards = [n for n in map(str, range(4111111111111111, 4111111111111300)) if luhn(n)]
    known = [f"seen at {a}.{a + 1}.{a + 2}.{a + 3} today" for a in range(10, 18)] + [f"card no {n} was used" for n in cards]
    new = ["card no 4111111111111112 was used", 'account (no "4999888877776666").', "mail no AB12-99-XY now"]
    plain = ["room 20240101 is free", "version 12.345678 is out"]
    rows = list(enumerate(known + new + plain))
    found = {r.doc_id: r for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    other = [[t[a:b] for k, a, b in spans(found[i].spans) if k == "id"] for i, t in rows]
    assert other == [[]] * len(known) + [["4111111111111112"], ["4999888877776666"], ["AB12-99-XY"]] + [[]] * len(plain)


def test_masking(spark):
    rows = [("é a@b.de, 1.2.3.4!", [("email", 2, 8), ("ip", 10, 17)]), ("abcdef", [("card", 1, 4), ("phone", 2, 5)]), ("none", []), ("", [])]
    df = spark.createDataFrame(rows, "text string, spans array<struct<kind:string,start:int,end:int>>")
    assert [r[0] for r in masked(df, "text", "spans").collect()] == ["é [EMAIL], [IP]!", "a[CARD]f", "none", ""]


def test_masking_keeps_clashing_columns_and_long_texts(spark):
    text = "é" * 5000 + " a@b.de " + "x" * 8183 + " 10.1.2.3"
    rows = spark.createDataFrame([(1, text, "k", "b"), (2, None, None, None), (2, "", "k", "o")], "doc_id long, text string, _key string, _b string")
    found = {(r.text, r._key, r._b) for r in mask_personal_data(rows).collect()}
    assert found == {("é" * 5000 + " [EMAIL] " + "x" * 8183 + " [IP]", "k", "b"), (None, None, None), ("", "k", "o")}


def test_long_text_of_identifiers_takes_seconds(spark):
    rng = random.Random(8)
    words = [rng.choice((f"ab{i:07}", f"u{i}@mail.example", f"10.{i % 256}.3.4", "word")) for i in range(80_000)]
    text = " ".join(words)
    start = time.monotonic()
    row = find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert time.monotonic() - start < 60
    assert spans(row.base) == base(text)


def test_no_rows(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []
