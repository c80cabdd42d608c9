import random
import re
from collections import Counter

from tests.llm.texts import mixed_texts

from mediascope.llm.quality import judge_quality


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    seen = Counter(zip(words, words[1:], words[2:]))
    covered = {k for i in range(len(words) - 2) if seen[tuple(words[i : i + 3])] > 1 for k in range(i, i + 3)}
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered), failed


def test_counts_equal_a_plain_reading(spark):
    texts = [*mixed_texts(11), "a\na\n\n \na \n b c <x> & y\n", "x y z x y z", "o o o o o o", "a b c d a b c", "  x y \x0b\f\r z", "#" * 3000]
    rows = [(None if i == 4 else i // 2, t, None if i % 9 == 1 else "en", None if i % 5 == 1 else "s", 7) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words int")
    found = judge_quality(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in found) == Counter(
        (r[0], *counts(r[1])) for r in rows)
    assert not any(r.kept and r.base_failed for r in found)


def test_thresholds_follow_language_and_source(spark):
    rng = random.Random(1)

    def text(length, mark="", n=80):
        return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(length - 2, length + 2))) + mark for _ in range(n))

    rows = [("short", "s1", text(4), True) for _ in range(600)] + [("long", "s1", text(12), True) for _ in range(600)]
    rows += [("short", "s1", text(12), False) for _ in range(20)] + [("long", "s1", text(4), False) for _ in range(20)]
    # junk makes up a third of one source, and code with symbols is usual in another
    rows += [("short", "dirty", text(4), True) for _ in range(700)] + [("short", "dirty", text(4, "%%"), False) for _ in range(350)]
    rows += [("short", "code", text(4, "&"), True) for _ in range(600)]
    rows += [("short", "rare", text(4), True), ("short", "rare", text(4, "%%"), False)]
    docs = spark.createDataFrame([(i, t, lang, source) for i, (lang, source, t, _) in enumerate(rows)], "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r.kept for r in judge_quality(docs).collect()}
    assert [found[i] for i in range(len(rows))] == [r[3] for r in rows]


def test_small_sources_have_thresholds_of_their_own(spark):
    def text(i, marks):
        return " ".join(f"w{i:03}.{k}" + "&" * (k < marks) for k in range(100))

    rows = [("prose", text(i, 0)) for i in range(300)]
    # 0.3 symbols a word are usual for code, whether there are 8 documents or 60
    rows += [(source, text(i, 30)) for source, n in (("code", 8), ("more code", 60)) for i in range(n)]
    rows += [("single", text(0, 90)), ("code", text(9, 90))]
    docs = spark.createDataFrame([(i, t, "en", source) for i, (source, t) in enumerate(rows)], "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r.kept for r in judge_quality(docs).collect()}
    assert [i for i in range(len(rows)) if not found[i]] == [len(rows) - 2, len(rows) - 1]


def test_no_rows(spark):
    assert judge_quality(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).collect() == []
