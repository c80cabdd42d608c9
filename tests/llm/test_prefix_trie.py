import hashlib
import random
import re
from collections import defaultdict

import pytest

from mediascope.llm.prefix_trie import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute_force(conversations):
    """The nodes of {id: [(role, text), ...]} as a set of rows, by looking at every opening."""
    members = defaultdict(list)
    for conv, turns in conversations:
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append((conv, len(turns)))
    own = {}
    for node, convs in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        own[node] = (len(convs) - 1) * words
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    def subtree(node):
        leaves, saved = (0 if children[node] else 1), own[node]
        for child in children[node]:
            more = subtree(child)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves, saved
    rows = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c, n in sorted(convs) if n == len(node))
        parent = min(c for c, _ in members[node[:-1]]) if node else None
        rows.append((min(convs)[0], len(node), parent, len(convs), len(children[node]), *subtree(node), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up(count, seed=3):
    """Random turns with common openings; a third of the conversations are the same."""
    rng = random.Random(seed)
    texts = ["hello there", "", "yes\tplease  do", "no", "а б в"]
    out = []
    for conv in range(count):
        turns = [(rng.choice(["user", "assistant"]), rng.choice(texts)) for _ in range(rng.choice([0, 1, 2, 3, 5, 9]))]
        out.append((conv * 7 % 1000, [("user", "hello there")] * 4 if conv % 3 == 0 else turns))
    return out


@pytest.mark.parametrize("shards", ["1", "8", "60"])
def test_nodes_equal_brute_force(spark, shards):
    conversations = made_up(400)
    df = spark.createDataFrame(conversations, "conv_id long, turns array<struct<role:string,text:string>>")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    try:
        found = prefix_trie(df).select(COLUMNS).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted((tuple(r) for r in found), key=str) == brute_force(conversations)


def test_odd_rows(spark):
    rows = [(5, None, "x"), (None, [("user", "a")], "x"), (3, [(None, None)], "x"), (3, [("", "")], "x"), (-2, [("", ""), ("user", "a b")], "x")]
    df = spark.createDataFrame(rows, "name long, path array<struct<role:string,text:string>>, shard string")
    found = prefix_trie(df, id="name", turns="path").select(COLUMNS).collect()
    assert sorted((tuple(r) for r in found), key=str) == brute_force([(5, []), (3, [("", "")]), (3, [("", "")]), (-2, [("", ""), ("user", "a b")])])
    assert prefix_trie(df.limit(0), id="name", turns="path").count() == 0


def test_one_long_conversation(spark):
    long = [("user", f"turn {i}") for i in range(5000)]
    df = spark.createDataFrame([(1, long), (2, long[:3000])], "conv_id long, turns array<struct<role:string,text:string>>")
    found = prefix_trie(df)
    assert found.count() == 5001
    assert found.where("depth = 0").first()["saved_tokens"] == 6000
