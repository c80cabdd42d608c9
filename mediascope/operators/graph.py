"""Graph tables and graph algorithms on edge lists.

A graph is two DataFrames: ``vertices(id, type)`` and ``edges(src, dst,
weight)``. Every algorithm is a loop of joins and aggregates over the edge
list; iterative ones cut their lineage with ``checkpoint()`` into the
session's shared checkpoint folder every round, so a lost executor only
recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediascope.session import checkpoint_dir


def undirected(edges: DataFrame, weight: str | None = "weight") -> DataFrame:
    """Both directions of every edge, self-loops removed."""
    w = F.col(weight) if weight and weight in edges.columns else F.lit(1.0)
    e = edges.select(F.col("src"), F.col("dst"), w.cast("double").alias("weight")).where(F.col("src") != F.col("dst"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))


def degrees(edges: DataFrame, scale: float = 1.0) -> DataFrame:
    """Distinct neighbours per vertex (parallel edges once, self-loops ignored), and the degree times ``scale``."""
    pairs = undirected(edges.select("src", "dst"), None).select("src", "dst").distinct()
    deg = pairs.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("degree"))
    return deg.withColumn("scaled", F.col("degree") * F.lit(float(scale)))


def contributor_graph(posts: DataFrame, contributors: DataFrame, sender: str, topic: str, msg_key) -> tuple[DataFrame, DataFrame]:
    """Vertices and edges linking each contributor to their non-outlier messages.

    A contributor vertex has type ``contributor``; a message vertex has its topic
    as type. ``contributors`` is a small table of sender ids (top-k per topic),
    joined with a semi join.
    """
    people = contributors.select(F.col(sender)).distinct()
    own = posts.where(~F.col(topic).eqNullSafe(-1) & F.col(topic).isNotNull()).join(people, sender, "left_semi")
    msg = own.select(
        F.col(sender).cast("string").alias("src"), msg_key.alias("dst"), F.col(topic).cast("string").alias("type")
    )
    v_people = people.select(F.col(sender).cast("string").alias("id"), F.lit("contributor").alias("type"))
    v_msgs = msg.select(F.col("dst").alias("id"), "type").distinct()
    edges = msg.select("src", "dst", F.lit(1.0).alias("weight")).distinct()
    return v_people.unionByName(v_msgs), edges


def graph_table(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Vertices and edges as one table with ``kind`` = ``vertex`` or ``edge``."""
    v = vertices.select(F.lit("vertex").alias("kind"), "id", "type", F.lit(None).cast("string").alias("src"),
                        F.lit(None).cast("string").alias("dst"), F.lit(None).cast("double").alias("weight"))
    e = edges.select(F.lit("edge").alias("kind"), F.lit(None).cast("string").alias("id"), F.lit(None).cast("string").alias("type"),
                     F.col("src").cast("string"), F.col("dst").cast("string"), F.col("weight").cast("double"))
    return v.unionByName(e)


def sender_topic_edges(posts: DataFrame, sender: str, topic: str) -> DataFrame:
    """One edge per ``(sender, topic)`` with posts, weighted by the post count."""
    return (
        posts.where(F.col(sender).isNotNull())
        .groupBy(F.col(sender).alias("src"), F.col(topic).alias("dst"))
        .agg(F.count("*").cast("double").alias("weight"))
    )


def community_edges(edges: DataFrame, membership: DataFrame) -> DataFrame:
    """Edge counts and weights per unordered community pair; ``a = b`` is a community's own subgraph."""
    m = membership.select(F.col("id"), F.col("community"))
    ms = m.select(F.col("id").alias("src"), F.col("community").alias("ca"))
    md = m.select(F.col("id").alias("dst"), F.col("community").alias("cb"))
    w = F.col("weight") if "weight" in edges.columns else F.lit(1.0)
    e = edges.select("src", "dst", w.cast("double").alias("weight")).join(ms, "src").join(md, "dst")
    return e.groupBy(F.least("ca", "cb").alias("a"), F.greatest("ca", "cb").alias("b")).agg(
        F.count("*").alias("edges"), F.sum("weight").alias("weight")
    )


def modularity(edges: DataFrame, membership: DataFrame) -> float:
    """Newman modularity of a partition of an undirected weighted graph (one small aggregate)."""
    und = undirected(edges)
    m2 = und.agg(F.sum("weight")).first()[0] or 0.0
    if m2 == 0:
        return 0.0
    memb = membership.select("id", "community")
    e = und.join(memb.select(F.col("id").alias("src"), F.col("community").alias("ca")), "src").join(
        memb.select(F.col("id").alias("dst"), F.col("community").alias("cb")), "dst"
    )
    inside = e.where(F.col("ca") == F.col("cb")).agg(F.sum("weight")).first()[0] or 0.0
    tot = und.groupBy("src").agg(F.sum("weight").alias("k")).join(
        memb.select(F.col("id").alias("src"), F.col("community")), "src"
    ).groupBy("community").agg(F.sum("k").alias("t"))
    sq = tot.agg(F.sum(F.col("t") * F.col("t"))).first()[0] or 0.0
    return inside / m2 - sq / (m2 * m2)


def _settle(df: DataFrame) -> DataFrame:
    """Cache, then checkpoint: the checkpoint write reads the cache instead of recomputing the round."""
    df = df.persist()
    out = df.checkpoint()
    df.unpersist()
    return out


def _local_moves(graph: DataFrame, memb: DataFrame, k: DataFrame, m2: float, rounds: int) -> tuple[DataFrame, bool]:
    """Louvain's moving phase, all vertices at once; returns the membership and whether any vertex moved.

    The gain of putting vertex ``i`` into community ``C`` is ``w(i, C) - k_i *
    tot(C) / 2m``, compared with staying, ``w(i, own minus i) - k_i * (tot(own)
    - k_i) / 2m``. Equal gains go to the smallest community label. Moves are
    simultaneous, so two singletons could swap forever; a singleton may
    therefore only join another singleton whose label is smaller (the
    minimum-label rule of parallel Louvain). Every round is one checkpointed
    membership table and one count of its moved rows.
    """
    any_move = False
    for _ in range(rounds):
        with_k = memb.join(k, "id")
        tot = with_k.groupBy("community").agg(F.sum("k").alias("tot"), F.count("*").alias("size"))
        own = with_k.select("id", F.col("community").alias("own"), "k").join(
            tot.select(F.col("community").alias("own"), F.col("tot").alias("own_tot"), F.col("size").alias("own_size")), "own"
        )
        w_ic = (
            graph.join(memb.select(F.col("id").alias("dst"), "community"), "dst")
            .groupBy(F.col("src").alias("id"), "community").agg(F.sum("weight").alias("w_ic"))
        )
        cand = w_ic.join(own, "id")
        stay = cand.where(F.col("community") == F.col("own")).select("id", F.col("w_ic").alias("w_own"))
        gain = F.col("w_ic") - F.col("k") * F.col("tot") / F.lit(m2)
        allowed = (F.col("own_size") > 1) | (F.col("size") > 1) | (F.col("community") < F.col("own"))
        best = (
            cand.where(F.col("community") != F.col("own")).join(tot, "community")
            .where(allowed)
            .groupBy("id").agg(F.min_by("community", F.struct((-gain).alias("g"), F.col("community"))).alias("best"),
                               F.max(gain).alias("best_gain"))
        )
        stay_gain = F.coalesce("w_own", F.lit(0.0)) - F.col("k") * (F.col("own_tot") - F.col("k")) / F.lit(m2)
        moves = (
            best.join(own, "id").join(stay, "id", "left")
            .where(F.col("best_gain") > stay_gain + F.lit(1e-12))
            .select("id", F.col("best").alias("new"))
        )
        nxt = _settle(
            memb.join(moves, "id", "left").select(
                "id", F.coalesce("new", "community").alias("community"), F.col("new").isNotNull().alias("moved")
            )
        )
        moved = nxt.where("moved").count()
        memb = nxt.select("id", "community")
        if moved == 0:
            break
        any_move = True
    return memb, any_move


def communities(edges: DataFrame, levels: int = 8, rounds: int = 10) -> DataFrame:
    """Modularity communities by the Louvain method (Blondel et al. 2008), as ``(id, community)``.

    Each level runs the moving phase on the current graph, then contracts every
    community to one vertex (edge weights summed, inner edges become
    self-weight) and repeats on the smaller graph until no vertex moves. Every
    vertex with an edge gets exactly one label; labels are vertex ids of the
    original graph. The loop keeps topic-sized state on the driver only: two
    numbers per round.
    """
    checkpoint_dir(edges.sparkSession)
    base = edges.select(F.col("src").cast("string"), F.col("dst").cast("string"),
                        (F.col("weight") if "weight" in edges.columns else F.lit(1.0)).cast("double").alias("weight"))
    und = _settle(undirected(base).groupBy("src", "dst").agg(F.sum("weight").alias("weight")))
    m2 = und.agg(F.sum("weight")).first()[0] or 0.0
    assignment = _settle(und.select(F.col("src").alias("id")).distinct().select("id", F.col("id").alias("community")))
    if m2 == 0:
        return assignment
    graph = und
    self_w = assignment.select("id", F.lit(0.0).alias("self"))
    for _ in range(levels):
        strength = graph.groupBy(F.col("src").alias("id")).agg(F.sum("weight").alias("k"))
        k = _settle(
            self_w.join(strength, "id", "left")
            .select("id", (F.coalesce("k", F.lit(0.0)) + F.col("self")).alias("k"))
        )
        memb = k.select("id", F.col("id").alias("community"))
        memb, changed = _local_moves(graph, memb, k, m2, rounds)
        if not changed:
            break
        assignment = _settle(
            assignment.join(memb.select(F.col("id").alias("community"), F.col("community").alias("c2")), "community", "left")
            .select("id", F.coalesce("c2", "community").alias("community"))
        )
        ms = memb.select(F.col("id").alias("src"), F.col("community").alias("cs"))
        md = memb.select(F.col("id").alias("dst"), F.col("community").alias("cd"))
        contracted = graph.join(ms, "src").join(md, "dst").groupBy("cs", "cd").agg(F.sum("weight").alias("weight"))
        inner = contracted.where(F.col("cs") == F.col("cd")).select(F.col("cs").alias("id"), F.col("weight").alias("inner"))
        self_w = _settle(
            self_w.join(memb, "id").groupBy(F.col("community").alias("id")).agg(F.sum("self").alias("self"))
            .join(inner, "id", "left").select("id", (F.col("self") + F.coalesce("inner", F.lit(0.0))).alias("self"))
        )
        graph = _settle(contracted.where(F.col("cs") != F.col("cd")).select(
            F.col("cs").alias("src"), F.col("cd").alias("dst"), "weight"
        ))
        if graph.limit(1).count() == 0:
            break
    return assignment


def summarize_graph(vertices: DataFrame, edges: DataFrame, attrs: list[str], edge_type: str = "type",
                    max_rounds: int = 10) -> DataFrame:
    """SNAP-style grouping (Tian, Hankins and Patel 2008): ``(id, group)``.

    Vertices start grouped by their attributes. Each round, a vertex's
    signature is its group plus, per edge type, the sorted set of groups it
    links to; vertices with equal signatures share a group. Rounds repeat until
    the number of groups stops growing. Group ids are hashes of signatures.
    """
    checkpoint_dir(vertices.sparkSession)
    et = F.col(edge_type) if edge_type in edges.columns else F.lit("")
    e = edges.select(F.col("src").cast("string"), F.col("dst").cast("string"), et.cast("string").alias("etype"))
    e = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "etype")).distinct().checkpoint()
    groups = vertices.select(F.col("id").cast("string"), F.xxhash64(*[F.col(a) for a in attrs]).alias("grp")).checkpoint()
    n = groups.select("grp").distinct().count()
    for _ in range(max_rounds):
        nb = e.join(groups.select(F.col("id").alias("dst"), F.col("grp").alias("ngrp")), "dst")
        per_type = nb.groupBy(F.col("src").alias("id"), "etype").agg(F.array_sort(F.collect_set("ngrp")).alias("gs"))
        sig = per_type.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("etype", "gs"))).alias("sig"))
        new = groups.join(sig, "id", "left").select("id", F.xxhash64("grp", F.to_json(F.coalesce("sig", F.array()))).alias("grp")).checkpoint()
        n_new = new.select("grp").distinct().count()
        groups = new
        if n_new <= n:
            break
        n = n_new
    return groups.select("id", F.col("grp").cast("string").alias("group"))
