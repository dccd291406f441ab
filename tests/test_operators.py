"""Operators checked against brute-force versions on small built inputs."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators import graph
from starmart.operators.graph import connected_components, pagerank
from starmart.operators.ids import with_dense_ids
from starmart.operators.joins import balanced_join
from starmart.operators.ordered import value_changes


def test_salted_join_equals_broadcast_join(spark):
    rng = random.Random(1)
    # One hot key holding most left rows, NULL keys, and keys with no match.
    left = [(rng.choice(["hot"] * 8 + ["a", "b", None, "zz"]), i) for i in range(400)]
    right = [("hot", 1), ("hot", 2), ("a", 3), ("b", 4), (None, 5), ("c", 6)]
    l = spark.createDataFrame(left, "k string, i int")
    r = spark.createDataFrame(right, "rk string, v int")
    for how in ("inner", "left", "left_anti", "left_semi"):
        small = Counter(map(tuple, balanced_join(l, r, [("k", "rk")], how).collect()))
        salted = Counter(map(tuple, balanced_join(l, r, [("k", "rk")], how,
                                                  broadcast_bytes=0, salts=4).collect()))
        assert small == salted, how
    inner = balanced_join(l, r, [("k", "rk")], "inner", broadcast_bytes=0, salts=4)
    expected = sum(2 for k, _ in left if k == "hot") + sum(1 for k, _ in left if k in ("a", "b"))
    assert inner.count() == expected


def test_value_changes_match_a_sequential_scan(spark):
    rng = random.Random(2)
    rows = []
    for user in range(5):
        level = "free"
        for ts in sorted(rng.sample(range(0, 50_000), 60)):
            if rng.random() < 0.1:
                level = "paid" if level == "free" else "free"
            rows.append((user, ts, f"f{ts % 3}", ts, level))
            if rng.random() < 0.1:          # an exact repeat of the line
                rows.append((user, ts, f"f{ts % 3}", ts, level))
    df = spark.createDataFrame(rows, "user_id int, ts long, file_path string, line_no long, level string")
    got = value_changes(df, "user_id", ["ts", "file_path", "line_no"], "level",
                        F.floor(F.col("ts") / 1000))
    got = sorted((r.user_id, r.ts, r.previous, r.level) for r in got.collect())
    expected = []
    for user in range(5):
        events = sorted((r for r in rows if r[0] == user), key=lambda r: (r[1], r[2], r[3]))
        for prev, cur in zip(events, events[1:]):
            if prev[4] != cur[4]:
                expected.append((user, cur[1], prev[4], cur[4]))
    assert got == sorted(expected)


def _components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_via = {}
    for node, via in pairs:
        find(node)
        by_via.setdefault(via, []).append(node)
    for nodes in by_via.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    # A long chain (many label hops), a hub name, and lone ids.
    pairs = [(f"AR{i:03d}", f"name{i}") for i in range(30)]
    pairs += [(f"AR{i:03d}", f"name{i + 1}") for i in range(0, 12)]
    pairs += [(f"AR{i:03d}", "hub") for i in range(40, 50)]
    pairs += [(f"AR{rng.randrange(60, 90):03d}", f"x{rng.randrange(15)}") for _ in range(40)]
    df = spark.createDataFrame(pairs, "node string, via string")
    got = {r.node: r.group_id for r in connected_components(df, "node", "via").collect()}
    assert got == _components(pairs)


def test_pagerank_matches_power_iteration(spark):
    rng = random.Random(4)
    n = 12
    edges = Counter((rng.randrange(n), rng.randrange(n)) for _ in range(40))
    edges = {e: w for e, w in edges.items() if e[0] != 11}      # node 11 has no out-edges
    edf = spark.createDataFrame([(a, b, float(w)) for (a, b), w in edges.items()],
                                "src int, dst int, weight double")
    ndf = spark.createDataFrame([(i,) for i in range(n)], "node int")
    got = {r.node: r.rank for r in pagerank(edf, ndf, tolerance=1e-12).collect()}
    m = np.zeros((n, n))
    for (a, b), w in edges.items():
        m[b, a] += w
    out = m.sum(axis=0)
    rank = np.full(n, 1.0 / n)
    for _ in range(500):
        spread = np.where(out > 0, rank / np.where(out > 0, out, 1), 0)
        dangling = rank[out == 0].sum()
        rank = (1 - 0.85) / n + 0.85 * (m @ spread + dangling / n)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for i in range(n):
        assert abs(got[i] - rank[i]) < 1e-9


def test_dense_ids_do_not_depend_on_partitioning(spark):
    base = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("x"))
    for parts in (1, 3, 17):
        ids = with_dense_ids(base.repartition(parts), "rid")
        rows = ids.collect()
        assert sorted(r.rid for r in rows) == list(range(1000))
        assert sorted(r.x for r in rows) == list(range(1000))
    assert sorted(r.rid for r in with_dense_ids(base, "rid", start=50).collect()) == \
        list(range(50, 1050))
    empty = spark.createDataFrame([], T.StructType([T.StructField("x", T.LongType())]))
    assert with_dense_ids(empty, "rid").count() == 0


def test_dense_ids_over_a_shuffled_fact_without_writing(spark):
    from starmart.plans.star import StarFrames
    from starmart.schema import SONGPLAY_TUPLE
    from tests.conftest import data_dir
    fact = StarFrames(spark, data_dir("sf0.01")).songplays
    n = fact.count()
    for partitions, adaptive in (("8", "true"), ("3", "true"), ("5", "false")):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        try:
            ids = with_dense_ids(fact, "rid", order=SONGPLAY_TUPLE).select("rid").collect()
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.set("spark.sql.adaptive.enabled", "true")
        assert sorted(r.rid for r in ids) == list(range(n))


def test_consecutive_pairs_match_a_sequential_scan(spark):
    from starmart.operators.ordered import consecutive_pairs
    rng = random.Random(5)
    rows = []
    for session in range(4):
        for ts in sorted(rng.sample(range(0, 20_000), 80)):
            rows.append((session, ts, rng.randrange(3), f"s{rng.randrange(6)}"))
    df = spark.createDataFrame(rows, "sid int, ts long, item int, node string")
    got = Counter(map(tuple, consecutive_pairs(df, "sid", ["ts", "item"], "node",
                                                F.floor(F.col("ts") / 700)).collect()))
    expected = Counter()
    for session in range(4):
        seq = sorted((r for r in rows if r[0] == session), key=lambda r: (r[1], r[2]))
        for a, b in zip(seq, seq[1:]):
            expected[(a[3], b[3])] += 1
    assert got == expected


def test_a_long_chain_is_one_component(spark):
    links = spark.range(2000).selectExpr("id AS node", "explode(array(id, id + 1)) AS via")
    got = connected_components(links, "node", "via")
    assert got.count() == 2000
    assert [r.group_id for r in got.select("group_id").distinct().collect()] == [0]


def test_hot_keys_are_sought_in_the_rows_given_for_it(spark):
    right = spark.createDataFrame([("a", 1), ("b", 2)], "rk string, v int")
    keys = spark.createDataFrame([("a",), ("b",)], "k string")
    # Any row of the left side that is computed during planning would fail the call.
    left = keys.withColumn("i", F.raise_error(F.lit("computed too early")).cast("int")).withColumn(
        "k", F.concat("k", F.coalesce(F.col("i").cast("string"), F.lit(""))))
    joined = balanced_join(left, right, [("k", "rk")], broadcast_bytes=0, keys_from=keys)
    assert joined.columns == ["k", "i", "rk", "v"]


def test_pagerank_iterates_over_numbers(spark, monkeypatch):
    keep, kept = graph.fix_small, []
    monkeypatch.setattr(graph, "fix_small", lambda df: kept.append(df.dtypes) or keep(df))
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "a", 1.0)], "src string, dst string, weight double")
    ranks = pagerank(edges, spark.createDataFrame([("a",), ("b",)], "node string"))
    assert sorted(r.rank for r in ranks.collect()) == [0.5, 0.5]
    assert kept and not any(kind == "string" for columns in kept for _, kind in columns)
