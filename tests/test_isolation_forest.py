"""Isolation forest: worked example, brute-force scoring, sampling invariance,
planted outliers, exact threshold and save/load."""

import math
import random

import pytest
from pyspark.sql import functions as F

from pitchlab.operators import isolation_forest as iforest


def _rows(spark, data, key="reading_id"):
    return spark.createDataFrame([(i, list(map(float, x))) for i, x in enumerate(data)],
                                 f"{key} BIGINT, features ARRAY<DOUBLE>")


def test_worked_example(spark):
    nodes = spark.createDataFrame(
        [(0, 0, 0, 4, 0, 5.0, 1, 2), (0, 1, 1, 1, None, None, None, None),
         (0, 2, 1, 3, None, None, None, None)], iforest.NODE_SCHEMA)
    model = iforest.IsolationForestModel(nodes, 4, iforest.ForestParams(num_trees=1, max_samples=4))
    got = {r.reading_id: r.outlier_score for r in model.score(_rows(spark, [[1.0], [9.0]])).collect()}
    assert math.isclose(got[0], 0.687744, abs_tol=1e-6)
    assert math.isclose(got[1], 0.437660, abs_tol=1e-6)


def test_path_length_constants():
    assert iforest.average_path_length(1) == 0 and iforest.average_path_length(2) == 1
    assert math.isclose(float(iforest.average_path_length(256)), 10.24477, abs_tol=1e-5)


def _walk(nodes, x):
    by_tree = {}
    for n in nodes:
        by_tree.setdefault(n.tree_id, {})[n.node_id] = n
    total = 0.0
    for tree in by_tree.values():
        node = tree[0]
        while node.feature is not None:
            node = tree[node.left] if x[node.feature] < node.split else tree[node.right]
        total += node.depth + float(iforest.average_path_length(node.size))
    return total / len(by_tree)


@pytest.fixture(scope="module")
def blobs(spark):
    rng = random.Random(11)
    normal = [[rng.gauss(10, 1) for _ in range(4)] for _ in range(1500)]
    planted = [[rng.gauss(30, 1) for _ in range(4)] for _ in range(15)]
    data = normal + planted + normal[:40]  # repeated rows included
    return _rows(spark, data), set(range(1500, 1515))


def test_scores_match_brute_force_walk(spark, blobs):
    rows, _ = blobs
    params = iforest.ForestParams(num_trees=20, max_samples=64, seed=3)
    model = iforest.fit(rows, params)
    nodes = model.nodes.collect()
    norm = float(iforest.average_path_length(model.psi))
    scored = model.score(rows).orderBy("reading_id").limit(300).collect()
    for r in scored:
        expected = 2.0 ** (-_walk(nodes, r.features) / norm)
        assert math.isclose(r.outlier_score, expected, rel_tol=1e-9)


def test_node_table_laws(spark, blobs):
    rows, _ = blobs
    model = iforest.fit(rows, iforest.ForestParams(num_trees=10, max_samples=256, seed=1))
    nodes = model.nodes.collect()
    by_key = {(n.tree_id, n.node_id): n for n in nodes}
    assert {n.tree_id for n in nodes} == set(range(10))
    for n in nodes:
        assert n.depth <= 8
        if n.node_id == 0:
            assert n.size == 256
        if n.feature is not None:
            left, right = by_key[(n.tree_id, n.left)], by_key[(n.tree_id, n.right)]
            assert left.size + right.size == n.size and left.size > 0 and right.size > 0
            assert left.depth == right.depth == n.depth + 1


def test_sample_does_not_depend_on_partitioning(spark, blobs):
    rows, _ = blobs
    params = iforest.ForestParams(num_trees=8, max_samples=100, seed=7)
    a = iforest.fit(rows, params).nodes.orderBy("tree_id", "node_id").collect()
    b = iforest.fit(rows.repartition(5).orderBy(F.rand(1)), params).nodes.orderBy(
        "tree_id", "node_id").collect()
    assert a == b
    c = iforest.fit(rows, iforest.ForestParams(num_trees=8, max_samples=100, seed=8)).nodes
    assert c.orderBy("tree_id", "node_id").collect() != a


def test_fewer_rows_than_samples(spark):
    rows = _rows(spark, [[float(i), 1.0] for i in range(10)] + [[5.0, 1.0]])
    model = iforest.fit(rows, iforest.ForestParams(num_trees=5, max_samples=256))
    assert model.psi == 11
    roots = model.nodes.where("node_id = 0").collect()
    assert {r.size for r in roots} == {11}


def test_planted_outliers_rank_first(spark, blobs):
    rows, planted = blobs
    model = iforest.fit(rows, iforest.ForestParams(seed=1))
    top = model.score(rows).orderBy(F.desc("outlier_score")).limit(15).collect()
    assert len({r.reading_id for r in top} & planted) >= 13


def test_threshold_is_exact_quantile(spark):
    rng = random.Random(2)
    values = [rng.choice([0.1, 0.2, 0.3]) for _ in range(300)] + [rng.random() for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in values], "outlier_score DOUBLE")
    ordered = sorted(values)
    for k in (1, 17, 1500, len(values)):
        assert iforest.kth_smallest(df, "outlier_score", k, buckets=16, direct=8) == (
            ordered[k - 1], len(values))
    threshold, n = iforest.fix_threshold(df, 0.1)
    assert n == len(values)
    assert threshold == ordered[math.ceil(0.9 * n) - 1]
    flagged = sum(1 for v in values if v >= threshold)
    assert flagged >= 0.1 * n


def test_save_load_roundtrip(spark, blobs, scratch):
    rows, _ = blobs
    model = iforest.fit(rows, iforest.ForestParams(num_trees=10, max_samples=64, seed=5))
    model.threshold = 0.55
    path = f"{scratch}/model"
    iforest.save(model, path)
    iforest.save(model, path)
    loaded = iforest.load(spark, path)
    assert loaded.threshold == 0.55 and loaded.psi == model.psi and loaded.params == model.params
    both = loaded.score(model.score(rows, out="a"), out="b")
    assert both.where(F.col("a") != F.col("b")).count() == 0


def test_pooled_samples_are_exact_and_stable(spark, scratch):
    rows = spark.range(20000).select(F.col("id").alias("reading_id"),
                                     F.array((F.col("id") % 97).cast("double"),
                                             (F.col("id") % 13).cast("double")).alias("features"))
    params = iforest.ForestParams(num_trees=5, max_samples=50, seed=4)
    a, psi = iforest.draw_samples(rows, params, "reading_id", pool_dir=f"{scratch}/a")
    b, _ = iforest.draw_samples(rows.repartition(7), params, "reading_id", pool_dir=f"{scratch}/b")
    got_a = a.select("tree_id", "key").collect()
    assert psi == 50 and len(got_a) == 5 * 50
    per_tree = {}
    for r in got_a:
        per_tree.setdefault(r.tree_id, set()).add(r.key)
    assert all(len(keys) == 50 for keys in per_tree.values())
    assert sorted(map(tuple, got_a)) == sorted(map(tuple, b.select("tree_id", "key").collect()))
    assert len(set().union(*per_tree.values())) > 50


def test_nodes_agree_with_their_samples(spark, blobs, scratch):
    rows, _ = blobs
    params = iforest.ForestParams(num_trees=6, max_samples=128, seed=9)
    samples, psi = iforest.draw_samples(rows, params, "reading_id", pool_dir=f"{scratch}/pool")
    nodes = iforest.grow_forest(samples, params).collect()
    by_tree = {}
    for r in samples.collect():
        by_tree.setdefault(r.tree_id, []).append(r.features)
    table = {(n.tree_id, n.node_id): n for n in nodes}
    for tree_id, points in by_tree.items():
        assert len(points) == psi

        def visit(node_id, members):
            node = table[(tree_id, node_id)]
            assert node.size == len(members)
            if node.feature is None:
                distinct = {tuple(p) for p in members}
                assert node.depth == params.height_limit or len(distinct) <= 1
                return
            values = [p[node.feature] for p in members]
            assert min(values) <= node.split <= max(values)
            visit(node.left, [p for p in members if p[node.feature] < node.split])
            visit(node.right, [p for p in members if p[node.feature] >= node.split])

        visit(0, points)
