"""Vector search and vector groups against brute force."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
import pytest

from shroud.llm import blocks, neighbours, vector_dedup

SCHEMA = "vec_id long, embedding array<float>, label int, score double, component long"


def small_vectors(n: int = 600, size: int = 16) -> list[tuple]:
    """Vectors around a few centres, with copies and rows that cannot take part."""
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, size))
    points = centres[rng.integers(0, 12, n)] + 0.25 * rng.standard_normal((n, size)) * rng.random((n, 1))
    points[100:140] = points[100]
    points *= rng.uniform(0.5, 2, (n, 1)) ** (np.arange(n) >= 140)[:, None]
    rows = [(i, [float(x) for x in np.float32(p)], int(i % 3) if i % 17 else None) for i, p in enumerate(points)]
    bad = [None, [0.0] * size, [float("nan")] * size, [None] * size, [float("inf")] + [1.0] * (size - 1), [], [1.0, 2.0]]
    rows += [(n + i, v, 1) for i, v in enumerate(bad)]
    return [(*r, 1.0, 5) for r in rows]


@pytest.fixture(scope="module")
def rows():
    return small_vectors()


def test_search_finds_most_neighbours_and_exact_scores(spark, rows):
    df = spark.createDataFrame(rows + rows[:5], SCHEMA)
    found = neighbours.nearest(df, df.filter("vec_id % 20 = 0"), k=20).collect()
    known = {r[0]: np.array(r[1], "f8") for r in rows[:600]}
    hits = 0
    for q in range(0, 600, 20):
        own = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 21))
        assert [(-r["score"], r["vec_id"]) for r in own] == sorted((-r["score"], r["vec_id"]) for r in own)
        assert all(abs(r["score"] - known[q] @ known[r["vec_id"]]) < 1e-9 for r in own)
        best = sorted((-(known[q] @ v), i) for i, v in known.items() if i != q)[:20]
        hits += len({i for _, i in best} & {r["vec_id"] for r in own})
    assert hits >= 0.9 * 600
    assert {r["query_id"] for r in found} == set(range(0, 600, 20))


def test_search_finds_far_neighbours_of_isolated_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BUCKET_ROWS", 20)
    rng = np.random.default_rng(12)
    points = np.repeat(rng.standard_normal((40, 16)), 40, axis=0) + 0.01 * rng.standard_normal((1600, 16))
    points = np.float32(np.concatenate([points, rng.standard_normal((40, 16))])).astype("f8")
    points = np.float32(points / np.linalg.norm(points, axis=1, keepdims=True)).astype("f8")
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<float>")
    found = neighbours.nearest(df, df.filter("vec_id % 4 = 0")).toPandas()
    assert (found.groupby("query_id").size() == 20).all() and found["query_id"].nunique() == 410
    hits = 0
    for q in range(1600, 1640, 4):
        scores = points @ points[q]
        scores[q] = -9
        hits += len(set(np.argsort(-scores)[:20].tolist()) & set(found[found["query_id"] == q]["vec_id"]))
    assert hits >= 0.9 * 200


def test_search_in_more_tasks_than_buckets(spark, rows):
    df = spark.createDataFrame(rows[:40], SCHEMA)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert neighbours.nearest(df, df.filter("vec_id = 20"), k=3).count() == 3
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_search_with_fewer_candidates_than_asked_for(spark):
    df = spark.createDataFrame([(20, [1.0, 0.0]), (40, [1.0, 0.0]), (41, [0.0, -1.0])], "vec_id long, embedding array<float>")
    found = neighbours.nearest(df, df.filter("vec_id = 20")).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in found] == [(1, 40, 1.0), (2, 41, 0.0)]
    none = df.limit(0)
    assert neighbours.nearest(none, none).count() == 0 and neighbours.nearest(df, none).count() == 0


@pytest.mark.parametrize("block, lists", [(1024, 1000), (16, 20)])
def test_groups_equal_brute_force(spark, rows, monkeypatch, block, lists):
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", block)
    monkeypatch.setattr(vector_dedup, "LIST_ROWS", lists)
    got = {r["vec_id"]: r for r in vector_dedup.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)
    fit = [r for r in rows[:600] if r[2] is not None]
    units = np.array([r[1] for r in fit], "f8")
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([r[2] for r in fit])
    linked = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    group = np.array([r[0] for r in fit])
    while True:
        least = np.minimum(group, np.where(linked, group, 10**9).min(1))
        if (least == group).all():
            break
        group = least
    want = {r[0]: (int(n), int(g)) for r, n, g in zip(fit, linked.sum(1), group)}
    for i, r in got.items():
        assert (r["n_links"], r["component_id"]) == want.get(i, (0, i))
        assert r["kept"] == (r["component_id"] == i)


def test_learning_for_many_vectors_takes_little_memory():
    units = vector_dedup.unit(np.random.default_rng(5).standard_normal((vector_dedup.SAMPLE, 64)))
    tracemalloc.start()
    try:
        vector_dedup.Quantiser.learn(units, vector_dedup.MAX_LISTS)
        assert tracemalloc.get_traced_memory()[1] < 100 << 20
    finally:
        tracemalloc.stop()


def test_codes_never_hide_a_near_vector():
    rng = np.random.default_rng(6)
    units = vector_dedup.unit(np.repeat(rng.standard_normal((100, 50)), 3, axis=0) + 0.3 * rng.standard_normal((300, 50)))
    quantiser = vector_dedup.Quantiser.learn(units[:60], 4)
    for one, other in quantiser.bounds(pd.DataFrame(quantiser.coded(units))):
        assert (one @ other.T >= units @ units.T - vector_dedup.ROUNDING).all()


def test_no_vectors_form_no_groups(spark):
    assert vector_dedup.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert vector_dedup.near_vectors(spark.createDataFrame([(1, None, None, 1.0, 1)], SCHEMA).limit(1)).first()["kept"]


def test_longer_vectors_change_no_other_result(spark, rows):
    few, longer = rows[:200], [(900 + 20 * i, [1.0, float(i)] + [0.5] * 15, 1, 1.0, 5) for i in range(3)]
    alone, mixed = spark.createDataFrame(few, SCHEMA), spark.createDataFrame(few + longer, SCHEMA)
    search = lambda df: {tuple(r) for r in neighbours.nearest(df, df.filter("vec_id % 20 = 0")).collect()}
    before, after = search(alone), search(mixed)
    assert before and before == {r for r in after if r[0] < 900}
    assert {(r[0], r[2]) for r in after - before} == {(a, b) for a in (900, 920, 940) for b in (900, 920, 940) if a != b}
    groups = lambda df: {tuple(r) for r in vector_dedup.near_vectors(df).filter("vec_id < 900").collect()}
    assert groups(alone) == groups(mixed)


def test_pairs_of_a_common_key_lie_in_several_tasks(spark):
    rows = spark.range(400).selectExpr("1 as key", "id")
    held = blocks.in_blocks(rows, ["key"], "members", 20)
    other = blocks.in_blocks(rows, ["key"], "visitors", 20)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        met = blocks.block_pairs(other, held, ["key"], "members", 20, rows)
        found = met.selectExpr("spark_partition_id() as task", "size(members) * size(visitors) as pairs").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(r["pairs"] for r in found) == 400 * 400
    assert len({r["task"] for r in found}) > 4
