"""Near-duplicate vectors and nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from voltaic.llm import nearest, vectors

ROWS = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 24)).astype("f4")
    x[100:140] = x[0] + rng.normal(size=(40, 24)).astype("f4") * 0.1  # a cloud of near copies
    x[140:170] = x[1]  # equal vectors
    x[170] = 3 * x[2]
    rows = [(i, [float(v) for v in row], 0) for i, row in enumerate(x)]
    odd = [(1000, None), (1050, [0.0] * 24), (1002, [float("nan")] * 24), (1003, [None] * 24), (1004, []), (1005, [float("inf")] + [1.0] * 23)]
    return spark.createDataFrame(rows + [(i, v, 1) for i, v in odd], ROWS), x.astype("f8")


def cosines(x: np.ndarray) -> np.ndarray:
    n = np.linalg.norm(x, axis=1)
    return x @ x.T / n / n[:, None]


def test_links_and_groups(table):
    df, x = table
    near = cosines(x) >= 0.95
    group = np.arange(len(x))
    while (new := np.where(near, group, len(x)).min(1)).tolist() != group.tolist():
        group = new
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.near_duplicates(df).collect()}
    assert {i: got.pop(i) for i in range(len(x))} == {i: (int(near[i].sum()) - 1, int(group[i]), bool(group[i] == i)) for i in range(len(x))}
    assert got == {i: (0, i, True) for i in (1000, 1050, 1002, 1003, 1004, 1005)}


def test_large_buckets_are_compared_in_parts(table, monkeypatch):
    df, x = table
    monkeypatch.setattr(vectors, "PART", 8)
    got = {r.vec_id: r.n_links for r in vectors.near_duplicates(df).collect()}
    assert [got[i] for i in range(len(x))] == ((cosines(x) >= 0.95).sum(1) - 1).tolist()


def test_nearest_are_found_in_order(table, spark):
    df, x = table
    score = cosines(x)
    np.fill_diagonal(score, -2)
    rows = nearest.nearest(df, df.where("vec_id % 50 = 0"), 5).toPandas()
    assert sorted(rows.query_id.unique()) == [0, 50, 100, 150, 200, 250]
    for q, own in rows.sort_values("rank").groupby("query_id"):
        want = np.lexsort((np.arange(len(x)), -score[q].round(12)))[:5]
        assert own.vec_id.tolist() == want.tolist() and own["rank"].tolist() == [1, 2, 3, 4, 5]
        assert own.score.to_numpy() == pytest.approx(score[q][want], abs=1e-12)


def test_each_tile_meets_each_group_of_queries_once(table, monkeypatch):
    df, x = table
    monkeypatch.setattr(nearest, "TILE", 64 * 24)  # 64 vectors in a task
    got = nearest.nearest(df, df, 5).orderBy("query_id", "rank").toPandas()
    score = cosines(x)
    np.fill_diagonal(score, -2)
    assert len(got) == 5 * len(x)
    assert got.score.to_numpy() == pytest.approx(-np.sort(-score)[:, :5].ravel(), abs=1e-12)


def test_recall_on_many_vectors(spark):
    x = np.random.default_rng(9).normal(size=(4000, 32)).astype("f4")
    df = spark.createDataFrame([(i, [float(v) for v in r], 0) for i, r in enumerate(x)], ROWS)
    got = nearest.nearest(df, df.where("vec_id % 50 = 0"), 5).toPandas()
    score = cosines(x.astype("f8"))
    np.fill_diagonal(score, -2)
    hits = sum(len(set(own.vec_id) & set(np.argsort(-score[q])[:5])) for q, own in got.groupby("query_id"))
    assert hits / (80 * 5) >= 0.9


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], 0), (1, [0.0, 1.0], 0), (50, [1.0], 0)], ROWS)
    assert [(r.query_id, r.vec_id) for r in nearest.nearest(few, few.where("vec_id % 50 = 0"), 5).collect()] == [(0, 1)]
    none = few.limit(0)
    assert nearest.nearest(none, none, 5).count() == 0 and vectors.near_duplicates(none).count() == 0
