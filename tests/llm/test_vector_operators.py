"""Vector operators against brute force, on small rows made up for the tests."""

import numpy as np
import pytest

from flightlake.llm import neighbour_search, vector_dedup

NAN, INF = float("nan"), float("inf")
SCHEMA = "vec_id long, embedding array<float>, kept string, n_links int"


@pytest.fixture(scope="module")
def points():
    """Random unit vectors, copies, near copies of several sizes, and unusable rows."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(2500, 64))
    near = [centres[i] + rng.normal(size=64) * s for i in range(40) for s in (0.05, 0.2, 0.3, 0.45, 0.6)]
    crowd = [centres[50] + rng.normal(size=64) * 0.2 for _ in range(2600)]
    rows = np.vstack([centres, near, crowd, np.repeat(centres[60:61], 300, axis=0), centres[70:71] * 3])
    rows = [(i, [float(x) for x in v], "x", 1) for i, v in enumerate(rows.astype(np.float32))]
    bad = [None, [], [0.0] * 64, [NAN] + [1.0] * 63, [INF] + [1.0] * 63, [None] + [1.0] * 63, [1.0, 2.0]]
    return rows + [(100_000 + 100 * i, v, None, None) for i, v in enumerate(bad)]


def as_matrix(points):
    good = [r for r in points if r[0] < 100_000]
    return np.array([r[0] for r in good]), np.array([r[1] for r in good], np.float32).astype(float)


def test_near_duplicate_vectors(spark, points):
    ids, rows = as_matrix(points)
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    np.fill_diagonal(linked, False)
    got = {r.vec_id: r for r in vector_dedup.near_duplicate_vectors(spark.createDataFrame(points, SCHEMA)).collect()}
    assert len(got) == len(points)
    found = np.array([got[i].n_links for i in ids])
    assert (found <= linked.sum(axis=1)).all() and found.sum() >= 0.999 * linked.sum()
    group = np.arange(len(ids))
    while True:
        low = np.array([min(group[i], group[linked[i]].min(initial=len(ids))) for i in range(len(ids))])
        if (low == group).all():
            break
        group = low
    assert np.mean([got[i].component_id == g for i, g in zip(ids, group)]) > 0.999
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())
    assert all((r.n_links, r.component_id) == (0, i) for i, r in got.items() if i >= 100_000)
    assert vector_dedup.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_neighbours_against_brute_force(spark, points):
    ids, rows = as_matrix(points)
    table = spark.createDataFrame(points + points[:5], SCHEMA)
    got = neighbour_search.nearest_neighbours(table, table.where("vec_id % 100 = 0")).toPandas()
    assert set(got.query_id) == {i for i in ids if i % 100 == 0}
    hits = 0
    for query, own in got.sort_values("rank").groupby("query_id"):
        distance = np.sqrt(((rows - rows[query]) ** 2).sum(axis=1))
        want = [i for i in np.lexsort((ids, distance)) if i != query][:10]
        assert list(own["rank"]) == list(range(1, 11))
        assert np.allclose(own.score, distance[own.vec_id], rtol=1e-12, atol=0)
        assert list(own.vec_id) == [i for _, i in sorted(zip(own.score, own.vec_id))]
        hits += len(set(want) & set(own.vec_id))
    assert hits / (10 * got.query_id.nunique()) >= 0.9
    few = table.where("vec_id < 5")
    assert neighbour_search.nearest_neighbours(few, few.where("vec_id = 3")).count() == 4
    assert neighbour_search.nearest_neighbours(few.limit(0), few.limit(0)).count() == 0


def test_hilbert_steps_are_neighbours():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    numbers = neighbour_search.hilbert_numbers(grid, 3)
    assert sorted(numbers) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(numbers)], axis=0)).sum(axis=1) == 1).all()


def test_vectors_meet_a_falling_share_of_a_growing_table():
    """Comparisons per vector stay bounded, and pairs at the threshold still share a table."""
    rng = np.random.default_rng(9)
    shares = []
    for n in (2_000, 40_000, 400_000):
        tables, rotations = vector_dedup.table_plan(64, 0.9, n)
        sample = vector_dedup.unit_rows(rng.normal(size=(3_000, 64)))
        keys = vector_dedup.file_keys(sample, tables, rotations)
        same = [np.mean(keys[:1500, t] == keys[1500:, t]) for t in range(tables)]
        shares.append(sum(same))
        aside = rng.normal(size=sample.shape)
        aside = vector_dedup.unit_rows(aside - (aside * sample).sum(axis=1, keepdims=True) * sample)
        near = vector_dedup.file_keys(0.9 * sample + np.sqrt(1 - 0.81) * aside, tables, rotations)
        assert (near == keys).any(axis=1).mean() > 0.998
    assert shares[0] < 0.2 and shares[2] < 0.02
