"""Vector copies and nearest neighbours against a comparison with every vector."""

from __future__ import annotations

import numpy as np
import pytest

from headwise.llm import neighbours, vector_copies
from headwise.sources.tables import load_table

SCHEMA = "vec_id long, embedding array<float>, label int"
ODD = [
    (900, None, 1),
    (901, [0.0] * 8, 1),
    (902, [float("nan")] + [1.0] * 7, 1),
    (903, [float("inf")] + [1.0] * 7, 1),
    (904, [None] + [1.0] * 7, 1),
    (905, [], 1),
    (906, [1.0] * 8, None),
]


def clustered(seed: int, count: int = 300) -> list[tuple]:
    """Vectors around a few centres, some of them repeated or scaled."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, 8))
    rows = []
    for i in range(count):
        x = centres[rng.integers(12)] + rng.normal(size=8) * rng.choice([0.0, 0.05, 0.3])
        rows.append((i, (x * rng.choice([1, 1, 3])).astype(np.float32).tolist(), int(rng.integers(2))))
    return rows


def usable(rows: list[tuple]) -> list[tuple]:
    def sound(v):
        return bool(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)

    return [(i, np.array(v, float), label) for i, v, label in rows if sound(v)]


def linked(rows: list[tuple], cosine: float) -> dict[int, tuple[int, int, bool]]:
    good = [r for r in usable(rows) if r[2] is not None]
    unit = np.stack([v / np.linalg.norm(v) for _, v, _ in good])
    ids, labels = np.array([r[0] for r in good]), np.array([r[2] for r in good])
    near = (unit @ unit.T >= cosine) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    root = ids.copy()
    while True:
        new = np.array([min([root[i], *root[near[i]]]) for i in range(len(ids))])
        if (new == root).all():
            break
        root = new
    out = {i: (0, i, True) for i, _, _ in rows}
    return out | {int(i): (int(n), int(r), bool(i == r)) for i, n, r in zip(ids, near.sum(1), root)}


def test_vector_copies_equal_all_pairs(spark):
    rows = clustered(1) + ODD
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 id", "2 cell", "3 links", "4 copies")
    found = vector_copies.vector_copies(table)
    assert found.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == linked(rows, 0.93)


def test_vector_copies_find_the_links_of_the_table(spark, folder):
    table = load_table(spark, folder, "embeddings")
    rows = [tuple(r) for r in table.select("vec_id", "embedding", "label").collect()]
    found = {r[0]: tuple(r)[1:] for r in vector_copies.vector_copies(table).collect()}
    expected = linked(rows, 0.93)
    total = sum(e[0] for e in expected.values())
    assert all(found[i][0] <= expected[i][0] for i in expected)
    assert sum(f[0] for f in found.values()) >= 0.98 * total


@pytest.mark.parametrize("rows", [[], ODD])
def test_vector_copies_without_usable_vectors(spark, rows):
    found = vector_copies.vector_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(tuple(r) for r in found) == sorted((i, 0, i, True) for i, _, _ in rows)


def ranked(rows: list[tuple], queries: set[int], k: int) -> dict[int, list[tuple[int, float]]]:
    good = usable(rows)
    out = {}
    for i, x, _ in good:
        if i in queries:
            products = sorted((-float(x @ y), j) for j, y, _ in good if j != i)
            out[i] = [(j, -p) for p, j in products[:k]]
    return out


def by_query(found) -> dict[int, list[tuple[int, float]]]:
    out: dict = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_few_vectors_are_all_compared(spark):
    rows = clustered(2, 30) + ODD[:6]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 id", "2 curve", "3 place", "4 query")
    found = by_query(neighbours.nearest(table, table.where("vec_id % 5 = 0"), k=50))
    expected = ranked(rows, set(range(0, 1000, 5)), 50)
    assert found.keys() == expected.keys()
    for query, near in expected.items():
        assert len(found[query]) == len(near) == 29
        np.testing.assert_allclose([s for _, s in found[query]], [s for _, s in near], rtol=1e-12)


def test_recall_and_exact_scores_on_the_table(spark, folder):
    table = load_table(spark, folder, "embeddings")
    rows = [tuple(r) for r in table.select("vec_id", "embedding", "label").collect()]
    vectors = {i: v for i, v, _ in usable(rows)}
    found = by_query(neighbours.nearest(table, table.where("vec_id % 20 = 0")))
    expected = ranked(rows, set(range(0, 10**6, 20)), 20)
    assert found.keys() == expected.keys()
    hits = sum(len({j for j, _ in found[q]} & {j for j, _ in near}) for q, near in expected.items())
    assert hits >= 0.9 * sum(map(len, expected.values()))
    for query, near in found.items():
        np.testing.assert_allclose([s for _, s in near], [vectors[query] @ vectors[j] for j, _ in near], rtol=1e-12)


def test_equal_vectors_tie_to_smaller_ids(spark):
    rows = [(i, [1.0, 2.0], 0) for i in range(40)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = by_query(neighbours.nearest(table, table.where("vec_id in (0, 39)"), k=5))
    assert {q: [j for j, _ in near] for q, near in found.items()} == {0: [1, 2, 3, 4, 5], 39: [0, 1, 2, 3, 4]}


@pytest.mark.parametrize("rows", [[], ODD[:6], [(1, [1.0], 0)]])
def test_no_neighbours_without_vectors(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    found = neighbours.nearest(table, table)
    assert found.columns == ["query_id", "rank", "vec_id", "score"] and found.count() == 0


def test_hilbert_keys_visit_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    path = cells[np.argsort(neighbours.hilbert_keys(cells, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def bounded(compare, most: int):
    """Fail when a comparison gets more than ``most`` rows on either side."""

    def make(*args):
        run = compare(*args)

        def checked(x, y):
            if max(len(x), len(y)) > most:
                raise ValueError(f"{len(x)} and {len(y)} rows in one comparison")
            return run(x, y)

        return checked

    return make


def test_visitors_of_sparse_cells_come_in_blocks(spark, monkeypatch):
    # A dense cluster next to a few lone vectors, in a grid in which every vector visits every cell.
    rng = np.random.default_rng(4)
    dense = np.eye(8)[0] + rng.normal(size=(300, 8)) * 0.05
    rows = [(i, x.tolist(), 1) for i, x in enumerate([*dense, *rng.normal(size=(12, 8))])]
    fit = vector_copies.fit_grid

    def all_cells(sample, total, cosine):
        grid = fit(sample, total, cosine, cell_rows=20)
        return grid._replace(visits=len(grid.left) * len(grid.right))

    monkeypatch.setattr(vector_copies, "fit_grid", all_cells)
    monkeypatch.setattr(vector_copies, "_compare", bounded(vector_copies._compare, 100))
    found = vector_copies.vector_copies(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), block_rows=50)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == linked(rows, 0.93)


def test_queries_of_a_curve_block_come_in_parts(spark, monkeypatch):
    rows = clustered(6, 30)
    table = spark.createDataFrame(rows, SCHEMA)
    asked = [(1000 + i, v, label) for i, v, label in clustered(7, 300)]
    monkeypatch.setattr(neighbours, "_search", bounded(neighbours._search, 100))
    found = by_query(neighbours.nearest(table, spark.createDataFrame(asked, SCHEMA), k=5, recall=1.0, block_rows=50))
    assert len(found) == 300 and all(len(near) == 5 for near in found.values())
