"""The proximity graph against direct comparison, on small vectors made up for the test."""

import numpy as np

from quern.llm import near_vectors
from quern.llm.near_vectors import links_in_cell, link_vectors


def test_graph_finds_all_links():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(900, 32))
    x[300:600] = x[0] + 0.2 * rng.normal(size=(300, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    got = {(int(i), int(j)) for a, b in links_in_cell(x, 0.93) for i, j in zip(a, b, strict=True)}
    near = x @ x.T >= 0.93
    np.fill_diagonal(near, False)
    assert got == set(zip(*(part.tolist() for part in np.nonzero(near)), strict=True))


def test_pairs_that_lie_between_cells_are_linked(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "CELL", 40)
    rng = np.random.default_rng(2)
    topics = rng.normal(size=(12, 16))
    x = topics[rng.integers(0, 12, 1200)] + 0.25 * rng.normal(size=(1200, 16))
    x[1000:] = rng.normal(size=(200, 16))
    x[1100:] = x[1000:1100] + 0.3 * rng.normal(size=(100, 16))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r["n_links"] for r in near_vectors.link_vectors(table).collect()}
    assert [got[i] for i in range(1200)] == ((x @ x.T >= 0.93).sum(1) - 1).tolist()


def test_cells_in_reach_hold_every_partner():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(3000, 8))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    centres = near_vectors.fit_centres(x, 60)
    reach, home = near_vectors.cells_in_reach(x, centres, 0.93), (x @ centres.T).argmax(1)
    a, b = np.nonzero(x @ x.T >= 0.93)
    assert reach[a, home[b]].all() and reach.mean() < 0.5


def test_links_of_odd_vectors(spark):
    a, b = [1.0, 0.0, 0.1], [0.0, 1.0, 0.0]
    rows = [(1, a, 1), (2, a, 1), (3, [2.0, 0.1, 0.2], 1), (4, a, 2), (5, b, 1), (6, None, 1), (7, [0.0, 0.0, 0.0], 1)]
    rows += [(8, [1.0, None, 0.1], 1), (9, [float("nan"), 1.0, 1.0], 1), (10, a, None), (11, [], 1), (12, [1.0, 0.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in link_vectors(table).collect()}
    assert {i: got[i] for i in (1, 2, 3)} == {1: (2, 1, True), 2: (2, 1, False), 3: (2, 1, False)}
    assert all(got[i] == (0, i, True) for i in range(4, 13))
    assert link_vectors(table.limit(0)).count() == 0


def test_spreading_scans_only_new_vectors(monkeypatch):
    rng = np.random.default_rng(5)
    x = np.cumsum(rng.normal(size=(600, 8)) * 0.05, axis=0)  # a long chain takes many rounds to spread along
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    graph, scanned, find = near_vectors.CellGraph(x), [], np.nonzero
    monkeypatch.setattr(np, "nonzero", lambda a: scanned.append(a.size) or find(a))
    q, v = graph.within(np.arange(100), 0.93)
    assert len(q) > 500 and (np.einsum("ij,ij->i", x[q], x[v]) >= 0.93 - 1e-12).all()
    assert sum(scanned) < 3 * 100 * len(x)


def test_blocks_of_a_large_cell_find_each_link_once(spark, monkeypatch):
    search = near_vectors._search
    rng = np.random.default_rng(4)
    x = np.repeat(rng.normal(size=(80, 16)), 6, axis=0) + 0.1 * rng.normal(size=(480, 16))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    near = x @ x.T >= 0.93
    for block, blocks in ((320, 3), (240, 4), (192, 5)):
        monkeypatch.setattr(near_vectors, "BLOCK", block)
        seen = spark.sparkContext.accumulator(0)

        def counted(least, seen=seen):
            def run(rows):
                seen.add(rows.num_rows)
                return search(least)(rows)

            return run

        monkeypatch.setattr(near_vectors, "_search", counted)
        got = {r["vec_id"]: r["n_links"] for r in near_vectors.link_vectors(table).collect()}
        assert [got[i] for i in range(480)] == (near.sum(1) - 1).tolist()
        assert seen.value == 480 * (blocks - 1)
