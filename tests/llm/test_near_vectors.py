import numpy as np

from callsight.llm import near_vectors
from callsight.llm.lattice import nearest_point, shortest_vectors
from callsight.llm.near_vectors import near_vector_groups


def test_lattice_points_are_nearest():
    draw = np.random.default_rng(1)
    x = draw.normal(size=(500, 8)) * 3
    own = nearest_point(x)
    assert ((own * 2) % 2 == (own[:, :1] * 2) % 2).all() and (own.sum(axis=1) % 2 == 0).all()
    others = own[:, None] + shortest_vectors()
    assert (((x - own) ** 2).sum(axis=1)[:, None] <= ((x[:, None] - others) ** 2).sum(axis=2) + 1e-9).all()


def test_groups_against_all_pairs(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(60, 32))
    rows = [(i, (centres[i % 60] + draw.normal(size=32) * (0.25 if i % 3 else 0.02)).tolist()) for i in range(500)]
    rows += [(500 + i, (centres[0] * (i + 1)).tolist()) for i in range(1200)]  # one crowd, over a block in size
    odd = [(3000, None), (3001, [0.0] * 32), (3002, [float("nan")] * 32), (3003, [None] + [1.0] * 31), (3004, []),
           (3005, [1.0, 2.0]), (3006, [2.0, 4.0]), (3007, [1e-200, 2e-200]), (3008, [float("inf"), 1.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").selectExpr("*", "1 as n_links")
    x = np.array([v for _, v in rows])
    x /= np.linalg.norm(x, axis=1)[:, None]
    linked = x @ x.T >= 0.95
    np.fill_diagonal(linked, False)
    low = np.arange(len(rows))
    while True:
        new = np.minimum(low, np.where(linked, low, 10**9).min(axis=1))
        if (new == low).all():
            break
        low = new
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vector_groups(df).collect()}
    assert len(found) == len(rows) + len(odd)
    right = sum(found[i] == (linked[i].sum(), low[i], low[i] == i) for i in range(len(rows)))
    assert right >= 0.99 * len(rows)
    assert sum(found[i][0] for i in range(len(rows))) <= linked.sum()
    assert [found[i] for i in (3000, 3001, 3002, 3003, 3004, 3008)] == [
        (0, i, True) for i in (3000, 3001, 3002, 3003, 3004, 3008)]
    assert [found[i][:2] for i in (3005, 3006, 3007)] == [(2, 3005)] * 3
    assert near_vector_groups(df.limit(0)).collect() == []


def test_cells_in_any_dimension(spark, monkeypatch):
    cells = []
    lattice_cells = near_vectors.lattice_cells
    monkeypatch.setattr(near_vectors, "lattice_cells", lambda *a: cells.append(lattice_cells(*a)) or cells[-1])
    for size in (16, 768):
        draw = np.random.default_rng(3)
        x, y = draw.normal(size=(2, 300, size))
        x /= np.linalg.norm(x, axis=1)[:, None]
        y -= (x * y).sum(axis=1)[:, None] * x
        y *= np.sqrt(1 - 0.951**2) / np.linalg.norm(y, axis=1)[:, None]
        rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([x, 0.951 * x + y]))]
        found = near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
        assert sum(r.n_links > 0 for r in found) >= 0.99 * len(rows)
        assert cells[-1].groupBy("place").count().agg({"count": "max"}).first()[0] < 0.1 * len(rows)
