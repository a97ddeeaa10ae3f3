import numpy as np

from starmart.llm import near_vectors


def made_up_vectors():
    rng = np.random.default_rng(2)
    rows = []
    for label in (0, 1):
        for size in (1, 1, 3, 40, 700 if label else 5):
            centre = rng.standard_normal(32)
            for _ in range(size):
                rows.append((len(rows), (centre + rng.standard_normal(32) * 0.12).astype(np.float32).tolist(), label))
        for _ in range(900):
            rows.append((len(rows), rng.standard_normal(32).astype(np.float32).tolist(), label))
    rows += [(len(rows) + i, rows[3][1], 0) for i in range(4)]  # copies
    n = len(rows)
    rows += [
        (n, None, 0), (n + 1, [0.0] * 32, 0), (n + 2, [float("nan")] * 32, 0), (n + 3, [None] * 32, 0),
        (n + 4, rows[3][1], None), (n + 5, [1.0, 2.0], 0), (n + 6, [], 0), (n + 7, [1e30 * x for x in rows[3][1]], 0),
    ]
    return rows


def plain(rows):
    good = [r for r in rows if r[2] is not None and r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    links, root = {r[0]: 0 for r in rows}, {r[0]: r[0] for r in rows}
    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for key in {(r[2], len(r[1])) for r in good}:
        part = [r for r in good if (r[2], len(r[1])) == key]
        m = np.array([r[1] for r in part], np.float64)
        m /= np.linalg.norm(m, axis=1, keepdims=True)
        for i, k in zip(*np.nonzero(np.triu(m @ m.T >= 0.98, 1))):
            a, b = part[i][0], part[k][0]
            links[a] += 1
            links[b] += 1
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {i: (links[i], find(i)) for i in links}


def test_groups_equal_all_pairs(spark, monkeypatch):
    rows = made_up_vectors()
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    want = plain(rows)
    for leaf, tile in ((2048, 4096), (150, 90)):  # small ones cut the largest group into tiles
        monkeypatch.setattr(near_vectors, "LEAF", leaf)
        monkeypatch.setattr(near_vectors, "TILE", tile)
        got = {r.id: (r.n_links, r.component) for r in near_vectors.near_groups(frame).collect()}
        assert got.keys() == want.keys()
        pairs = sum(n for n, _ in want.values())
        assert pairs > 10_000
        assert all(got[i][0] <= want[i][0] for i in want)
        assert sum(n for n, _ in got.values()) >= 0.995 * pairs
        assert sum(got[i][1] == want[i][1] for i in want) >= 0.995 * len(want)


def test_empty_table(spark):
    frame = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert near_vectors.near_groups(frame).count() == 0


def test_windows_are_ranges_of_ranks():
    values = np.random.default_rng(4).standard_normal((300, 3)).astype(np.float32)
    values[:40] = values[40]  # ties
    for column, (rank, low, size) in zip(values.T, near_vectors._windows(values, 0.25)):
        inside = rank[None, :] - low[:, None] < size[:, None]
        assert (inside == ((column >= column[:, None] - np.float32(0.25)) & (column <= column[:, None] + np.float32(0.25)))).all()
