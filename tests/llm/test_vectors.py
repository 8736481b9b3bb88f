"""Near-duplicate vectors against all cosines; the vectors are made up for the test."""

import numpy as np

from observa.llm.lattice import near_vectors, nearest_e8


def test_lattice_points_are_nearest():
    random = np.random.default_rng(0)
    x = random.normal(size=(200, 8))
    near = nearest_e8(x) / 2
    steps = [a * i + b * j for i in np.eye(8) for j in np.eye(8) for a in (1, -1) for b in (1, -1) if (i != j).any()]
    for step in steps:
        assert (((x - near) ** 2).sum(1) <= ((x - near - step) ** 2).sum(1) + 1e-9).all()


def test_near_vectors_find_nine_links_of_ten(spark):
    random = np.random.default_rng(1)
    centres = random.normal(size=(60, 64))
    v = np.concatenate([centres + random.normal(size=centres.shape) * noise for noise in (0, 0.05, 0.1, 0.15, 0.2)])
    rows = [(k, x.tolist()) for k, x in enumerate(v)] + [(900, v[0].tolist()), (901, None), (902, [0.0] * 64), (903, [float("nan")] * 64)]
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    every = np.concatenate([v, v[:1]])
    unit = every / np.linalg.norm(every, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    got = np.array([found[k].n_links for k in [*range(len(v)), 900]])
    assert (got <= links).all() and got.sum() >= 0.9 * links.sum()
    assert found[900].component_id == 0 and not found[900].kept
    assert all(found[k].n_links == 0 and found[k].kept for k in (901, 902, 903))


def test_groups_are_those_of_all_shared_keys(spark):
    from observa.llm.grouping import candidate_groups

    random = np.random.default_rng(5)
    pairs = {(int(i), int(k)) for i, k in zip(random.integers(0, 120, 260), random.integers(0, 130, 260))}
    group = {i: i for i, _ in pairs}
    for _ in range(30):
        for i, k in pairs:
            group[i] = min(group[j] for j, other in pairs if other == k or j == i)
    alone = {i for i in group if not any(j != i and k == other for j, k in pairs for i_, other in pairs if i_ == i)}
    found = {r.id: r.group for r in candidate_groups(spark.createDataFrame(list(pairs), "id long, key long")).collect()}
    assert found == {i: g for i, g in group.items() if i not in alone}


def test_pairs_that_share_many_cells_count_once(spark, monkeypatch):
    """One family of near copies among 10,000 others, in blocks far smaller than the family."""
    from observa.llm import lattice

    monkeypatch.setattr(lattice, "BLOCK_ROWS", 150)
    random = np.random.default_rng(3)
    v = random.normal(size=(10_000, 32))
    v[:400] = v[0] + random.normal(size=(400, 32)) * 0.2
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame([(k, x.tolist()) for k, x in enumerate(v)], "vec_id long, embedding array<double>")).collect()}
    got = np.array([found[k].n_links for k in range(len(v))])
    assert (got <= links).all() and got.sum() >= 0.95 * links.sum()


def test_lattice_cells_do_not_run_together():
    from observa.llm.lattice import lattice_keys

    random = np.random.default_rng(4)
    v = random.normal(size=(10_000, 64))
    keys = lattice_keys(v / np.linalg.norm(v, axis=1, keepdims=True))
    sizes = np.unique(keys, return_counts=True)[1]
    assert (sizes * (sizes - 1) // 2).sum() < 0.01 * len(v) ** 2 / 2
