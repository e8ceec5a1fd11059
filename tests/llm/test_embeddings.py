"""Near-duplicate vectors against comparing all pairs."""

from __future__ import annotations

import numpy as np

from marquee.llm.embeddings import near_duplicate_vectors


def plain(rows, threshold):
    usable = {i: np.array(v, float) for i, v in rows
              if v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    unit = {i: v / np.linalg.norm(v) for i, v in usable.items()}
    links = {i: [j for j in unit if j != i and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= threshold]
             if i in unit else [] for i, _ in rows}
    root = {}
    for i in sorted(links):
        todo = [i]
        while todo:
            x = todo.pop()
            if x not in root:
                root[x] = i
                todo += links[x]
    return {i: (len(links[i]), root[i], root[i] == i) for i in links}


def test_matches_all_pairs(spark):
    rng = np.random.default_rng(12)
    centres = rng.standard_normal((30, 16))
    rows = [(i, (centres[i % 30] + 0.2 * rng.standard_normal(16)).astype(np.float32).tolist()) for i in range(400)]
    rows += [(1000 + i, rows[3][1]) for i in range(30)]
    rows += [(2000, None), (2001, [0.0] * 16), (2002, [None] + [1.0] * 15), (2003, [float("nan")] * 16),
             (2004, [float("inf")] + [1.0] * 15), (2005, []), (2006, rows[3][1] + [0.0]), (2007, [1e-30] * 16)]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, key int")
    result = near_duplicate_vectors(vectors, 0.9, window=64).collect()
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in result}
    expected = plain(rows, 0.9)
    assert len(result) == len(rows)
    assert all(found[i][0] <= expected[i][0] for i in expected)
    assert sum(n for n, _, _ in found.values()) >= 0.9 * sum(n for n, _, _ in expected.values())
    assert np.mean([found[i][1:] == expected[i][1:] for i in expected]) >= 0.95


def test_repeated_rows_and_empty_table(spark):
    vectors = spark.createDataFrame([(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [2.0, 0.0]), (None, None)],
                                    "vec_id long, embedding array<double>")
    rows = sorted(tuple(r)[:3] for r in near_duplicate_vectors(vectors).filter("vec_id > 0").collect())
    assert rows == [(1, 1, 1), (1, 1, 1), (2, 1, 1)]
    assert near_duplicate_vectors(vectors.filter("false")).count() == 0


def test_vectors_with_a_common_direction(spark):
    rng = np.random.default_rng(5)
    n, size = 6000, 64
    noise = rng.standard_normal((n, size)) / np.sqrt(size)
    noise[1::2] = 0.75 * noise[::2] + 0.66 * noise[1::2]  # pairs a little above the threshold
    rows = np.concatenate([np.full((n, 1), 1.4), noise], axis=1)
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    expected = int((unit @ unit.T >= 0.9).sum()) - n
    vectors = spark.createDataFrame([(i, v) for i, v in enumerate(rows.tolist())], "vec_id long, embedding array<double>")
    found = near_duplicate_vectors(vectors, 0.9, window=32).agg({"n_links": "sum"}).first()[0]
    assert expected > n / 2 and 0.998 * expected <= found <= expected
