"""Hard negatives against brute force on made-up vectors with ties, gaps and repeats."""

import math

import numpy as np
import pytest

from corate.llm import hard_negatives

ROWS = "vec_id bigint, label int, embedding array<float>, rank string"


def expected(rows):
    usable = {(i, l, tuple(math.floor(256 * x) for x in v)) for i, l, v, _ in rows if None not in (i, l, v) and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a, label, vector in usable:
        if a % 5:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, l) for i, l, v in usable if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            inside = [s for s in scored if s[2] != label and -80 * p <= -100 * s[0] <= -100 * p][:5]
            out += [(a, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(inside, 1)]
    return sorted(out)


@pytest.mark.parametrize("tree_rows, together", [(1 << 17, 256), (40, 3)])
def test_equals_brute_force(spark, monkeypatch, tree_rows, together):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 6)).round(1)
    vectors[100:200] = vectors[0]
    rows = [(i, int(rng.integers(3)), v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += rows[:20] + [(1005, None, [1.0] * 6, ""), (1010, 1, None, ""), (1015, 1, [1.0, None] * 3, ""), (1020, 1, [math.inf] * 6, ""), (1025, 1, [math.nan] * 6, ""), (None, 1, [1.0] * 6, ""), (1030, 9, [1.0] * 6, "")]
    monkeypatch.setattr(hard_negatives, "LEAF", 16)
    monkeypatch.setattr(hard_negatives, "TOGETHER", together)
    trees = hard_negatives.packed_trees
    monkeypatch.setattr(hard_negatives, "packed_trees", lambda v: trees(v, tree_rows))
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows, ROWS), "vec_id % 5 = 0").collect()
    assert sorted(tuple(r) for r in got) == expected(rows)


def test_boxes_out_of_reach_are_not_opened():
    rng = np.random.default_rng(3)
    near, far = rng.uniform(9, 10, (2000, 2)), rng.uniform(-10, -9, (2000, 2))
    tree = hard_negatives.Tree(np.arange(4000), np.zeros(4000), np.vstack([near, far]))
    opened = []

    class Watched(list):
        def __getitem__(self, box):
            opened.append(box)
            return list.__getitem__(self, box)

    tree.inside = Watched(tree.inside)
    lowest, highest = np.array([[hard_negatives.LOWEST]]), np.array([[hard_negatives.HIGHEST]])
    scores, _ = tree.search(np.array([-1]), np.zeros(1), np.array([[1.0, 1.0]]), lowest, highest, True, 5)
    assert scores.min() >= 19 and len(set(opened)) < len(tree.low) / 2


def test_empty_table(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], ROWS), "true").count() == 0
