"""Hard negatives equal those of a search over all rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from popsynth.llm import hard_negatives as mining


def by_brute_force(rows, positives=5, negatives=5):
    """The same result from all inner products; ``rows`` has (id, label, vector) with whole components."""
    found = set()
    for anchor, label, vector in rows:
        if anchor % 10:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in rows if i != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            near = [(s, i) for s, i, other in ranked if other != label and 80 * -score <= 100 * -s <= 100 * -score]
            found |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(near[:negatives], 1)}
    return found


def made_vectors(n, size, seed):
    """Vectors around a few centres, with many equal rows and thus many ties."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(0, 0.4, (4, size))
    vectors = (centres[draw.integers(0, 4, n)] + draw.normal(0, 0.1, (n, size))).round(1)
    vectors[n // 2:n // 2 + n // 5] = vectors[0]
    return [(i, int(draw.integers(0, 3)), [float(x) for x in v]) for i, v in enumerate(vectors)]


def test_equals_brute_force(spark):
    made = made_vectors(700, 6, 1)
    rows = spark.createDataFrame(made, "vec_id long, label int, embedding array<float>").repartition(3)
    found = mining.mine_hard_negatives(rows, F.col("vec_id") % 10 == 0)
    whole = [(i, label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v in made]
    result = [tuple(r) for r in found.collect()]
    assert len(result) == len(set(result)) > 500
    assert set(result) == by_brute_force(whole)


def test_bad_rows_take_no_part(spark):
    good = [(0, 1, [1.0, 0.0]), (1, 1, [1.0, 0.5]), (2, 2, [0.9, 0.1]), (2, 2, [0.9, 0.1])]
    bad = [(3, None, [1.0, 0.0]), (4, 2, None), (5, 2, [1.0, None]), (6, 2, [math.nan, 1.0]), (7, 2, [math.inf, 1.0]),
           (8, 2, [1.0]), (9, 2, []), (None, 2, [1.0, 0.0]), (10, 2, [1e30, 0.0])]
    rows = spark.createDataFrame([(*r, 1, 1) for r in good + bad],
                                 "vec_id long, label int, embedding array<float>, id int, rank int")
    found = mining.mine_hard_negatives(rows, F.col("vec_id") % 100 == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 65536, 230 * 256)]


@pytest.mark.parametrize("kept", ["false", "vec_id is null", "vec_id = 1"])
def test_without_rows_or_anchors(spark, kept):
    rows = spark.createDataFrame([(1, 1, [1.0]), (None, 1, [1.0])], "vec_id long, label int, embedding array<float>")
    assert mining.mine_hard_negatives(rows.where(kept), F.col("vec_id") % 100 == 0).count() == 0


def test_a_search_looks_into_few_boxes():
    made = made_vectors(4000, 3, 2)
    vectors = np.array([v for *_, v in made]) * 256 // 1
    order = mining.str_order(vectors)
    assert sorted(order) == list(range(4000))
    tree = mining.Tree(order, np.zeros(4000, int), vectors[order])
    anchor = vectors[1]
    bounds, scores = [(low[0], high[0]) for low, high in tree.bounds(anchor[None])], {}
    found = tree.best(scores, anchor, bounds, np.ones(4000, bool), 5, -math.inf, math.inf)
    assert found == sorted(zip((-(vectors @ anchor)).astype(int).tolist(), range(4000)))[:5]
    assert len(scores) < len(tree.levels[0][0]) / 2
