import hashlib

import numpy as np
import pytest

from tillroll.llm import centroids


def plain_clusters(ids, vectors, count, rounds=10):
    """Centroid and squared distance of each whole vector, by measuring all pairs."""
    order = np.argsort([hashlib.sha256(f"3:{i}".encode()).hexdigest() for i in ids], kind="stable")
    centres = vectors[order[:count]]
    apart = lambda: ((vectors[:, None] - centres[None]) ** 2).sum(axis=2)
    for _ in range(rounds):
        chosen = apart().argmin(axis=1)
        centres = np.stack([vectors[chosen == c].sum(axis=0) // (chosen == c).sum() if (chosen == c).any()
                            else centres[c] for c in range(len(centres))])
    return apart().argmin(axis=1), apart().min(axis=1), centres


def table(spark, rows):
    return spark.createDataFrame([(i, v, 1, "x") for i, v in rows],
                                 "vec_id long, embedding array<float>, cluster int, vector string")


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_clusters_equal_a_comparison_of_all_pairs(spark, spread):
    draw = np.random.default_rng(1)
    middles = draw.normal(size=(5, 64))
    vectors = (middles[draw.integers(0, 5, 900)] + spread * draw.normal(size=(900, 64))).astype(np.float32)
    vectors[200:400] = vectors[200]  # copies, so that ties occur
    odd = [(2000, None), (2001, []), (2002, [1.0] * 63), (2003, [None] + [1.0] * 63),
           (2004, [float("nan")] * 64), (2005, [float("inf")] * 64)]
    found, centres = centroids.cluster_vectors(table(spark, [*enumerate(vectors.tolist()), *odd]))
    found = found.toPandas().sort_values("vec_id")
    whole = np.floor(1024 * vectors.astype(float)).astype(np.int64)
    chosen, distance, expected = plain_clusters(range(900), whole, 8)
    assert found.vec_id.tolist() == list(range(900))
    assert found.cluster.tolist() == chosen.tolist() and found.distance.tolist() == distance.tolist()
    assert centres.tolist() == expected.tolist()


def test_bounds_never_exceed_distances():
    draw = np.random.default_rng(2)
    vectors = draw.integers(-3000, 3000, (500, 64))
    pivots, centres = vectors[:6], np.vstack([vectors[:3], vectors[10:15]])
    bounds = centroids.PivotBounds(pivots, centres).squared(centroids.to_each(vectors, pivots))
    exact = np.stack([centroids.squared_distances(vectors, c) for c in centres], axis=1)
    assert (bounds <= exact).all()
    assert (bounds[:, 0] >= 0.99 * exact[:, 0]).all()  # exact where a centre is a pivot


def test_few_and_no_vectors(spark):
    same = table(spark, [(1, [0.5] * 64), (2, [0.5] * 64), (3, [-0.5] * 64)])
    found, centres = centroids.cluster_vectors(same)
    assert len(centres) == 3 and found.agg({"distance": "sum"}).first()[0] == 0
    found, centres = centroids.cluster_vectors(same.where("false"))
    assert found.count() == 0 and len(centres) == 0
