"""Centroid clustering against plain Python with whole numbers of any size."""

import hashlib
import math
import random

import pytest

from docsift.llm import centroids


def plain(rows, clusters, rounds, seed="2"):
    kept = [(k, [math.floor(256 * x) for x in v]) for k, v in rows
            if v is not None and len(v) == 4 and all(x is not None and math.isfinite(x) for x in v)]
    digest = lambda k: hashlib.sha256(f"{seed}:{'' if k is None else k}".encode()).hexdigest()
    centres = [v for _, v in sorted(kept, key=lambda r: (digest(r[0]), r[1]))[:clusters]]
    gap = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min(range(len(centres)), key=lambda i: (gap(v, centres[i]), i))
    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(nearest(v), []).append(v)
        for i, vs in members.items():
            centres[i] = [sum(c) // len(vs) for c in zip(*vs)]
    return [(k, nearest(v), gap(v, centres[nearest(v)])) for k, v in kept], centres


@pytest.fixture(scope="module")
def rows():
    dice = random.Random(11)
    made = [(i, [dice.gauss(i % 5, 0.3) for _ in range(4)]) for i in range(300)]
    made += [made[0], made[0], (7, made[1][1]), (None, [0.1, 0.2, 0.3, 0.4]), (900, [1e5, -1e5, 0.0, 3.0])]
    return made + [(901, None), (902, []), (903, [1.0, None, 2.0, 3.0]), (904, [float("nan")] * 4),
                   (905, [1.0, 2.0, float("inf"), 0.0]), (906, [1.0] * 5)]


@pytest.mark.parametrize("clusters,rounds", [(6, 5), (1000, 2), (3, 0)])
def test_clusters_equal_plain_python(spark, rows, clusters, rounds):
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, embedding array<double>, cluster int, v string")
    found, centres = centroids.cluster(df.repartition(3), clusters=clusters, rounds=rounds, length=4)
    want, want_centres = plain(rows, clusters, rounds)
    key = lambda r: (r[0] is None, r)
    assert centres.tolist() == want_centres
    assert sorted(map(tuple, found.collect()), key=key) == sorted(want, key=key)


def test_no_vectors(spark):
    found, centres = centroids.cluster(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert found.count() == len(centres) == 0


def test_components_beyond_exact_distances_are_refused(spark):
    df = spark.createDataFrame([(1, [1e30] * 64)], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="beyond"):
        centroids.cluster(df)
