"""Hard negatives, against a search through all pairs in plain Python."""

import numpy as np

from roadlens.llm import hard_negatives

COLUMNS = "vec_id long, label int, embedding array<float>, size string"


def expected(rows, anchors, positives=5, negatives=10):
    """``rows``: id, label and a list of whole numbers."""
    found = []
    for a, label, v in rows:
        if a not in anchors:
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in rows if i != a and len(w) == len(v))
        for p, i, _ in [s for s in scores if s[2] == label][:positives]:
            fit = [s for s in scores if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:negatives]
            found += [(a, i, rank, n, -p, -s) for rank, (s, n, _) in enumerate(fit, 1)]
    return sorted(found)


def mined(spark, rows, scale=256):
    used = hard_negatives.usable(spark.createDataFrame(rows, COLUMNS), scale)
    return sorted(map(tuple, hard_negatives.hard_negatives(used, used.where("vec_id % 10 = 0")).collect()))


def whole(vector, scale=256):
    return [int(np.floor(scale * float(np.float32(x)))) for x in vector]


def test_random_and_clustered_vectors(spark):
    """Clusters of few dimensions and mixed lengths, so that coordinates prune."""
    rng = np.random.default_rng(3)
    rows = []
    for dims, n in ((4, 700), (48, 500)):
        centres = rng.normal(size=(12, dims)) * rng.choice([0.2, 1, 5], 12)[:, None]
        for i in range(n):
            vector = centres[i % 12] + rng.normal(size=dims) * 0.05
            rows.append((len(rows), int(rng.integers(0, 3)), [float(x) for x in vector], "extra"))
    got = mined(spark, rows)
    assert len(got) > 3000
    assert got == expected([(i, label, whole(v)) for i, label, v, _ in rows], set(range(0, len(rows), 10)))


def test_ties_repeated_rows_and_odd_vectors(spark):
    same = [(i, i % 2, [1.0, 0.5], "a") for i in range(60)]
    near = [(i, 1 - i % 2, [0.5, 0.4], "a") for i in range(60, 90)]
    odd = [(100, None, [1.0, 1.0], "a"), (110, 1, None, "a"), (120, 1, [None, 1.0], "a"), (130, 1, [float("nan"), 1.0], "a"),
           (140, 1, [float("inf"), 1.0], "a"), (None, 1, [1.0, 1.0], "a"), (150, 1, [], "a"), (160, 1, [0.0, 0.0], "a"),
           (170, 1, [-1.0, -0.5], "a"), (180, 0, [1.0, 2.0, 3.0], "a"), (190, 1, [3e38, 1.0], "a"), (0, 1, [9.0, 9.0], "other")]
    rows = same + near + odd
    kept = [(i, label, whole(v)) for i, label, v, size in same + near + odd[6:10]]
    assert mined(spark, rows + same[:7]) == expected(kept, set(range(0, 200, 10)))


def test_a_bucket_leaves_out_only_rows_that_cannot_reach_the_score():
    rng = np.random.default_rng(4)
    rows = rng.integers(-300, 300, (500, 3))
    bucket = hard_negatives.Bucket(np.arange(500), np.zeros(500, np.int64), rows)
    pruned = 0
    for anchor in rows[:50] / np.linalg.norm(rows[:50], axis=1)[:, None]:
        for least in (0.3, 0.9, 0.99):
            near = bucket.candidates(anchor, least)
            pruned += near is not None
            good = np.flatnonzero(bucket.units @ anchor >= least)
            assert near is None or set(good) <= set(near)
    assert pruned > 50


def test_no_rows(spark):
    assert mined(spark, []) == []
