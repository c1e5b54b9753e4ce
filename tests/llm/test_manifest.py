"""Hash trees and proofs, against trees built with plain lists."""

import hashlib

from pyspark.sql import functions as F

from roadlens.llm import manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(digests):
    """The root, and each leaf's steps of siblings to the left and right."""
    paths, members = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = [range(i, min(i + 3, len(digests))) for i in range(0, len(digests), 3)]
        for run in runs:
            for own in run:
                step = tuple("".join(digests[k] for k in run if (k < own) == before and k != own) for before in (True, False))
                for leaf in members[own]:
                    paths[leaf].append(step)
        members = [[leaf for k in run for leaf in members[k]] for run in runs]
        digests = [sha("".join(digests[k] for k in run)) for run in runs]
    return digests[0], paths


def test_proofs_of_trees_of_many_sizes(spark):
    sizes = {None: 5, "": 1, "a": 2, "b": 3, "c": 4, "é": 730, "z": 2200, "Z": 10}
    rows = [(name, i, sha(f"{name} {i}"), f"kept {i}") for name, size in sizes.items() for i in range(size)]
    got = manifest.manifest(spark.createDataFrame(rows, "tree string, place long, digest string, lo_text string"))
    got = got.withColumns({"folded": manifest.folded(F.col("digest"), F.col("path")), "proof": manifest.proof_digest(F.col("path"))})
    found = {(r.tree, r.place): r for r in got.collect()}
    assert len(found) == len(rows)
    names = sorted(sizes, key=lambda n: (n is not None, (n or "").encode()))
    trees = {n: tree([sha(f"{n} {i}") for i in range(sizes[n])]) for n in names}
    root, tops = tree([trees[n][0] for n in names])
    for n, top in zip(names, tops):
        for i, path in enumerate(trees[n][1]):
            row = found[n, i]
            assert (row.subroot, row.root, row.folded, row.lo_text) == (trees[n][0], root, root, f"kept {i}")
            assert [tuple(step) for step in row.path] == path + top
            assert row.proof == sha("".join(a + b for a, b in path + top))


def test_a_changed_leaf_leads_elsewhere(spark):
    rows = [("a", i, sha(str(i))) for i in range(30)]
    got = manifest.manifest(spark.createDataFrame(rows, "tree string, place long, digest string"))
    changed = got.select((manifest.folded(F.sha2(F.col("digest"), 256), F.col("path")) == F.col("root")).alias("same"))
    assert {r.same for r in changed.collect()} == {False}


def test_repeated_rows_and_places_without_a_value(spark):
    digests = sorted([sha("x")] * 4 + [sha("y")])
    rows = [("a", None, d) for d in digests] + [("a", 3, sha("z"))]
    got = manifest.manifest(spark.createDataFrame(rows[::-1], "tree string, place long, digest string")).collect()
    root, paths = tree([d for *_, d in rows])
    assert {r.root for r in got} == {r.subroot for r in got} == {root} and len(got) == 6
    assert sorted(str([tuple(s) for s in r.path]) for r in got) == sorted(map(str, paths))


def test_leaf_digests_count_bytes_and_tell_null_from_empty(spark):
    row = spark.createDataFrame([(12, "né", None, "")], "a int, b string, c string, d string")
    got = row.select(manifest.leaf_digest(*map(F.col, "abcd"))).first()[0]
    assert got == sha("2:123:né-0:")


def test_no_rows(spark):
    empty = spark.createDataFrame([], "tree string, place long, digest string")
    assert manifest.manifest(empty).count() == 0
