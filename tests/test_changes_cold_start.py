"""Changed rows of the published tables, and neighbours of businesses without a vector."""

import os

import pytest

from likewise.jobs import neighbors
from likewise.operators.changes import changed_rows
from likewise.operators.cold_start import cold_start_lists


def test_null_rows_that_stay_are_no_change(spark):
    old = spark.createDataFrame([(None, "a"), ("u", "b"), ("u", "c")], "user_id string, business_id string")
    new = spark.createDataFrame([(None, "a"), ("u", "B"), ("u", "c")], "user_id string, business_id string")
    found = {tuple(r) for r in changed_rows(old, new).collect()}
    assert found == {("u", "b", "removed"), ("u", "B", "added")}
    assert changed_rows(new, new).isEmpty()


def test_profiles_follow_all_likers_in_any_blocks(spark):
    vectors = {"a": [1.0, 0.0], "b": [0.0, 1.0], "c": [-1.0, 0.0], "z": [0.0, 0.0]}
    likes = [("u", "a"), ("u", "new"), ("v", "a"), ("v", "b"), ("v", "new"), (None, "lone"), ("w", "alone"),
             ("x", "a"), ("x", "c"), ("x", "zero")]
    edges = spark.createDataFrame(likes, "user_id string, business_id string")
    targets = spark.createDataFrame(list(vectors.items()), "business_id string, embedding array<double>")
    for blocks in ((1024, 4096), (1, 2)):
        found = {r.business_id: r.recommended_business_ids
                 for r in cold_start_lists(edges, targets, 3, *blocks).collect()}
        assert found == {"new": ["a", "b", "z"], "lone": [], "alone": [], "zero": []}
    assert all(not r[1] for r in cold_start_lists(edges, targets.limit(0)).collect())


def test_lists_are_exact_however_the_known_vectors_are_divided(spark):
    import math
    import random
    rnd = random.Random(5)
    # made-up vectors and likes: each user likes two known businesses and a new one
    vectors = {f"k{i:03d}": [rnd.gauss(0, 1) for _ in range(3)] for i in range(200)}
    chosen = {f"new{i:02d}": rnd.sample(sorted(vectors), 2) for i in range(40)}
    edges = spark.createDataFrame([(f"u{new}", b) for new, own in chosen.items() for b in (new, *own)],
                                  "user_id string, business_id string")
    targets = spark.createDataFrame(list(vectors.items()), "business_id string, embedding array<double>")
    expected = {}
    for new, own in chosen.items():
        profile = [sum(x) for x in zip(*(vectors[b] for b in own))]
        cosine = {b: sum(x * y for x, y in zip(profile, v)) / math.hypot(*profile) / math.hypot(*v) for b, v in vectors.items()}
        expected[new] = sorted(vectors, key=lambda b: (-round(cosine[b], 9), b))[:5]
    for cells in (1, 12):
        assert {r[0]: r[1] for r in cold_start_lists(edges, targets, cells=cells, probes=1).collect()} == expected
