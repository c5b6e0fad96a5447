"""Neighbours by common likers against SQL and brute force, and training from published tables."""

import json
import math
import os
from collections import Counter
from itertools import permutations

import pytest

from likewise.jobs import common
from likewise.jobs import neighbors as J
from likewise.operators import co_likes
from likewise.operators.co_likes import co_liked_neighbors

from .oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    assert_same(J.co_liked_neighbors(spark, root), root, J.CO_LIKED_NEIGHBORS_SQL)


def test_a_user_who_likes_everything_is_cut_into_blocks(spark):
    # made-up likes: one user likes all forty businesses, the others three or one
    likes = {"all": [f"b{i:02d}" for i in range(40)], "one": ["b00"], None: ["b00", "b01"]}
    likes |= {f"u{n}": [f"b{(n * k) % 40:02d}" for k in (1, 3, 7)] for n in range(1, 30)}
    edges = sorted({(user, b) for user, own in likes.items() for b in own}, key=str)
    total = Counter(b for user, b in edges if user)
    shared = Counter(pair for user in {u for u, _ in edges if u}
                     for pair in permutations({b for u, b in edges if u == user}, 2))
    expected = []
    for own in total:
        partners = sorted((-round(n / math.sqrt(total[own] * total[b]), 9), b, n) for (a, b), n in shared.items() if a == own)
        expected += [(own, rank, b, n) for rank, (_, b, n) in enumerate(partners[:5], 1)]
    table = spark.createDataFrame(edges, "user_id string, business_id string")
    for block in (3, 128):
        got = [tuple(r)[:4] for r in co_liked_neighbors(table, block=block).collect()]
        assert sorted(got) == sorted(expected)


def test_one_large_basket_is_counted_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(co_likes, "TASK_PAIRS", 50)
    # made-up likes: one user with 60 businesses, which make 1,770 pairs; null ids and lonely businesses stay out
    edges = [("all", f"b{i:02d}") for i in range(60)] + [("one", "b00"), ("one", "b59"), ("lonely", "x"), (None, "b01"), ("one", None)]
    found = co_liked_neighbors(spark.createDataFrame(edges, "user_id string, business_id string"), k=2)
    assert found._jdf.queryExecution().executedPlan().toString().count(", 36), REPARTITION_BY_NUM") == 2
    rows = {(r.business_id, r["rank"]): (r.neighbor_id, r.shared) for r in found.collect()}
    assert len(rows) == 120 and rows["b00", 1] == ("b59", 2) and rows["b59", 1] == ("b00", 2)
    assert rows["b00", 2] == ("b01", 1) and rows["b01", 1] == ("b02", 1)


def test_no_likes_give_no_neighbours(spark):
    edges = spark.createDataFrame([(None, "b00"), ("one", None)], "user_id string, business_id string")
    assert co_liked_neighbors(edges).collect() == []
