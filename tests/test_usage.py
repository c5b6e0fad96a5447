import os
from datetime import datetime

import pytest

from likewise.jobs import usage as J
from likewise.jobs.model import training_quality
from likewise.operators import usage as U

from .oracle import assert_same

CASES = [
    (J.unserved_demand, J.UNSERVED_DEMAND_SQL),
    (J.list_backtest, J.LIST_BACKTEST_SQL),
    (J.user_recommendations, J.USER_RECOMMENDATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, data_root, job, sql):
    root = os.path.join(data_root, "odd")
    assert_same(job(spark, root), root, sql)


def _reviews(spark, rows):
    rows = [(f"r{i}", user, business, stars, datetime(2020, 1, day) if day else None, "")
            for i, (user, business, stars, day) in enumerate(rows)]
    return spark.createDataFrame(
        rows, "review_id string, user_id string, business_id string, stars int, date timestamp, text string")


def _lists(spark):
    return spark.createDataFrame([("a", ["b", "x", "x", None]), ("b", []), ("c", ["x", "f", "y"])],
                                 "business_id string, recommended_business_ids array<string>")


def test_small_cases(spark):
    likes = [("u", b, 5, day) for b, day in (("a", 1), ("b", 2), ("c", 3), ("d", 4), ("e", None), ("a", 9))]
    reviews = _reviews(spark, likes + [("u", "f", 1, 5), ("v", "a", 5, 1), (None, "a", 5, 1)])
    backtest = {r.business_id: (r.transitions, r.hits) for r in U.list_backtest(reviews, _lists(spark)).collect()}
    assert backtest == {"a": (1, 1), "b": (1, 0), "c": (1, 0)}
    got = [tuple(r) for r in U.user_recommendations(reviews, _lists(spark)).orderBy("rank").collect()]
    assert got == [("u", 1, "x", 2), ("u", 2, "y", 1)]
    at = datetime(2022, 4, 1)
    requests = spark.createDataFrame(
        [(1, at, '{"business_id":"a"}'), (2, at, '{"business_id":"b"}'), (3, at, '{"business_id":"B"}'),
         (4, at, "{}"), (5, at, '{"business_id":null}'), (6, at, "[]")],
        "request_id bigint, received_at timestamp, body string")
    found = {(r.business_id, r.requests, r.listed, r.trainable)
             for r in U.unserved_demand(requests, _lists(spark), reviews).collect()}
    assert found == {("b", 1, True, True), ("B", 1, False, False), (None, 2, False, False)}


def test_learned_neighbours_mostly_share_the_category(spark, sf001):
    rows = training_quality(spark, sf001).collect()
    assert len(rows) == 8 and all(r.businesses > 0 for r in rows)
    assert 2 * sum(r.same_category for r in rows) >= sum(r.neighbors for r in rows)


def test_category_agreement_ignores_unknown_categories(spark):
    ranked = spark.createDataFrame([("a", "b"), ("a", "c"), ("a", "x"), ("b", "a"), ("x", "a")], "business_id string, neighbor_id string")
    ids = spark.createDataFrame([("a",), ("b",), ("c",), ("x",), ("y",)], "business_id string")
    known = spark.createDataFrame([("a", "p"), ("b", "p"), ("c", "q"), ("x", None), ("z", "r")], "business_id string, category string")
    got = {tuple(r) for r in U.category_agreement(ranked, ids, known).collect()}
    assert got == {("p", 2, 3, 2), ("q", 1, 0, 0)}
