"""Properties: results do not depend on partitioning; baskets equal a brute-force count."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from likewise.jobs import common
from likewise.operators import baskets as B
from likewise.plans import training as T


@pytest.mark.parametrize("parts", [1, 7])
def test_repartitioning_changes_nothing(spark, sf001, parts):
    base = common.reviews(spark, sf001)
    moved = base.repartition(parts)
    assert sorted(map(tuple, B.build_interactions(moved).collect()), key=str) == \
        sorted(map(tuple, B.build_interactions(base).collect()), key=str)
    a = T.examples(T.prepare(base, 10), 2, 5).collect()
    b = T.examples(T.prepare(moved, 10), 2, 5).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


ids = st.sampled_from(["u1", "U1", "u1 ", "o'x", None])
items = st.sampled_from(["b1", "B1", "b2", "b2 ", "b3", None])
stars = st.sampled_from([None, 0, 3, 4, 5, 5, 5])
review_rows = st.lists(st.tuples(ids, items, stars), min_size=0, max_size=60)


def brute_force(rows):
    groups = {}
    for user, item, s in rows:
        if s is not None and s > 4:
            g = groups.setdefault(user, [0, set()])
            if item is not None:
                g[0] += 1
                g[1].add(item)
    return {u: (n, sorted(items)) for u, (n, items) in groups.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=review_rows)
def test_baskets_equal_brute_force(spark, rows):
    # generated reviews with null users, null businesses, repeats and near-duplicate ids
    df = spark.createDataFrame([(f"r{i}", u, b, s) for i, (u, b, s) in enumerate(rows)],
                               "review_id string, user_id string, business_id string, stars int")
    got = {r.user_id: (r.length, r.business_ids_list)
           for r in B.user_baskets(B.positive_reviews(df)).collect()}
    want = brute_force(rows)
    assert got == want
    counts = B.dataset_counts(df).first()
    active = {u: v for u, v in want.items() if v[0] > 5}
    assert counts.grouped_users == len(want)
    assert counts.users == len(active)
    assert counts.interactions == sum(len(v[1]) for v in active.values())
    assert counts.businesses == len({b for v in active.values() for b in v[1]})
