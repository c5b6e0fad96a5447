import pytest

from likewise.jobs import baskets as J

from .oracle import assert_same

CASES = [
    (J.positive_reviews, J.POSITIVE_REVIEWS_SQL),
    (J.user_review_counts, J.USER_REVIEW_COUNTS_SQL),
    (J.user_baskets, J.USER_BASKETS_SQL),
    (J.active_baskets, J.ACTIVE_BASKETS_SQL),
    (J.interactions, J.INTERACTIONS_SQL),
    (J.distinct_users, J.DISTINCT_USERS_SQL),
    (J.distinct_items, J.DISTINCT_ITEMS_SQL),
    (J.dataset_counts, J.DATASET_COUNTS_SQL),
    (J.dimension_preview, J.DIMENSION_PREVIEW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_odd_tables(spark, data_root):
    import os
    root = os.path.join(data_root, "odd")
    assert_same(J.user_baskets(spark, root), root, J.USER_BASKETS_SQL)
    assert_same(J.interactions(spark, root), root, J.INTERACTIONS_SQL)
    assert_same(J.dataset_counts(spark, root), root, J.DATASET_COUNTS_SQL)


def test_approx_counts_within_error(spark, sf001):
    exact = J.dataset_counts(spark, sf001).first().asDict()
    approx = J.approx_dataset_counts(spark, sf001).first().asDict()
    for key, value in exact.items():
        assert abs(approx[key] - value) <= 0.05 * value
