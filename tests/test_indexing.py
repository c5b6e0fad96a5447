import pytest

from likewise.jobs import indexing as J
from likewise.operators import indexing as I

from .oracle import assert_same

CASES = [
    (J.user_index, J.USER_INDEX_SQL),
    (J.item_index, J.ITEM_INDEX_SQL),
    (J.user_split, J.USER_SPLIT_SQL),
    (J.user_batches, J.USER_BATCHES_SQL),
    (J.user_range, J.USER_RANGE_SQL),
    (J.batch_baskets, J.BATCH_BASKETS_SQL),
    (J.encode_interactions, J.ENCODE_INTERACTIONS_SQL),
    (J.decode_ordinals, J.DECODE_ORDINALS_SQL),
    (J.user_items, J.USER_ITEMS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_batches_of_ten(spark, sf001):
    assert_same(J.user_batches(spark, sf001, batch_size=10), sf001, J.user_batches_sql(10))
    assert_same(J.batch_baskets(spark, sf001, batch_size=10), sf001, J.batch_baskets_sql(10))


@pytest.mark.parametrize("u,t,vs,ve,nt,nv", [
    (10, 7, 8, 9, 0, 0), (90, 62, 63, 89, 0, 0), (143, 100, 101, 142, 1, 0),
    (336, 235, 236, 335, 2, 0), (337, 235, 236, 336, 2, 1), (1073, 751, 752, 1072, 7, 3)])
def test_split_bounds(u, t, vs, ve, nt, nv):
    s = I.split_bounds(u)
    assert (s.train_end, s.validation_start, s.validation_end) == (t, vs, ve)
    assert (s.batches("train", 100), s.batches("validation", 100)) == (nt, nv)


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_dense_index_ignores_partitioning(spark, parts):
    # made-up ids for the test, including case and space variants
    ids = ["b", "a", "B", "a ", "é", "z", "A", "aa", "b"] * 3
    df = spark.createDataFrame([(x,) for x in ids] + [(None,)], "business_id string").repartition(parts)
    out = I.dense_index(df, "business_id", "business_idx")
    got = sorted((r.business_idx, r.business_id) for r in out.frame.collect())
    want = list(enumerate(sorted(set(ids))))
    assert got == want and out.size == len(want)


def test_user_items_exact_match(spark):
    # made-up interactions: quotes, case and space variants of one id
    edges = spark.createDataFrame(
        [("o'x", "b1"), ("O'X", "b2"), ("o'x ", "b3"), (None, "b4"), ('say "hi"', "b5")],
        "user_id string, business_id string")
    wanted = spark.createDataFrame([("o'x",), (None,), ('say "hi"',), ("nobody",)], "user_id string")
    got = sorted(tuple(r) for r in I.user_items(edges, wanted).collect())
    assert got == [("o'x", "b1"), ('say "hi"', "b5")]


def test_dense_index_offsets_across_many_range_partitions(spark):
    keys = {"spark.sql.shuffle.partitions": "13", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {k: spark.conf.get(k) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    try:
        # made-up ids spread over many range partitions
        ids = [f"id{(i * 7919) % 5000:05d}" for i in range(5000)]
        df = spark.createDataFrame([(x,) for x in ids], "business_id string").repartition(9)
        out = I.dense_index(df, "business_id", "business_idx")
        got = sorted((r.business_idx, r.business_id) for r in out.frame.collect())
        assert got == list(enumerate(sorted(set(ids)))) and out.size == 5000
        assert out.frame.rdd.getNumPartitions() > 1
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
