import pytest

from likewise.jobs import sampling as J

from .oracle import assert_same


@pytest.mark.parametrize("name", ["positive_pairs", "batch_labels", "negative_samples",
                                  "training_examples"])
def test_matches_sql_batches_of_ten(spark, sf001, name):
    job = getattr(J, name)
    sql = getattr(J, f"{name}_sql")(2, 10, 42)
    assert_same(job(spark, sf001, epochs=2, batch_size=10, seed=42), sf001, sql)


def test_default_parameters(spark, sf001):
    assert_same(J.training_examples(spark, sf001), sf001, J.TRAINING_EXAMPLES_SQL)
    assert_same(J.pair_check(spark, sf001), sf001, J.PAIR_CHECK_SQL)


def test_pair_laws(spark, sf001):
    pairs = J.positive_pairs(spark, sf001, epochs=3, batch_size=10, seed=7).collect()
    assert pairs and all(p.business_input != p.business_target for p in pairs)
    assert len({(p.epoch, p.user_id) for p in pairs}) == len(pairs)
    again = J.positive_pairs(spark, sf001, epochs=3, batch_size=10, seed=7).collect()
    assert sorted(map(tuple, pairs)) == sorted(map(tuple, again))


def test_label_share_near_two_thirds(spark):
    from pyspark.sql import functions as F
    from likewise.operators.sampling import batch_label
    df = spark.range(30000).select(F.lit(0).alias("epoch"), F.lit("train").alias("split"),
                                   F.col("id").alias("batch_id"))
    share = df.select(F.avg(batch_label(42)).alias("s")).first()["s"]
    assert abs(share - 2 / 3) < 0.01


def test_pairs_uniform_over_ordered_pairs(spark):
    from likewise.operators.sampling import positive_pairs
    # a made-up basket of three businesses drawn over many epochs
    baskets = spark.createDataFrame([("train", 0, "u", f"b{i}", i) for i in range(3)],
                                    "split string, batch_id long, user_id string, business_id string, "
                                    "business_idx long")
    rows = positive_pairs(baskets, None, epochs=6000, seed=1).collect()
    counts = {}
    for r in rows:
        counts[(r.business_input, r.business_target)] = counts.get((r.business_input, r.business_target), 0) + 1
    assert len(counts) == 6 and all(abs(c - 1000) < 150 for c in counts.values())


def test_strict_check_fails_on_equal_sides(spark):
    from likewise.operators.sampling import pair_check
    bad = spark.createDataFrame([(1, 1), (1, 2)], "business_input long, business_target long")
    assert pair_check(bad).first().same_side == 1
    with pytest.raises(Exception):
        pair_check(bad, strict=True).collect()


def test_single_business_basket_gives_no_pair_or_fails_strictly(spark):
    from likewise.operators.sampling import positive_pairs
    # made-up baskets: one user with two businesses, one with a single business
    baskets = spark.createDataFrame([("train", 0, "two", "b1", 1), ("train", 0, "two", "b2", 2),
                                     ("train", 0, "one", "b1", 1)],
                                    "split string, batch_id long, user_id string, business_id string, "
                                    "business_idx long")
    rows = positive_pairs(baskets, None, epochs=3).collect()
    assert {r.user_id for r in rows} == {"two"} and len(rows) == 3
    with pytest.raises(Exception, match="single business"):
        positive_pairs(baskets, None, epochs=1, strict=True).collect()
