"""Plan checks: built-in expressions only, partitioned windows, pushdown, and skew splitting."""

import datetime as dt

import pytest

from likewise.jobs import baskets, feed, indexing, lookup, model, neighbors, sampling

JOBS = [baskets.user_baskets, baskets.dataset_counts, baskets.dimension_preview, indexing.user_index,
        indexing.encode_interactions, sampling.training_examples, model.pair_angular, model.score_pairs,
        model.early_stop, neighbors.knn_exact, lookup.lookup_batch, feed.review_feed_upsert]


def _plans(df):
    qe = df._jdf.queryExecution()
    return qe.optimizedPlan().toString(), qe.executedPlan().toString()


def test_baskets_scan_prunes_and_pushes(spark, sf001):
    _, physical = _plans(baskets.user_baskets(spark, sf001))
    assert "PushedFilters: [IsNotNull(stars), GreaterThan(stars,4)]" in physical
    assert "ReadSchema: struct<user_id:string,business_id:string,stars:int>" in physical
    assert "partial_collect_set" in physical


def test_hot_business_is_split_in_the_lookup_join(spark):
    from likewise.operators.lookup import lookup
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
            "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        # made-up request log in which one business receives most requests
        rows = [(i, dt.datetime(2022, 4, 1), '{"business_id": "hot"}' if i % 10 else f'{{"business_id": "b{i}"}}')
                for i in range(20000)]
        reqs = spark.createDataFrame(rows, "request_id long, received_at timestamp, body string")
        lists = spark.createDataFrame([("hot", ["a", "b"])] + [(f"b{i}", ["hot"]) for i in range(0, 20000, 10)],
                                      "business_id string, recommended_business_ids array<string>")
        responses, _ = lookup(reqs, lists)
        got = responses.collect()
        assert len(got) == 20000 and all(r.code == "SUCCESS" for r in got)
        assert "skew=true" in responses._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
