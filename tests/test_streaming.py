"""Streams are fed file by file, stopped and restarted with the same progress folders."""

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from likewise.operators import baskets as B
from likewise.operators.feed import quarantined, typed_reviews
from likewise.operators.lookup import lookup
from likewise.sources.tables import read_table
from likewise.streaming.basket_stream import current_baskets, start_basket_stream
from likewise.streaming.feed_stream import read_ingested, start_feed_ingest
from likewise.streaming.first_answers import start_first_answers
from likewise.streaming.lookup_stream import read_responses, start_lookup_stream


def _drop_files(df, folder, parts, order_col):
    """Write ``df`` as ``parts`` Parquet files in ``order_col`` order, one folder per arrival."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(folder, f"arrival-{p:03d}")
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _move_in(src_paths, incoming):
    for path in src_paths:
        name = os.path.basename(path)
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                os.link(os.path.join(path, f), os.path.join(incoming, f"{name}-{f}"))


def _run(queries):
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def test_feed_stream_restart_loses_and_repeats_nothing(spark, sf001, workdir):
    feed = read_table(spark, sf001, "review_feed")
    staged = _drop_files(feed, os.path.join(workdir, "staged"), 4, "arrived_at")
    incoming = os.path.join(workdir, "incoming")
    os.makedirs(incoming)
    out, progress = os.path.join(workdir, "out"), os.path.join(workdir, "progress")
    _move_in(staged[:2], incoming)
    _run(start_feed_ingest(spark, incoming, out, progress, max_files_per_trigger=1))
    first = read_ingested(spark, out).count()
    _run(start_feed_ingest(spark, incoming, out, progress, max_files_per_trigger=1))
    assert read_ingested(spark, out).count() == first
    _move_in(staged[2:], incoming)
    _run(start_feed_ingest(spark, incoming, out, progress, max_files_per_trigger=1))
    key = ["source_file", "line_no"]
    got = read_ingested(spark, out)
    assert got.count() == got.select(*key).distinct().count()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, typed_reviews(feed).collect()))
    bad = read_ingested(spark, out, "quarantine")
    assert sorted(map(tuple, bad.collect())) == sorted(map(tuple, quarantined(feed).collect()))


def test_lookup_stream_answers_each_request_once(spark, sf001, workdir):
    reqs = read_table(spark, sf001, "lookup_requests")
    later = reqs.limit(5).withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 40 DAYS"))
    staged = _drop_files(reqs.unionByName(later), os.path.join(workdir, "staged"), 3, "received_at")
    incoming = os.path.join(workdir, "incoming")
    os.makedirs(incoming)
    lists = read_table(spark, sf001, "neighbor_index")
    out, progress = os.path.join(workdir, "out"), os.path.join(workdir, "progress")
    _move_in(staged[:1], incoming)
    _run(start_lookup_stream(spark, incoming, lists, out, progress, max_files_per_trigger=1))
    _move_in(staged[1:], incoming)
    _run(start_lookup_stream(spark, incoming, lists, out, progress, max_files_per_trigger=1))
    got = read_responses(spark, out)
    want, _ = lookup(reqs, lists)
    assert got.count() == got.select("request_id").distinct().count()
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_basket_stream_equals_batch_baskets(spark, workdir):
    # a made-up feed: two heavy users, a null user, re-sent lines and a broken line
    lines = []
    for i in range(8):
        lines.append(f'{{"review_id":"a{i}","user_id":"ua","business_id":"b{i % 5}","stars":5}}')
        lines.append(f'{{"review_id":"n{i}","user_id":null,"business_id":"b{i}","stars":5}}')
    for i in range(6):
        lines.append(f'{{"review_id":"c{i}","user_id":"uc","business_id":"b1","stars":5}}')
    lines += ['{"review_id":"a0","user_id":"ua","business_id":"b0","stars":5}', '{"broken"',
              '{"review_id":"x","user_id":"ux","business_id":"b9","stars":4}']
    base = dt.datetime(2022, 2, 1)
    feed = spark.createDataFrame(
        [(f"incoming/f{i % 3}.json", i, base + dt.timedelta(minutes=i), l) for i, l in enumerate(lines)],
        "source_file string, line_no long, arrived_at timestamp, line string")
    staged = _drop_files(feed, os.path.join(workdir, "staged"), 3, "arrived_at")
    incoming = os.path.join(workdir, "incoming")
    os.makedirs(incoming)
    out, progress = os.path.join(workdir, "out"), os.path.join(workdir, "progress")
    _move_in(staged[:1], incoming)
    _run(start_basket_stream(spark, incoming, out, progress, max_files_per_trigger=1))
    _move_in(staged[1:], incoming)
    _run(start_basket_stream(spark, incoming, out, progress, max_files_per_trigger=1))
    got = sorted(map(tuple, current_baskets(spark, out).collect()), key=str)
    want = B.active_baskets(B.user_baskets(B.positive_reviews(typed_reviews(feed))))
    assert got == sorted(map(tuple, want.collect()), key=str)
    assert {g[0] for g in got} == {"ua", None, "uc"}


def test_a_replayed_batch_counts_once_with_one_shuffle(spark, workdir):
    # made-up updates: the second batch was written twice, before and after a restart
    new = [("ua", 7, ["b1", "b2"]), (None, 6, ["b1"])]
    for folder, rows in {"batch=9/attempt=a": [("ua", 6, ["b1"]), ("ub", 8, []), ("uc", 5, ["b1"])],
                         "batch=10/attempt=b": new, "batch=10/attempt=c": new}.items():
        table = spark.createDataFrame(rows, "user_id string, length long, business_ids_list array<string>")
        table.write.parquet(os.path.join(workdir, "updates", folder))
    found = current_baskets(spark, workdir)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted(map(tuple, found.collect()), key=str) == sorted([*new, ("ub", 8, [])], key=str)


def test_a_late_repeat_is_not_answered_and_a_broken_body_keeps_its_id_free(spark, workdir):
    at = dt.datetime(2022, 5, 1)
    # made-up requests: id 1 comes again twice, id 2 first arrives cut off, id 3 never arrives whole
    days = [[(1, 5, '{"business_id":"b"}'), (1, 2, '{"business_id":"a"}'), (2, 3, '{"business_id":'), (3, 4, "[]")],
            [(1, 60 * 24 * 40, '{"business_id":"b"}'), (2, 60 * 24 * 41, '{"business_id":null}')],
            [(2, 60 * 24 * 80, '{"business_id":"a"}'), (4, 60 * 24 * 81, '{"business_id":"B"}')]]
    lists = spark.createDataFrame([("a", ["x", "y"]), ("b", [])], "business_id string, recommended_business_ids array<string>")
    incoming, out, progress = (os.path.join(workdir, name) for name in ("incoming", "out", "progress"))
    for rows in days:
        (spark.createDataFrame([(i, at + dt.timedelta(minutes=m), body) for i, m, body in rows],
                               "request_id long, received_at timestamp, body string")
         .coalesce(1).write.mode("append").parquet(incoming))
        _run(start_first_answers(spark, incoming, lists, out, progress))
    _run(start_first_answers(spark, incoming, lists, out, progress))
    got = {r.request_id: (r.received_at - at, r.code, r.recommended_business_ids, r.message)
           for r in spark.read.parquet(out).collect()}
    assert spark.read.parquet(out).count() == 3
    assert got == {1: (dt.timedelta(minutes=2), "SUCCESS", ["x", "y"], None),
                   2: (dt.timedelta(days=41), "FAILURE", None, "None does not exist"),
                   4: (dt.timedelta(minutes=60 * 24 * 81), "FAILURE", None, "B does not exist")}
