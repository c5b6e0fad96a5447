import datetime as dt
import json
import os
import re

import pytest

from likewise.jobs import feed as FJ
from likewise.jobs import lookup as LJ

from .oracle import assert_same

DATE_TIME = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
DATE_ONLY = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def python_object(text):
    try:
        value = json.loads(text.strip(" \t\r\n\f\v"), parse_float=str)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def text_field(obj, key):
    v = obj.get(key)
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)


def python_review(obj):
    stars = obj.get("stars")
    stars = stars if isinstance(stars, int) and not isinstance(stars, bool) and -2**31 <= stars < 2**31 else None
    d = obj.get("date")
    date = None
    if isinstance(d, str) and DATE_TIME.match(d):
        try:
            date = dt.datetime.strptime(d, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            pass
    elif isinstance(d, str) and DATE_ONLY.match(d):
        try:
            date = dt.datetime.strptime(d, "%Y-%m-%d")
        except ValueError:
            pass
    return (text_field(obj, "review_id"), text_field(obj, "user_id"), text_field(obj, "business_id"),
            stars, date, text_field(obj, "text"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_read_matches_python_parser(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    from likewise.sources.tables import read_table
    feed = read_table(spark, root, "review_feed").collect()
    want_typed, want_bad = {}, set()
    for r in feed:
        obj = python_object(r.line)
        if obj is None:
            want_bad.add((r.source_file, r.line_no))
        else:
            want_typed[(r.source_file, r.line_no)] = python_review(obj)
    got = {(r.source_file, r.line_no): (r.review_id, r.user_id, r.business_id, r.stars,
                                        r.date.replace(tzinfo=None) if r.date else None, r.text)
           for r in FJ.review_feed_read(spark, root).collect()}
    bad = {(r.source_file, r.line_no) for r in FJ.review_feed_quarantine(spark, root).collect()}
    assert bad == want_bad
    assert got == want_typed


def test_feed_read_matches_sql(spark, sf001):
    assert_same(FJ.review_feed_read(spark, sf001), sf001, FJ.REVIEW_FEED_READ_SQL)
    assert_same(FJ.review_feed_quarantine(spark, sf001), sf001, FJ.REVIEW_FEED_QUARANTINE_SQL)


def test_odd_lines(spark):
    from likewise.operators.feed import quarantined, typed_reviews
    # made-up feed lines covering each odd form
    lines = ['{"review_id":"r1","stars":5,"date":"2022-02-03"}', '  {"review_id":"r2","stars":5.0} ',
             '{"review_id":"r3","stars":"5","date":"2022-02-30 12:00:00"}', '[{"review_id":"r4"}]',
             '{"review_id":"r5"', '', '\x00{"review_id":"r6"}', '{"review_id" "r7"}',
             '{"review_id":8,"user_id":77,"date":"yesterday"}', '{"review_id":"r9"} trailing',
             '{"review_id":"r10","useful":1,"stars":null}']
    feed = spark.createDataFrame([("f", i, dt.datetime(2022, 2, 3), l) for i, l in enumerate(lines)],
                                 "source_file string, line_no long, arrived_at timestamp, line string")
    typed = {r.line_no: r for r in typed_reviews(feed).collect()}
    assert sorted(typed) == [0, 1, 2, 8, 10]
    assert typed[0].stars == 5 and typed[0].date.replace(tzinfo=None) == dt.datetime(2022, 2, 3)
    assert typed[1].stars is None and typed[2].stars is None and typed[2].date is None
    assert typed[8].review_id == "8" and typed[8].user_id == "77" and typed[8].date is None
    assert sorted(r.line_no for r in quarantined(feed).collect()) == [3, 4, 5, 6, 7, 9]


def test_numbers_keep_their_text(spark):
    from likewise.operators.feed import typed_reviews
    # made-up feed lines with numbers where text is expected
    lines = ['{"review_id":7.10,"user_id":1e3,"business_id":"7.10","stars":5,"text":"a: 2.50 \\" b"}',
             '{"review_id":-0.50,"text":{"a":1.0},"stars":5.0}', '{"review_id":12,"user_id":1.5E-3,"stars":4}']
    feed = spark.createDataFrame([("f", i, dt.datetime(2022, 2, 3), l) for i, l in enumerate(lines)],
                                 "source_file string, line_no long, arrived_at timestamp, line string")
    got = {r.line_no: (r.review_id, r.user_id, r.business_id, r.stars, r.text) for r in typed_reviews(feed).collect()}
    assert got == {0: ("7.10", "1e3", "7.10", 5, 'a: 2.50 " b'), 1: ("-0.50", None, None, None, '{"a":1.0}'),
                   2: ("12", "1.5E-3", None, 4, None)}


def test_upsert_rules_and_idempotence(spark):
    from likewise.operators.feed import upsert_reviews
    t = dt.datetime
    snap = spark.createDataFrame(
        [("a", "u", "b", 3, t(2020, 1, 1), "old"), ("a", "u", "b", 3, t(2020, 1, 1), "old"),
         ("b", "u", "b", 2, t(2020, 1, 1), "keep"), ("b", "u", "b", 2, t(2020, 1, 1), "keep")],
        "review_id string, user_id string, business_id string, stars int, date timestamp, text string")
    feed = spark.createDataFrame(
        [("f1", 1, t(2022, 1, 2), "a", "u", "b", 5, t(2022, 1, 1), "new"),
         ("f2", 1, t(2022, 1, 1), "a", "u", "b", 1, t(2022, 1, 1), "older"),
         ("f1", 2, t(2022, 1, 2), "c", "u", "b", 4, None, "added"),
         ("f0", 3, t(2022, 1, 2), "c", "u", "b", 1, None, "lower file")],
        "source_file string, line_no long, arrived_at timestamp, review_id string, user_id string, "
        "business_id string, stars int, date timestamp, text string")
    once = upsert_reviews(snap, feed)
    got = sorted((r.review_id, r.text) for r in once.collect())
    assert got == [("a", "new"), ("b", "keep"), ("b", "keep"), ("c", "added")]
    twice = sorted((r.review_id, r.text) for r in upsert_reviews(once, feed).collect())
    assert twice == got


def test_request_parse_matches_sql(spark, sf001, data_root):
    assert_same(LJ.request_parse(spark, sf001), sf001, LJ.REQUEST_PARSE_SQL)
    odd = os.path.join(data_root, "odd")
    assert_same(LJ.request_parse(spark, odd), odd, LJ.REQUEST_PARSE_SQL)


def test_lookup_batch_matches_sql(spark, sf001):
    assert_same(LJ.lookup_batch(spark, sf001), sf001, LJ.LOOKUP_BATCH_SQL)


def test_responses_fixture(spark):
    from likewise.operators.lookup import lookup, response_json
    lists = spark.createDataFrame([("a", ["b", "c"]), ("solo", [])],
                                  "business_id string, recommended_business_ids array<string>")
    # made-up request bodies: hits, an empty list, misses, a null id and a broken body
    bodies = ['{"business_id": "a"}', '{"business_id": "a"}', '{"business_id": "solo"}',
              '{"business_id": "nope"}', '{"business_id": "A"}', '{"business_id": null}', '{"business_id"']
    reqs = spark.createDataFrame([(i + 1, dt.datetime(2022, 4, 1), b) for i, b in enumerate(bodies)],
                                 "request_id long, received_at timestamp, body string")
    responses, rejected = lookup(reqs, lists)
    got = {r.request_id: (r.business_id, r.code, r.recommended_business_ids, r.message) for r in responses.collect()}
    assert got == {1: ("a", "SUCCESS", ["b", "c"], None), 2: ("a", "SUCCESS", ["b", "c"], None),
                   3: ("solo", "SUCCESS", [], None), 4: ("nope", "FAILURE", None, "nope does not exist"),
                   5: ("A", "FAILURE", None, "A does not exist"), 6: (None, "FAILURE", None, "None does not exist")}
    assert [r.request_id for r in rejected.collect()] == [7]
    bodies = {r.request_id: json.loads(r.json) for r in response_json(responses).collect()}
    assert bodies[3] == {"code": "SUCCESS", "business_id": "solo", "recommended_business_ids": []}
    assert bodies[6] == {"code": "FAILURE", "message": "None does not exist", "business_id": None}


def test_response_json_parses_back(spark, sf001):
    rows = {r.request_id: r for r in LJ.lookup_batch(spark, sf001).collect()}
    for r in LJ.response_json(spark, sf001).collect():
        body = json.loads(r.json)
        src = rows[r.request_id]
        if src.code == "SUCCESS":
            assert set(body) == {"code", "business_id", "recommended_business_ids"}
            assert body["recommended_business_ids"] == list(src.recommended_business_ids)
        else:
            assert set(body) == {"code", "message", "business_id"} and body["message"] == src.message
        assert body["business_id"] == src.business_id
