import json
import os

import pytest


def test_review_json_reader_variations(spark, workdir):
    from likewise.sources.reviews import read_reviews_json
    # made-up JSON lines: one per documented variation of the raw input
    lines = ['{"review_id":"r1","user_id":"u1","business_id":"b1","stars":5,"date":"2018-01-02 03:04:05","text":"ok"}',
             '{"review_id":"r2","stars":5,"extra":1}', '{"review_id":"r3","stars":5.0}',
             '{"review_id":"r4","stars":"5"}', '{"review_id":"r5","date":"2018-01-02"}',
             '{"review_id":"r6","date":"nope","stars":4}', '{"review_id":"r7","user_id":7}', '{"review_id":"r8"']
    path = os.path.join(workdir, "reviews.json")
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    rows = {r.review_id: r for r in read_reviews_json(spark, path).collect()}
    assert rows["r1"].stars == 5 and rows["r1"].text == "ok"
    assert rows["r2"].stars == 5
    assert rows["r3"].stars is None and rows["r4"].stars is None
    assert rows["r5"].date.hour == 0 and rows["r6"].date is None and rows["r6"].stars == 4
    assert rows["r7"].user_id == "7"
    assert None in rows
    as_double = {r.review_id: r.stars for r in read_reviews_json(spark, path, stars_as_double=True).collect()}
    assert as_double["r3"] == 5.0 and as_double["r4"] is None
