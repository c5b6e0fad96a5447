"""JSON bodies with content after the object, and key ranges for databases that ignore case."""

import pytest

from likewise.functions.jsontext import is_json_object, trimmed


def test_only_one_whole_object_counts(spark):
    good = ['{"business_id":"a"}', ' {"a":[1,{"b":"]"}]}\n', "{}"]
    bad = ['{"business_id":"a"}]', '{"business_id":"a"}] junk', '{"business_id":"a"}],[1', '{"a":1},{"a":2}',
           '{"a":1},"x', "[1]", '{"a":1', "", None]
    rows = spark.createDataFrame([(t, t in good) for t in good + bad], "text string, expected boolean")
    shown = rows.select("text", "expected", is_json_object("text").alias("ok")).collect()
    assert [(r.text, r.ok) for r in shown] == [(r.text, r.expected) for r in shown]


def test_only_ascii_white_space_is_trimmed_and_without_a_regular_expression(spark):
    ends = " \t\n\x0b\f\r"
    expected = {f"{ends}a b{ends}": "a b", ends: "", "": "", None: None, "\u00a0a\u3000 ": "\u00a0a\u3000", "é\n": "é", " 🙂": "🙂"}
    rows = spark.createDataFrame(list(expected.items()), "text string, expected string")
    shown = rows.select("text", "expected", trimmed("text").alias("got"))
    assert [(r.text, r.got) for r in shown.collect()] == list(expected.items())
    assert "regexp" not in shown._jdf.queryExecution().executedPlan().toString()
