"""Runs of repeated words against a search that tries every period."""

import random

from pyspark.sql import functions as F

from likewise.llm.word_runs import find_runs, runs_of, strongest


def every_run(words, min_words, min_periods):
    """All runs as (start, length, period), by comparing each word with those 1, 2, 3 ... words later."""
    smallest = {}
    for q in range(1, len(words) // min_periods + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end - start >= q:
                smallest.setdefault((start, end + q - start), q)
            start = end + 1
    return sorted(((s, n, q) for (s, n), q in smallest.items() if n >= max(min_words, min_periods * q)),
                  key=lambda run: (run[0], run[2]))


def test_runs_equal_those_of_trying_every_period():
    draw = random.Random(7)
    for _ in range(600):
        texts = []
        for _ in range(draw.randint(1, 4)):  # made-up words, few different ones, with a repeated stretch in half
            words = [b"%d" % draw.randrange(draw.choice([1, 2, 3, 9])) for _ in range(draw.randint(0, 50))]
            if draw.random() < 0.5:
                words = words[:9] + words[:draw.randint(1, 8)] * draw.randint(1, 9) + words[:5]
            texts.append(words)
        limits = draw.choice([(24, 3), (2, 2), (6, 3), (25, 4)])
        found = [[tuple(run) for run in runs.tolist()] for runs in runs_of(texts, *limits)]
        assert found == [every_run(words, *limits) for words in texts]


def test_texts_with_runs_are_cut_to_one_period_and_odd_rows_have_none(spark):
    verse = "la li\tlo " * 9
    rows = [(1, f"one  two {verse}end", "x"), (1, "a " * 30 + "b " * 40, "x"), (None, None, None), (2, "", "y"),
            (3, " \n ", "y"), (4, "w " * 200_000, "z"), (5, "no run here", "z")]
    table = spark.createDataFrame(rows, "doc_id int, text string, runs string")
    found = find_runs(table).withColumn("best", strongest(F.col("runs")))
    got = [(r.doc_id, [tuple(run) for run in r.runs], r.collapsed, r.best and tuple(r.best)) for r in found.collect()]
    assert got == [(1, [(2, 27, 3)], "one two la li lo end", (2, 27, 3)),
                   (1, [(0, 30, 1), (30, 40, 1)], "a b", (30, 40, 1)), (None, [], "", None), (2, [], "", None),
                   (3, [], "", None), (4, [(0, 200_000, 1)], "w", (0, 200_000, 1)), (5, [], "no run here", None)]
    assert find_runs(table.limit(0)).count() == 0
