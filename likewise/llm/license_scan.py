"""Detect licence mentions with ordered signature rules, in Spark SQL functions only.

A text is reduced to its lower-case words with single spaces between them.  A
rule's expression runs only where its keyword occurs, and no rule is looked at where
no anchor word occurs, so most texts cost a few substring searches.  A detection inside a span found by a higher-ranking rule
is dropped: "released under the MIT License" hides the bare name in it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .license_rules import ANCHORS, PHRASES, Rule, signature_rules

_SPAN = "struct<label:string,start:bigint,end:bigint,rank:int,weight:double>"


def _spaces(text: Column) -> Column:
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))).cast("bigint")


def word_spans(text: Column, pattern: Column) -> Column:
    """First word and end word of every match; ``text`` has one space before, between and after its words."""
    whole = F.concat(F.lit("(?<= )(?:"), pattern, F.lit(")(?= )"))
    matches = F.regexp_extract_all(text, whole, F.lit(0))
    gaps = F.split(text, whole, -1)
    start = F.struct(F.lit(-1).cast("bigint").alias("at"),
                     F.array().cast("array<struct<start:bigint,end:bigint>>").alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        first = state["at"] + _spaces(pair["gap"])
        last = first + _spaces(pair["match"])
        more = F.struct(last.alias("at"), F.concat(state["spans"], F.array(
            F.struct(first.alias("start"), (last + 1).alias("end")))).alias("spans"))
        return F.when(pair["match"].isNull(), state).otherwise(more)

    pairs = F.zip_with(gaps, matches, lambda g, m: F.struct(g.alias("gap"), m.alias("match")))
    return F.aggregate(pairs, start, step, lambda state: state["spans"])


def _rule_array(rules: tuple[Rule, ...]) -> Column:
    return F.array(*(F.struct(F.lit(r.label).alias("label"), F.lit(r.keyword).alias("keyword"),
                              F.lit(r.pattern).alias("pattern"), F.lit(r.rank).alias("rank"),
                              F.lit(r.weight).alias("weight")) for r in rules))


def _detections(text: Column, rules: tuple[Rule, ...], anchors: tuple[str, ...]) -> Column:
    """Spans of all rules whose keyword occurs in the text, if one of the anchors does."""
    likely = F.filter(_rule_array(rules), lambda r: F.contains(text, r["keyword"]))
    spans = F.flatten(F.transform(likely, lambda r: F.transform(
        word_spans(text, r["pattern"]),
        lambda s: F.struct(r["label"].alias("label"), s["start"].alias("start"), s["end"].alias("end"),
                           r["rank"].alias("rank"), r["weight"].alias("weight")))))
    occurs = reduce(Column.__or__, (F.contains(text, F.lit(a)) for a in anchors))
    return F.when(occurs, spans).otherwise(F.array().cast(f"array<{_SPAN}>"))


def _outranked(span: Column, spans: Column) -> Column:
    longer = lambda o: o["end"] - o["start"] > span["end"] - span["start"]
    return F.exists(spans, lambda o: (o["start"] <= span["start"]) & (o["end"] >= span["end"])
                    & ((o["rank"] < span["rank"]) | ((o["rank"] == span["rank"]) & longer(o))))


def find_licenses(documents: DataFrame, text_column: str = "text",
                  rules: tuple[Rule, ...] | None = None, anchors: tuple[str, ...] = ANCHORS,
                  phrases=PHRASES) -> DataFrame:
    """Add ``n_words``, ``phrase_hits`` and ``license_hits`` to every text.

    ``phrase_hits`` holds every place of the plain phrases; ``license_hits``
    what the ordered rules keep.  Both are arrays of label, start and end
    (words from 0, end exclusive), rank and weight.  Null and empty texts have
    no words and empty arrays.  Columns named like these are replaced.
    """
    rules = signature_rules() if rules is None else rules
    plain = tuple(Rule(label, phrase, 0, 0.8) for label, phrase in phrases)
    # lower() also changes letters outside A-Z, none of which begins or ends a word or occurs in a rule
    spaced = F.regexp_replace(F.lower(F.coalesce(F.col(text_column), F.lit(""))),
                              r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    words = F.col("_words")
    n_words = F.when(words == "  ", F.lit(0).cast("bigint")).otherwise(_spaces(words) - 1)
    return (documents.withColumn("_words", F.concat(F.lit(" "), F.trim(spaced), F.lit(" ")))
            .withColumns({"n_words": n_words, "phrase_hits": _detections(words, plain, tuple(p for _, p in phrases)),
                          "_all_hits": _detections(words, rules, anchors)})
            .withColumn("license_hits", F.array_distinct(
                F.filter("_all_hits", lambda s: ~_outranked(s, F.col("_all_hits")))))
            .drop("_words", "_all_hits"))
