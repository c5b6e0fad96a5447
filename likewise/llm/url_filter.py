"""Allow or block URLs: listed rules first, gradient-boosted trees for the rest.

The trees see lexical features only: lengths, path depth, digit ratio,
character entropy, parameter counts and how often labelled URLs with the same
host suffix are blocked.  They learn from labelled URLs.  By default a URL is
labelled blocked if a block rule decides it, and not blocked if an allow rule or
no rule does: what the rules leave open also shows how rare blocked URLs are
among those of a kind.
"""

from __future__ import annotations

import math
from collections import Counter

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DoubleType

from ..session import cut_lineage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: (host, path, verdict); a rule holds for its host and all subdomains.
RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block"))
TRAINING_ROWS = 50_000
TREES = 20
DEPTH = 4


def split_url(urls: DataFrame, url_column: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both are empty for null and for text without ``://``."""
    rest = F.regexp_extract(F.coalesce(F.col(url_column), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    return (urls.withColumn("host", F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER))
            .withColumn("path", F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)))


def apply_rules(urls: DataFrame, rules=RULES) -> DataFrame:
    """Add ``rule`` and ``rule_verdict`` of the longest fitting rule; null where none fits."""
    def fits(host: str, path: str) -> Column:
        return ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)

    ranked = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    rule = F.coalesce(*(F.when(fits(h, p), F.lit(h + p)) for h, p, _ in ranked), F.lit(None).cast("string"))
    verdict = F.coalesce(*(F.when(F.col("rule") == h + p, F.lit(v)) for h, p, v in ranked),
                         F.lit(None).cast("string"))
    return urls.withColumn("rule", rule).withColumn("rule_verdict", verdict)


@arrow_udf(ArrayType(DoubleType()))
def lexical_features(urls: pa.Array) -> pa.Array:
    rows = []
    for url in urls.to_pylist():
        url = url or ""
        rest, _, query = url.partition("#")[0].partition("?")
        host, _, path = rest.partition("://")[2].partition("/")
        n = max(1, len(url))
        entropy = math.log2(n) - sum(c * math.log2(c) for c in Counter(url).values()) / n
        digits = sum(c.isdigit() for c in url)
        rows.append([float(x) for x in (
            len(url), len(host), len(path), host.count("."), sum(map(bool, path.split("/"))), digits / n, entropy,
            query.count("=") + query.count("&"), len(query), url.startswith("https"), "-" in host)])
    return pa.array(rows, pa.list_(pa.float64()))


def suffix_rates(labelled: DataFrame) -> DataFrame:
    """How often labelled URLs with a host suffix of one or two names are blocked, smoothed towards a half."""
    return (labelled.select(F.explode(F.array(*_suffixes())).alias("suffix"), "label")
            .groupBy("suffix").agg(((F.sum("label") + 1) / (F.count("*") + 2)).alias("rate")))


def _suffixes() -> list[Column]:
    return [F.substring_index("host", ".", -k) for k in (1, 2)]


def _with_features(urls: DataFrame, rates: DataFrame, url_column: str) -> DataFrame:
    out = urls
    for k, suffix in enumerate(_suffixes()):
        known = rates.select(F.col("suffix").alias(f"_suffix{k}"), F.col("rate").alias(f"_rate{k}"))
        out = out.withColumn(f"_suffix{k}", suffix).join(known, f"_suffix{k}", "left")
    rest = F.array(*(F.coalesce(f"_rate{k}", F.lit(0.5)) for k in range(2)))
    features = array_to_vector(F.concat(lexical_features(F.col(url_column)), rest))
    return out.withColumn("features", features).drop("_suffix0", "_suffix1", "_rate0", "_rate1")


def _training_sample(labelled: DataFrame, most: int) -> DataFrame:
    """At most ``most`` decided and as many undecided URLs, each with the number of URLs that it stands for."""
    counts = {r["decided"]: r["count"] for r in labelled.groupBy("decided").count().collect()}
    decided, open_ones = (
        labelled.where(F.col("decided") == known).orderBy(F.xxhash64("url"), "url").limit(most)
        .withColumn("weight", F.lit(max(1.0, counts.get(known, 0) / most))) for known in (True, False))
    return decided.union(open_ones)


def judge(urls: DataFrame, url_column: str = "url", rules=RULES, labelled: DataFrame | None = None,
          training_rows: int = TRAINING_ROWS, trees: int = TREES, depth: int = DEPTH) -> DataFrame:
    """Add host, path, rule, verdict ("allow" or "block") and ``block_score`` to every URL.

    ``labelled`` (url, label: 1 for block) trains the trees; by default all
    ``urls`` do, and those outside the rules count as not blocked.  The suffix
    statistics count all labelled URLs; the trees are fitted on at most
    ``training_rows`` of them, taken by the hash of the URL, and as many of
    those outside the rules, each weighted by how many it stands for.  With
    fewer than two different labels there is nothing to learn, and URLs outside
    the rules get the one known label, or "allow".

    ``block_score`` is null where a rule decides.  Null, empty and malformed
    URLs have an empty host and path and are judged like any other.  Columns
    named like the added ones are replaced.
    """
    added = ("host", "path", "rule", "rule_verdict", "features", "block_score", "verdict")
    parsed = apply_rules(split_url(urls.drop(*(c for c in added if c != url_column)), url_column), rules)
    if labelled is None:
        labelled = parsed.select(
            F.col(url_column).alias("url"), "host", F.col("rule").isNotNull().alias("decided"),
            F.when(F.col("rule_verdict") == "block", 1.0).otherwise(0.0).alias("label"))
    else:
        labelled = split_url(labelled.select("url", F.col("label").cast("double"), F.lit(True).alias("decided"))).where(
            "label is not null")
    rates = cut_lineage(suffix_rates(labelled))
    sample = cut_lineage(_with_features(_training_sample(labelled, training_rows), rates, "url")
                         .select("features", "label", "weight")).coalesce(4)
    seen = [r[0] for r in sample.select("label").distinct().collect()]
    if len(seen) < 2:
        out = parsed.withColumn("block_score", F.when(F.col("rule").isNull(), F.lit(float(seen[0]) if seen else 0.0)))
    else:
        trainer = GBTClassifier(maxIter=trees, maxDepth=depth, seed=7, predictionCol="_label")
        model = trainer.setProbabilityCol("_p").setRawPredictionCol("_raw").setWeightCol("weight").fit(sample)
        scored = model.transform(_with_features(parsed, rates, url_column))
        out = scored.withColumn("block_score", F.when(F.col("rule").isNull(), vector_to_array("_p")[1])).drop(
            "_p", "_raw", "_label", "features")
    learned = F.when(F.col("block_score") > 0.5, "block").otherwise("allow")
    return out.withColumn("verdict", F.coalesce("rule_verdict", learned)).drop("rule_verdict")
