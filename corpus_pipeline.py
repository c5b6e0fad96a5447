"""Prepare a corpus for training: filter, keep one of each group of copies, clean and encode.

``STAGES`` lists the stages in order.  Each takes (spark, docs, root), where
``docs`` is what the stage before it kept and ``root`` holds the other tables,
and works on all of it.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likewise.llm import benchmark_hits, bpe, near_copies, secrets, toxicity
from likewise.llm.jobs import held_out
from likewise.session import cut_lineage
from likewise.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that the classifier scores below one half."""
    network = toxicity.fit(docs, read_table(spark, root, "labels").where(~held_out()))
    return toxicity.score(docs, network, output="_toxicity").where("_toxicity < 0.5").select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each group of near-copies: that of the smallest id, or any row where no copy has an id.

    Rows are told apart by a key of their own, as ids may repeat or be null.  It
    is written with the rows, so that every later read sees the same key.
    """
    keyed = cut_lineage(docs.withColumn("_row", F.monotonically_increasing_id()))
    groups = near_copies.group_near_copies(keyed, "_row").join(keyed.select("_row", "doc_id"), "_row")
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    kept = groups.groupBy("component_id").agg(F.min_by("_row", first).alias("_row"))
    return keyed.join(kept, "_row", "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents of which benchmark passages make up less than a twentieth."""
    found = benchmark_hits.with_hit_counts(benchmark_hits.find_items(docs, read_table(spark, root, "benchmark")))
    return found.where(~F.col("contaminated")).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace every secret by a mask; ``n_chars`` follows where a text changes."""
    found = secrets.find_secrets(docs, output="_secrets")
    masked = found.withColumn("text", secrets.masked(F.col("text"), F.col("_secrets")))
    length = F.when(F.size("_secrets") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return masked.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, packed as little-endian 32-bit integers."""
    encoded = bpe.encode(docs, bpe.load_vocabulary(spark))
    return encoded.select("doc_id", "lang", "source", (F.octet_length("tokens") / 4).cast("bigint").alias("n_tokens"),
                          "tokens")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", keep_one_copy),
    ("benchmark passages", drop_contaminated),
    ("secrets", mask_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table, writing each stage's result before the next reads it."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, root))
    return docs
