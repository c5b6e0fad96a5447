"""Each operator applied to a whole table: functions of (spark, root) that return a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources.tables import read_table
from . import (benchmark_hits, bpe, license_scan, near_copies, packing, repeated_passages, secrets, token_alignment,
               toxicity, url_filter, vector_search, warc, word_runs)


def _digest(parts: Column) -> Column:
    return F.sha2(F.array_join(parts, ","), 256)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page's URL, by rule or else by the trained trees."""
    return (url_filter.judge(read_table(spark, root, "pages").select("page_id", "url"))
            .select("page_id", "host", "path", "rule", "verdict", "block_score"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document, decode it again, and give token counts and digests of both.

    The ids' digest is taken over little-endian unsigned 32-bit integers.
    """
    vocabulary = bpe.load_vocabulary(spark)
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    encoded = bpe.encode(documents, vocabulary).drop("text")
    return bpe.decode(encoded, vocabulary).select(
        "doc_id", (F.octet_length("tokens") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def archive_records(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives, normalise these, and read every record back by its offset."""
    folder = scratch_path(spark, "warc")
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    crawled = warc.write_archives(pages, f"{folder}/crawled")
    records = warc.read_records(warc.normalise(crawled, f"{folder}/normalised"))
    return records.select(F.col("record_id").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", F.col("refers_to").cast("bigint").alias("refers_to"))


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Licence labels of every document, with the places of the plain phrases and a score."""
    found = license_scan.find_licenses(read_table(spark, root, "documents").select("doc_id", "text"))
    plain, ruled = F.col("phrase_hits"), F.col("license_hits")

    def labels(hits: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(hits["label"])), ",")

    both = F.concat(plain, ruled)
    return found.select(
        "doc_id", "n_words", F.size(plain).cast("bigint").alias("n_base"),
        F.array_min(plain["start"]).alias("first_word"), F.array_max(plain["start"]).alias("last_word"),
        labels(plain).alias("base_labels"), labels(both).alias("labels"),
        F.coalesce(F.array_max(both["weight"]), F.lit(0.0)).alias("score"))


def copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_copies.group_near_copies(read_table(spark, root, "documents"), k=3, share=(90, 100))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a network trained on labelled ones.

    Documents whose id has a CRC-32 divisible by five are held out of training.
    """
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels")
    network = toxicity.fit(documents, labels.where(~held_out()))
    return toxicity.score(documents, network).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def passage_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Documents that share a passage with another, and where the passages stand."""
    found = repeated_passages.find_repeats(read_table(spark, root, "documents"))
    words = F.aggregate("passages", F.lit(0).cast("bigint"), lambda n, p: n + p["end"] - p["start"])
    return found.withColumn("n_repeated", words)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others."""
    return vector_search.top_k(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts of the basic kinds and all spans as kind:start:end."""
    found = secrets.find_secrets(read_table(spark, root, "documents").select("doc_id", "text"))
    basic = [r.kind for r in secrets.BASE_RULES]

    def listed(spans: Column) -> Column:
        return F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, basic),
                        _digest(listed(F.filter("secrets", lambda s: s["kind"].isin(basic)))).alias("base_sha256"),
                        F.array_join(listed(F.col("secrets")), ",").alias("spans"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document stand in passages of benchmark items, and of which items."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    found = benchmark_hits.find_items(documents, read_table(spark, root, "benchmark"))
    return benchmark_hits.with_hit_counts(found).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        _digest(F.col("items")).alias("items_sha256"), "contaminated")


def run_digests(documents: DataFrame) -> DataFrame:
    """Each document's runs of repeated words: their number, the strongest one, and digests.

    One digest covers the runs, a line of start, length and period each; the
    other covers the text with every run cut to its first period.
    """
    found = word_runs.find_runs(documents).withColumn("strongest", word_runs.strongest(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.col("strongest")
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), best["start"].alias("start"),
        best["length"].alias("length"), best["period"].alias("period"),
        F.floor(1000 * best["length"] / best["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def tokenizer_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How two tokenizers' tokens of every document line up, and how common their links are in the whole table."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    aligned = token_alignment.align(documents, token_alignment.load_models(spark)).drop("text")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return token_alignment.count_links(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens packed into sequences of 2,048, each document followed by id 0."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    pieces = packing.cut_documents(documents, packing.load_vocabulary(spark))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
