"""Continuous ingestion of the raw review feed into a typed table and a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.feed import FEED_COLUMNS, typed_from_marked, with_readability

FEED_SCHEMA = "source_file string, line_no bigint, arrived_at timestamp, line string"


def read_feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream of new Parquet files under ``source`` (a folder or a glob)."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def start_feed_ingest(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None,
                      processing_time: str = "1 minute"):
    """Start two exactly-once file sinks: ``<out>/typed`` and ``<out>/quarantine``.

    Each sink records committed files in its metadata log and each query keeps
    its source offsets in ``checkpoint_dir``, so a restart resumes where the
    last committed micro-batch ended.
    """
    marked = with_readability(read_feed_stream(spark, source, max_files_per_trigger))
    typed = typed_from_marked(marked.where(F.col("_readable")))
    bad = marked.where(~F.col("_readable")).select(*FEED_COLUMNS)
    queries = []
    for name, frame in (("typed", typed), ("quarantine", bad)):
        writer = (frame.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", f"{checkpoint_dir}/{name}"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
        queries.append(writer.start(f"{out_dir}/{name}"))
    return queries


def read_ingested(spark: SparkSession, out_dir: str, name: str = "typed") -> DataFrame:
    """The committed content of one sink."""
    return spark.read.parquet(f"{out_dir}/{name}")
