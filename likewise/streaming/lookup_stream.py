"""Answering lookup requests as they arrive, against neighbour lists loaded once at start."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.lookup import parse_requests, respond
from ..session import cut_lineage

REQUEST_SCHEMA = "request_id bigint, received_at timestamp, body string"


def start_lookup_stream(spark: SparkSession, source: str, neighbor_lists: DataFrame, out_dir: str,
                        checkpoint_dir: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None, dedupe_delay: str | None = None):
    """Start the response sink ``<out>/responses`` and the rejected sink ``<out>/rejected``.

    The neighbour lists are checkpointed once when the job starts, so every
    micro-batch answers from the same snapshot.  A request id answered once is
    remembered in the streaming state and never answered again.  That state
    holds every id seen; ``dedupe_delay`` bounds it with a watermark on
    ``received_at`` when repeats are known to arrive within that delay.
    """
    snapshot = cut_lineage(neighbor_lists.select("business_id", "recommended_business_ids"))
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    requests = reader.parquet(source)
    if dedupe_delay:
        requests = requests.withWatermark("received_at", dedupe_delay)
    parsed = parse_requests(requests, within_watermark=dedupe_delay is not None, keep_body=True)
    answers = respond(parsed.where(F.col("valid")), snapshot)
    rejected = parsed.where(~F.col("valid")).select("request_id", "received_at", "body")
    queries = []
    for name, frame in (("responses", answers), ("rejected", rejected)):
        writer = (frame.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", f"{checkpoint_dir}/{name}"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        queries.append(writer.start(f"{out_dir}/{name}"))
    return queries


def read_responses(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/responses")
