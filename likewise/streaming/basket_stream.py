"""Active baskets kept current from the review feed with a stateful streaming aggregation.

Per user the state holds the like count and the set of liked businesses.
Each micro-batch emits the users it changed; they are appended under the
batch id.  The current baskets are, per user, the row of the latest batch.
A replayed micro-batch after a restart writes an identical copy under the same
batch id, which the reader counts once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.baskets import ACTIVITY_THRESHOLD, LIKE_THRESHOLD
from ..operators.feed import typed_from_marked, with_readability
from .feed_stream import read_feed_stream


def start_basket_stream(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None,
                        like_threshold: int = LIKE_THRESHOLD):
    marked = with_readability(read_feed_stream(spark, source, max_files_per_trigger))
    likes = typed_from_marked(marked.where(F.col("_readable"))).where(F.col("stars") > like_threshold)
    state = likes.groupBy("user_id").agg(
        F.count("business_id").alias("length"), F.collect_set("business_id").alias("_set"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.select("user_id", "length", F.array_sort("_set").alias("business_ids_list"))
         .write.mode("errorifexists")
         .parquet(f"{out_dir}/updates/batch={batch_id}/attempt={uuid.uuid4().hex[:12]}"))

    writer = (state.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_baskets(spark: SparkSession, out_dir: str,
                    activity_threshold: int = ACTIVITY_THRESHOLD) -> DataFrame:
    """Latest basket per user across batches, kept when its count passes the threshold."""
    updates = spark.read.parquet(f"{out_dir}/updates")
    latest = updates.groupBy("user_id").agg(F.max(F.struct("batch", "length", "business_ids_list")).alias("_l"))
    return (latest.select("user_id", F.col("_l.length").alias("length"),
                          F.col("_l.business_ids_list").alias("business_ids_list"))
            .where(F.col("length") > activity_threshold))
