"""Streaming jobs run over the whole feed or request log until no input is left.

Each run takes fresh output and progress folders under the checkpoint root;
a long-running deployment passes fixed folders instead and keeps them across
restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import scratch_path
from ..sources.tables import read_table, stream_source_path, table_path
from ..streaming.basket_stream import current_baskets, start_basket_stream
from ..streaming.feed_stream import read_ingested, start_feed_ingest
from ..streaming.lookup_stream import read_responses, start_lookup_stream

from .baskets import active_baskets_sql
from .feed import REVIEW_FEED_READ_SQL
from .lookup import LOOKUP_BATCH_SQL

REVIEW_FEED_STREAM_SQL = REVIEW_FEED_READ_SQL
LOOKUP_STREAM_SQL = LOOKUP_BATCH_SQL
BASKET_STREAM_SQL = active_baskets_sql(f"({REVIEW_FEED_READ_SQL})")


def _wait(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def review_feed_stream(spark: SparkSession, root: str, out_dir: str | None = None,
                       checkpoint_dir: str | None = None) -> DataFrame:
    """Ingest the feed as a stream; the typed table holds every readable line once."""
    base = scratch_path(spark, "review-feed-stream")
    out = out_dir or f"{base}/out"
    source = stream_source_path(spark, table_path(root, "review_feed"))
    _wait(start_feed_ingest(spark, source, out, checkpoint_dir or f"{base}/progress"))
    return read_ingested(spark, out, "typed")


def lookup_stream(spark: SparkSession, root: str, out_dir: str | None = None,
                  checkpoint_dir: str | None = None) -> DataFrame:
    """Answer the request log as a stream against the neighbour lists loaded at start."""
    base = scratch_path(spark, "lookup-stream")
    out = out_dir or f"{base}/out"
    source = stream_source_path(spark, table_path(root, "lookup_requests"))
    lists = read_table(spark, root, "neighbor_index")
    _wait(start_lookup_stream(spark, source, lists, out, checkpoint_dir or f"{base}/progress"))
    return read_responses(spark, out)


def basket_stream(spark: SparkSession, root: str, out_dir: str | None = None,
                  checkpoint_dir: str | None = None) -> DataFrame:
    """Keep active baskets current from the feed; returns the baskets after the last batch."""
    base = scratch_path(spark, "basket-stream")
    out = out_dir or f"{base}/out"
    source = stream_source_path(spark, table_path(root, "review_feed"))
    _wait(start_basket_stream(spark, source, out, checkpoint_dir or f"{base}/progress"))
    return current_baskets(spark, out)
