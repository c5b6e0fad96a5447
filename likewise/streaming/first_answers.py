"""Answering each request id once and for ever, from its earliest usable request.

The ids answered so far are keyed state in RocksDB, on disk rather than in
memory, and never expire.  Requests without a usable body are set aside before the
state is asked, so they do not use up their id.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ..operators.lookup import parse_bodies, respond
from ..session import cut_lineage
from .lookup_stream import REQUEST_SCHEMA

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class FirstOfKey(StatefulProcessor):
    """Passes on the earliest row of a key in the batch that first brings the key, and nothing after."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.answered = handle.getValueState("answered", "at timestamp")

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        if self.answered.exists():
            return
        first = min(rows, key=lambda row: (row.received_at, row.business_id is None, row.business_id or ""))
        self.answered.update((first.received_at,))
        yield first

    def close(self) -> None:
        pass


def start_first_answers(spark: SparkSession, source: str, neighbor_lists: DataFrame, out_dir: str,
                        checkpoint_dir: str, available_now: bool = True):
    """Answer new request files under ``source`` into ``out_dir``; a restart goes on from ``checkpoint_dir``."""
    lists = cut_lineage(neighbor_lists.select("business_id", "recommended_business_ids"))
    usable = parse_bodies(spark.readStream.schema(REQUEST_SCHEMA).parquet(source)).where("valid").select(
        "request_id", "received_at", "business_id")
    before = spark.conf.get(_PROVIDER, None)
    spark.conf.set(_PROVIDER, _ROCKSDB)
    try:
        first = usable.groupBy("request_id").transformWithState(
            FirstOfKey(), usable.schema, outputMode="Append", timeMode="None")
        writer = (respond(first, lists, keep=("received_at",)).writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", checkpoint_dir))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start(out_dir)
    finally:
        if before is None:
            spark.conf.unset(_PROVIDER)
        else:
            spark.conf.set(_PROVIDER, before)
