"""Jobs over the raw review feed: typed read, quarantine and merge into the snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import feed as FD
from ..session import scratch_path
from ..sources import table_store
from ..sources.tables import read_table
from . import common


_TRIMMED = r"regexp_replace(line, '^\s+|\s+$', '', 'g')"
_READABLE = (f"(json_valid({_TRIMMED}) AND CASE WHEN json_valid({_TRIMMED}) "
             f"THEN json_type({_TRIMMED}) = 'OBJECT' ELSE false END)")


def _text_field(name: str) -> str:
    return f"json_extract_string({_TRIMMED}, '$.{name}')"


REVIEW_FEED_READ_SQL = rf"""
SELECT source_file, line_no, arrived_at,
       {_text_field('review_id')} AS review_id, {_text_field('user_id')} AS user_id,
       {_text_field('business_id')} AS business_id,
       CASE WHEN json_type({_TRIMMED}, '$.stars') IN ('UBIGINT', 'BIGINT')
            THEN TRY_CAST(json_extract({_TRIMMED}, '$.stars') AS INTEGER) END AS stars,
       CASE WHEN json_type({_TRIMMED}, '$.date') = 'VARCHAR'
                 AND regexp_matches({_text_field('date')}, '^\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}$')
            THEN try_strptime({_text_field('date')}, '%Y-%m-%d %H:%M:%S')
            WHEN json_type({_TRIMMED}, '$.date') = 'VARCHAR'
                 AND regexp_matches({_text_field('date')}, '^\d{{4}}-\d{{2}}-\d{{2}}$')
            THEN try_strptime({_text_field('date')}, '%Y-%m-%d') END AS "date",
       {_text_field('text')} AS text
FROM (SELECT * FROM review_feed WHERE {_READABLE})
"""

REVIEW_FEED_QUARANTINE_SQL = f"""
SELECT source_file, line_no, arrived_at, line FROM review_feed WHERE NOT {_READABLE}
"""

REVIEW_FEED_UPSERT_SQL = f"""
WITH f AS (SELECT * FROM ({REVIEW_FEED_READ_SQL}) WHERE review_id IS NOT NULL),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id
                                                  ORDER BY arrived_at DESC, source_file DESC, line_no DESC) AS k
                     FROM f) WHERE k = 1)
SELECT review_id, user_id, business_id, stars, CAST("date" AS TIMESTAMP) AS "date", text FROM reviews
WHERE review_id NOT IN (SELECT review_id FROM w)
UNION ALL
SELECT review_id, user_id, business_id, stars, CAST("date" AS TIMESTAMP), text FROM w
"""


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "review_feed")


def review_feed_read(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """One typed review per feed line that is exactly one JSON object; the rest go to quarantine."""
    feed = _feed(spark, root)
    FD.quarantined(feed).write.mode("errorifexists").parquet(
        quarantine_path or scratch_path(spark, "feed-quarantine"))
    return FD.typed_reviews(feed)


def review_feed_quarantine(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Feed lines that cannot be read as one JSON object, written unchanged to their own table."""
    target = path or scratch_path(spark, "feed-quarantine")
    FD.quarantined(_feed(spark, root)).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def review_feed_upsert(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Merge the feed into the snapshot by review id, newest arrival winning, and publish it.

    The merged snapshot becomes the current version of table ``reviews`` in
    the table store; merging the same feed into it again gives the same rows.
    """
    store = store_root or scratch_path(spark, "snapshot")
    merged = FD.upsert_reviews(common.reviews(spark, root), FD.typed_reviews(_feed(spark, root)))
    table_store.publish({"reviews": merged}, store)
    return table_store.read(spark, store, "reviews")
