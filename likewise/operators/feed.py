"""The raw JSON review feed: typed reading, quarantine and merging into the snapshot.

Each feed row carries one raw line.  A line that is exactly one JSON object
(after trimming white space) becomes a review typed by the declared schema;
any other line is quarantined unchanged.  The two outputs cover the feed
exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.jsontext import is_json_object, parse_object
from ..sources.reviews import REVIEW_COLUMNS

FEED_COLUMNS = ["source_file", "line_no", "arrived_at", "line"]

# Raw field types as read from a line: ``date`` is checked and converted after parsing.
LINE_SCHEMA = "review_id string, user_id string, business_id string, stars int, date string, text string"

DATE_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
DATE_ONLY = r"^\d{4}-\d{2}-\d{2}$"


def review_date(text) -> F.Column:
    """``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd`` (midnight) naming a real calendar time, else null.

    Times are UTC whatever the session's time zone: the text is parsed with an
    explicit ``+0000`` offset.
    """
    utc = F.lit(" +0000")
    return (F.when(text.rlike(DATE_TIME),
                   F.try_to_timestamp(F.concat(text, utc), F.lit("yyyy-MM-dd HH:mm:ss Z")))
             .when(text.rlike(DATE_ONLY),
                   F.try_to_timestamp(F.concat(text, F.lit(" 00:00:00"), utc), F.lit("yyyy-MM-dd HH:mm:ss Z"))))


def with_readability(feed: DataFrame) -> DataFrame:
    return feed.withColumn("_readable", is_json_object(F.col("line")))


def typed_reviews(feed: DataFrame) -> DataFrame:
    """Readable lines as typed reviews, keeping ``source_file, line_no, arrived_at``."""
    marked = with_readability(feed).where(F.col("_readable"))
    return typed_from_marked(marked)


def typed_from_marked(marked: DataFrame) -> DataFrame:
    parsed = marked.withColumn("_r", parse_object(F.col("line"), LINE_SCHEMA))
    return parsed.select(
        "source_file", "line_no", "arrived_at",
        F.col("_r.review_id").alias("review_id"), F.col("_r.user_id").alias("user_id"),
        F.col("_r.business_id").alias("business_id"), F.col("_r.stars").cast("int").alias("stars"),
        review_date(F.col("_r.date")).alias("date"), F.col("_r.text").alias("text"))


def quarantined(feed: DataFrame) -> DataFrame:
    """Lines that are not exactly one JSON object, columns unchanged."""
    return with_readability(feed).where(~F.col("_readable")).select(*FEED_COLUMNS)


def upsert_reviews(snapshot: DataFrame, typed_feed: DataFrame) -> DataFrame:
    """Merge typed feed reviews into the snapshot by ``review_id``, newest arrival winning.

    The winner per id has the greatest ``(arrived_at, source_file, line_no)``;
    it replaces every snapshot row with that id.  Snapshot ids absent from the
    feed stay exactly as they are; new ids are added once.  Merging the same
    feed again changes nothing.  The winner is a max over a struct, which
    combines map-side, so a much-edited review stays cheap.
    """
    order = F.struct("arrived_at", "source_file", "line_no",
                     *[F.col(c) for c in REVIEW_COLUMNS if c != "review_id"])
    winners = (typed_feed.where(F.col("review_id").isNotNull())
               .groupBy("review_id").agg(F.max(order).alias("_w"))
               .select("review_id", *[F.col(f"_w.{c}").alias(c) for c in REVIEW_COLUMNS if c != "review_id"]))
    kept = snapshot.join(winners.select("review_id"), "review_id", "left_anti")
    return kept.select(*REVIEW_COLUMNS).unionByName(winners.select(*REVIEW_COLUMNS))
