"""The review data model: declared schema, JSON reader and snapshot conformance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.jsontext import is_json_object

REVIEW_COLUMNS = ["review_id", "user_id", "business_id", "stars", "date", "text"]

# The declared review schema: six nullable fields, never inferred.
REVIEW_SCHEMA = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.IntegerType()),
    T.StructField("date", T.TimestampType()),
    T.StructField("text", T.StringType()),
])


def read_reviews_json(spark: SparkSession, path: str, stars_as_double: bool = False) -> DataFrame:
    """Scan JSON Lines reviews with the declared schema.

    With the declared integer ``stars`` a value written as ``5.0`` reads as
    null; ``stars_as_double`` keeps such values (as a double column).  Dates
    without an offset are read as UTC.
    """
    schema = REVIEW_SCHEMA
    if stars_as_double:
        schema = T.StructType([
            T.StructField(f.name, T.DoubleType() if f.name == "stars" else f.dataType)
            for f in REVIEW_SCHEMA.fields
        ])
    return spark.read.schema(schema).option("timeZone", "UTC").json(path)


def read_review_objects(spark: SparkSession, path: str) -> DataFrame:
    """The reviews of JSON Lines files, without the lines that are not exactly one JSON object."""
    lines = spark.read.text(path).where(is_json_object("value"))
    return lines.select(F.from_json("value", REVIEW_SCHEMA, {"timeZone": "UTC"}).alias("review")).select("review.*")


def conform_reviews(df: DataFrame) -> DataFrame:
    """Project a review table onto the declared schema (names, order and types)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in REVIEW_SCHEMA.fields])


def read_review_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet review snapshot, conformed to the declared schema."""
    return conform_reviews(spark.read.parquet(path))
