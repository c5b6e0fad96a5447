"""Recommendation lookups: request parsing, the hit/miss response and its JSON body.

A request body is a JSON object whose ``business_id`` names a business.  A
known id gets ``SUCCESS`` and its neighbour list (possibly empty); anything
else gets ``FAILURE`` and the message ``<id> does not exist``, with ``None``
standing for a null id.  Ids match exactly: case and spaces matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.jsontext import is_json_object, object_has_key, parse_object

SUCCESS = "SUCCESS"
FAILURE = "FAILURE"
MISSING_SUFFIX = " does not exist"
NULL_ID_TEXT = "None"


def parse_requests(requests: DataFrame, within_watermark: bool = False, keep_body: bool = False) -> DataFrame:
    """``request_id, received_at, valid, has_key, business_id`` for each logged request.

    A request id is answered once, whenever it appears again (as a logged
    copy or a later re-send).  ``business_id`` is the string value as is, a
    number as its JSON text, and null when missing, null or the body is not
    exactly one JSON object.  ``within_watermark`` lets a stream forget an id
    once the delay of its watermark has passed.  ``keep_body`` adds the raw body.
    """
    once = (requests.dropDuplicatesWithinWatermark(["request_id"]) if within_watermark
            else requests.dropDuplicates(["request_id"]))
    return parse_bodies(once, keep_body)


def parse_bodies(requests: DataFrame, keep_body: bool = False) -> DataFrame:
    """The columns of ``parse_requests`` for every row, repeated ids included."""
    valid = is_json_object(F.col("body"))
    field = parse_object(F.col("body"), "business_id string")["business_id"]
    return requests.select(
        "request_id", "received_at", valid.alias("valid"),
        (valid & object_has_key(F.col("body"), "business_id")).alias("has_key"),
        F.when(valid, field).alias("business_id"), *(["body"] if keep_body else []))


def respond(parsed: DataFrame, neighbor_lists: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Answer each valid request from the neighbour lists (left join on the exact id), with the ``keep`` columns."""
    lists = neighbor_lists.select(F.col("business_id").alias("_known"), "recommended_business_ids")
    joined = parsed.join(lists, parsed["business_id"] == lists["_known"], "left")
    hit = F.col("_known").isNotNull()
    message = F.concat(F.coalesce(F.col("business_id"), F.lit(NULL_ID_TEXT)), F.lit(MISSING_SUFFIX))
    return joined.select(
        "request_id", *keep, "business_id",
        F.when(hit, F.lit(SUCCESS)).otherwise(F.lit(FAILURE)).alias("code"),
        F.when(hit, F.col("recommended_business_ids")).alias("recommended_business_ids"),
        F.when(hit, F.lit(None).cast("string")).otherwise(message).alias("message"))


def lookup(requests: DataFrame, neighbor_lists: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Responses to requests with a JSON-object body, and the rejected requests."""
    parsed = parse_requests(requests, keep_body=True)
    rejected = parsed.where(~F.col("valid")).select("request_id", "received_at", "body")
    return respond(parsed.where(F.col("valid")), neighbor_lists), rejected


def response_json(responses: DataFrame) -> DataFrame:
    """The JSON body of each response.

    A hit has exactly ``code, business_id, recommended_business_ids``; a miss
    has exactly ``code, message, business_id``, where a null id is written as
    JSON null.
    """
    hit = F.to_json(F.struct("code", "business_id", "recommended_business_ids"),
                    {"ignoreNullFields": "false"})
    miss = F.to_json(F.struct("code", "message", "business_id"), {"ignoreNullFields": "false"})
    return responses.select("request_id", F.when(F.col("code") == SUCCESS, hit).otherwise(miss).alias("json"))
