"""Jobs over the lookup request log: parse requests, answer them, serialise responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import lookup as L
from ..session import scratch_path
from ..sources.tables import read_table


_VALID = "(json_valid(body) AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)"

REQUEST_PARSE_SQL = f"""
SELECT request_id, received_at, {_VALID} AS valid,
       CASE WHEN {_VALID} THEN json_exists(body, '$.business_id') ELSE false END AS has_key,
       CASE WHEN {_VALID} THEN json_extract_string(body, '$.business_id') END AS business_id
FROM (SELECT DISTINCT request_id, received_at, body FROM lookup_requests)
"""

LOOKUP_BATCH_SQL = f"""
SELECT r.request_id, r.business_id,
       CASE WHEN n.business_id IS NOT NULL THEN 'SUCCESS' ELSE 'FAILURE' END AS code,
       CASE WHEN n.business_id IS NOT NULL THEN n.recommended_business_ids END AS recommended_business_ids,
       CASE WHEN n.business_id IS NULL THEN coalesce(r.business_id, 'None') || ' does not exist' END AS message
FROM ({REQUEST_PARSE_SQL}) r LEFT JOIN neighbor_index n ON n.business_id = r.business_id
WHERE r.valid
"""

LOOKUP_REJECTED_SQL = f"""
SELECT DISTINCT request_id, received_at, body FROM lookup_requests WHERE NOT coalesce({_VALID}, false)
"""

RESPONSE_JSON_SQL = f"""
SELECT request_id,
       CASE WHEN code = 'SUCCESS'
            THEN json_object('code', code, 'business_id', business_id,
                             'recommended_business_ids', recommended_business_ids)
            ELSE json_object('code', code, 'message', message, 'business_id', business_id) END::VARCHAR
         AS json
FROM ({LOOKUP_BATCH_SQL})
"""


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lookup_requests")


def request_parse(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct request with its validity, key presence and requested id."""
    return L.parse_requests(_requests(spark, root))


def lookup_batch(spark: SparkSession, root: str, rejected_path: str | None = None) -> DataFrame:
    """Responses to every request with a JSON-object body; other requests go to a rejected table."""
    responses, rejected = L.lookup(_requests(spark, root), read_table(spark, root, "neighbor_index"))
    rejected.write.mode("errorifexists").parquet(rejected_path or scratch_path(spark, "rejected-requests"))
    return responses


def lookup_rejected(spark: SparkSession, root: str) -> DataFrame:
    """Requests whose body is not one JSON object, kept aside instead of answered."""
    _, rejected = L.lookup(_requests(spark, root), read_table(spark, root, "neighbor_index"))
    return rejected


def response_json(spark: SparkSession, root: str) -> DataFrame:
    """The JSON body of each response."""
    responses, _ = L.lookup(_requests(spark, root), read_table(spark, root, "neighbor_index"))
    return L.response_json(responses)
