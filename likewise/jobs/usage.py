"""Jobs that hold the published neighbour lists against requests and reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import usage as U
from ..sources.tables import read_table
from . import common
from .baskets import DISTINCT_ITEMS_SQL, INTERACTIONS_SQL
from .lookup import REQUEST_PARSE_SQL

UNSERVED_DEMAND_SQL = f"""
SELECT r.business_id, count(*) AS requests, max(r.received_at) AS last_received_at,
       coalesce(r.business_id IN (SELECT business_id FROM neighbor_index), false) AS listed,
       coalesce(r.business_id IN (SELECT business_id FROM ({DISTINCT_ITEMS_SQL})), false) AS trainable
FROM ({REQUEST_PARSE_SQL}) r
WHERE r.valid AND NOT EXISTS (SELECT 1 FROM neighbor_index n
                              WHERE n.business_id = r.business_id AND len(n.recommended_business_ids) > 0)
GROUP BY r.business_id
"""

LIST_BACKTEST_SQL = f"""
WITH dated AS (
  SELECT i.user_id, i.business_id, min(r.date) AS liked_at
  FROM ({INTERACTIONS_SQL}) i JOIN reviews r ON r.user_id = i.user_id AND r.business_id = i.business_id
  WHERE r.stars > 4 AND r.date IS NOT NULL GROUP BY ALL),
steps AS (
  SELECT business_id, lead(business_id) OVER (PARTITION BY user_id ORDER BY liked_at, business_id) AS next FROM dated)
SELECT s.business_id, count(*) AS transitions,
       count(*) FILTER (WHERE list_contains(n.recommended_business_ids, s.next)) AS hits, hits / transitions AS hit_rate
FROM steps s JOIN neighbor_index n ON n.business_id = s.business_id
WHERE s.next IS NOT NULL GROUP BY s.business_id
"""

USER_RECOMMENDATIONS_SQL = f"""
WITH named AS (SELECT DISTINCT business_id, unnest(recommended_business_ids) AS candidate FROM neighbor_index),
votes AS (
  SELECT i.user_id, n.candidate AS business_id, count(*) AS votes
  FROM ({INTERACTIONS_SQL}) i JOIN named n ON n.business_id = i.business_id
  WHERE i.user_id IS NOT NULL AND n.candidate <> n.business_id GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY votes DESC, business_id) AS rank FROM votes v
  WHERE NOT EXISTS (SELECT 1 FROM reviews r WHERE r.user_id = v.user_id AND r.business_id = v.business_id))
SELECT user_id, CAST(rank AS INTEGER) AS rank, business_id, votes FROM ranked WHERE rank <= 5
"""


def unserved_demand(spark: SparkSession, root: str) -> DataFrame:
    """Requested businesses without recommendations, and whether retraining would cover them."""
    return U.unserved_demand(read_table(spark, root, "lookup_requests"), read_table(spark, root, "neighbor_index"),
                             common.reviews(spark, root))


def list_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How often each published list names what reviewers of its business like next."""
    return U.list_backtest(common.reviews(spark, root), read_table(spark, root, "neighbor_index"))


def user_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Up to five new businesses for every active reviewer, from the published lists."""
    return U.user_recommendations(common.reviews(spark, root), read_table(spark, root, "neighbor_index"))
