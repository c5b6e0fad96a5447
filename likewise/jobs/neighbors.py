"""Jobs that search nearest neighbours among a saved run's target vectors and publish them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import model as M
from ..operators import neighbors as N
from ..operators.co_likes import co_liked_neighbors as co_liked
from ..operators.cold_start import cold_start_lists as unknown_lists
from ..plans.publish import add_lists, publish_neighbors
from ..session import cut_lineage, scratch_path
from . import common
from .baskets import INTERACTIONS_SQL
from .model import RUN_SQL


def knn_exact_sql(k: int = N.DEFAULT_K) -> str:
    return f"""
WITH v AS (SELECT business_id, vector FROM model_vectors WHERE run_id = {RUN_SQL} AND side = 'target'),
p AS (
  SELECT a.business_id, b.business_id AS neighbor_id,
         CASE WHEN list_dot_product(a.vector, a.vector) = 0 OR list_dot_product(b.vector, b.vector) = 0
              THEN 0.0
              ELSE list_dot_product(a.vector, b.vector)
                   / (sqrt(list_dot_product(a.vector, a.vector)) * sqrt(list_dot_product(b.vector, b.vector)))
         END AS cosine
  FROM v a JOIN v b ON a.business_id <> b.business_id),
r AS (SELECT *, row_number() OVER (PARTITION BY business_id
                                   ORDER BY round(cosine, 9) DESC, neighbor_id) AS rank FROM p)
SELECT business_id, CAST(rank AS INTEGER) AS rank, neighbor_id, cosine FROM r WHERE rank <= {k}
"""


KNN_EXACT_SQL = knn_exact_sql()

CO_LIKED_NEIGHBORS_SQL = f"""
WITH e AS (SELECT * FROM ({INTERACTIONS_SQL}) WHERE user_id IS NOT NULL),
n AS (SELECT business_id, count(*) AS likes FROM e GROUP BY 1),
p AS (SELECT a.business_id, b.business_id AS neighbor_id, count(*) AS shared
      FROM e a JOIN e b ON a.user_id = b.user_id AND a.business_id <> b.business_id GROUP BY 1, 2),
c AS (SELECT p.*, shared / sqrt(CAST(x.likes * y.likes AS DOUBLE)) AS cosine
      FROM p JOIN n x ON x.business_id = p.business_id JOIN n y ON y.business_id = p.neighbor_id),
r AS (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY round(cosine, 9) DESC, neighbor_id) AS rank FROM c)
SELECT business_id, CAST(rank AS INTEGER) AS rank, neighbor_id, shared, cosine FROM r WHERE rank <= 5
"""

COLD_START_LISTS_SQL = f"""
WITH v AS (SELECT business_id, vector FROM model_vectors WHERE run_id = {RUN_SQL} AND side = 'target'),
e AS (SELECT * FROM ({INTERACTIONS_SQL}) WHERE user_id IS NOT NULL),
c AS (SELECT DISTINCT business_id FROM ({INTERACTIONS_SQL}) WHERE business_id NOT IN (SELECT business_id FROM v)),
x AS (SELECT business_id, unnest(vector) AS x, generate_subscripts(vector, 1) AS i FROM v),
p AS (SELECT e.business_id, x.i, sum(x.x) AS x
      FROM e JOIN c USING (business_id) JOIN e l ON l.user_id = e.user_id JOIN x ON x.business_id = l.business_id
      GROUP BY 1, 2),
q AS (SELECT business_id, list(x ORDER BY i) AS profile FROM p GROUP BY 1 HAVING bool_or(x <> 0)),
r AS (SELECT q.business_id, v.business_id AS neighbor_id, row_number() OVER (
        PARTITION BY q.business_id ORDER BY round(CASE WHEN list_dot_product(vector, vector) = 0 THEN 0 ELSE
          list_dot_product(profile, vector) / sqrt(list_dot_product(profile, profile))
          / sqrt(list_dot_product(vector, vector)) END, 9) DESC, v.business_id) AS rank FROM q CROSS JOIN v)
SELECT c.business_id, coalesce(list(neighbor_id ORDER BY rank) FILTER (WHERE rank <= 5), []) AS recommended_business_ids
FROM c LEFT JOIN r USING (business_id) GROUP BY 1
"""

NEIGHBOR_LISTS_SQL = f"""
SELECT v.business_id,
       coalesce(list(k.neighbor_id ORDER BY k.rank) FILTER (WHERE k.neighbor_id IS NOT NULL), [])
         AS recommended_business_ids
FROM (SELECT business_id FROM model_vectors WHERE run_id = {RUN_SQL} AND side = 'target') v
LEFT JOIN ({KNN_EXACT_SQL}) k ON k.business_id = v.business_id
GROUP BY v.business_id
"""


def _targets(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    vectors, default_run = common.saved_run(spark, root)
    return M.target_vectors(vectors, default_run if run_id is None else run_id)


def knn_exact(spark: SparkSession, root: str, k: int = N.DEFAULT_K) -> DataFrame:
    """Each business's k most similar other businesses by cosine, exactly."""
    return N.knn_exact(_targets(spark, root), k)


def neighbor_lists(spark: SparkSession, root: str, k: int = N.DEFAULT_K) -> DataFrame:
    """Each business's exact neighbours as one ordered list."""
    targets = _targets(spark, root)
    return N.neighbor_lists(N.knn_exact(targets, k), targets)


def ann_index(spark: SparkSession, root: str, cells: int | None = None) -> DataFrame:
    """The cell of every target vector, its cosine to the centroid and the cell radius."""
    return N.index_table(N.build_index(_targets(spark, root), N.DEFAULT_K, cells))


def knn_approx(spark: SparkSession, root: str, k: int = N.DEFAULT_K, cells: int | None = None,
               probes: int | None = None) -> DataFrame:
    """About k nearest neighbours per business, probing only the nearest cells."""
    return N.knn_approx(_targets(spark, root), k, cells, probes)


def ann_recall(spark: SparkSession, root: str, k: int = N.DEFAULT_K, cells: int | None = None,
               probes: int | None = None) -> DataFrame:
    """Mean recall at k of the approximate search against the exact one, with its settings."""
    targets = _targets(spark, root)
    index = N.build_index(targets, k, cells)
    used = probes or N.default_probes(index.cells)
    approx = N.search(index, used, exact=False)
    exact = N.search(index, used, exact=True)
    recall = N.recall_at_k(approx, exact)
    return recall.agg(
        F.count(F.lit(1)).alias("businesses"),
        F.avg("recall").alias("mean_recall"),
        F.min("recall").alias("min_recall"),
    ).select(F.lit(k).alias("k"), F.lit(index.cells).alias("cells"), F.lit(used).alias("probes"),
             F.col("businesses").cast("bigint"), "mean_recall", "min_recall")


def neighbor_publish_exact(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Five exact nearest neighbours per business, written as an artifact of their own."""
    return publish_neighbors(_targets(spark, root), path or scratch_path(spark, "neighbors-exact"), exact=True)


def neighbor_publish(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Five approximate nearest neighbours per business, written as the lookup artifact."""
    target = path or scratch_path(spark, "neighbors")
    return publish_neighbors(_targets(spark, root), target)


def co_liked_neighbors(spark: SparkSession, root: str) -> DataFrame:
    """Each business's five others whose likers overlap most with its own, without any model."""
    return co_liked(cut_lineage(common.interactions(spark, root)))


def cold_start_lists(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Lists for businesses that the saved run does not know, added to its published lookup lists.

    The lists of known businesses stay as published.  Returns the added ones.
    """
    target = path or scratch_path(spark, "neighbors")
    targets = _targets(spark, root)
    added = cut_lineage(unknown_lists(cut_lineage(common.interactions(spark, root)), targets))
    add_lists(publish_neighbors(targets, f"{target}/known"), added, f"{target}/all")
    return added
