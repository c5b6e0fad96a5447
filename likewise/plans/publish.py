"""Publishing neighbour lists: search the target vectors, gather lists, write the artifact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import model as M
from ..operators import neighbors as N
from ..session import cut_lineage
from ..sources import model_store, table_store
from ..sources.artifacts import export_embeddings, export_neighbors, import_neighbors
from . import training as T


def publish_neighbors(targets: DataFrame, path: str, k: int = N.DEFAULT_K, exact: bool = False,
                      form: str = "records", shards: int = 8) -> DataFrame:
    """Write ``business_id -> ranked neighbours`` for every vector and return it as read back.

    ``targets`` holds ``business_id, embedding``.  The search is approximate
    by default; ``exact`` makes it exact.
    """
    index = N.build_index(targets, k)
    ranked = N.search(index, N.default_probes(index.cells), exact=exact)
    lists = N.neighbor_lists(ranked, targets)
    export_neighbors(lists, path, form, shards)
    return import_neighbors(targets.sparkSession, path, form)


def add_lists(published: DataFrame, more: DataFrame, path: str, form: str = "records", shards: int = 8) -> DataFrame:
    """Write the published lists with those of further businesses as a new artifact; published ones stay as they are."""
    new = more.join(published.select("business_id"), "business_id", "left_anti")
    export_neighbors(published.unionByName(new), path, form, shards)
    return import_neighbors(published.sparkSession, path, form)


def train_published(spark: SparkSession, store: str, out: str, epochs: int = 2, batch_size: int = T.I.BATCH_SIZE,
                    width: int = M.DEFAULT_WIDTH, seed: int = 42) -> DataFrame:
    """Train from the tables ``data``, ``users`` and ``business_ids`` of one publication under ``store``.

    Writes the kept model to ``<out>/model`` and the JSON artifacts to ``<out>/embeddings`` and
    ``<out>/neighbors``.  Returns each business with its vector and its five nearest.  Fails by name where
    a table is missing.
    """
    data = T.prepare_tables(*table_store.read_together(spark, store, ("data", "users", "business_ids")), batch_size)
    params, head = T.fresh_model(data, width, seed)
    result = T.fit(data, params, head, width, epochs, seed=seed)
    model_store.save_model(result.params, result.head, f"{out}/model")
    embeddings = cut_lineage(T.published_vectors(result.params))
    export_embeddings(embeddings, f"{out}/embeddings")
    return embeddings.join(publish_neighbors(embeddings, f"{out}/neighbors"), "business_id")
