"""Saving and restoring a trained model: both vector tables, ids, ordinals and the head together."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from ..operators.model import Head
from .tables import path_exists, read_text_file, write_text_file

VECTORS = "vectors"
HEAD = "head.json"


def save_model(params: DataFrame, head: Head, path: str, run_id: int | None = None) -> None:
    """Write ``side, business_idx, business_id, vector`` rows and the head under ``path``.

    The head file is written last and marks the model as complete.
    """
    cols = [c for c in ("side", "business_idx", "business_id", "vector", "m", "v") if c in params.columns]
    params.select(*cols).write.mode("errorifexists").parquet(f"{path}/{VECTORS}")
    meta = dict(head.__dict__)
    meta["run_id"] = run_id
    write_text_file(params.sparkSession, f"{path}/{HEAD}", json.dumps(meta))


def load_model(spark: SparkSession, path: str) -> tuple[DataFrame, Head, int | None]:
    """Restore vectors, head and run id; fails when no complete model is saved there."""
    if not path_exists(spark, f"{path}/{HEAD}"):
        raise FileNotFoundError(f"no saved model at {path}")
    meta = json.loads(read_text_file(spark, f"{path}/{HEAD}"))
    run_id = meta.pop("run_id", None)
    return spark.read.parquet(f"{path}/{VECTORS}"), Head(**meta), run_id
