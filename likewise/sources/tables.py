"""Named Parquet tables under one root folder, and small file-system helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """The names directly under a folder; none where it does not exist."""
    fs, hpath = _fs_and_path(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []


def require_path(spark: SparkSession, path: str, what: str) -> None:
    """Fail with a clear message when an input artifact is missing."""
    if not path_exists(spark, path):
        raise FileNotFoundError(f"{what} not found: {path}")


def write_text_file(spark: SparkSession, path: str, content: str) -> None:
    """Write a small text file (a manifest or marker) through the Hadoop file system."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(content.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def rename_path(spark: SparkSession, src: str, dst: str) -> bool:
    fs, s = _fs_and_path(spark, src)
    _, d = _fs_and_path(spark, dst)
    return bool(fs.rename(s, d))


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path usable by a streaming file source.

    A streaming file source watches a folder or a glob.  A single file is
    turned into a glob that matches exactly that file.
    """
    if is_directory(spark, path) or any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"
