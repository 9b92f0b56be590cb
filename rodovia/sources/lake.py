"""Partitioned Parquet layers of a data lake: write, read back and publish.

A layer is a Parquet table under ``<root>/<layer>/<table>``, partitioned by
one or more key columns. Writes replace the whole table through Spark's
output committer, which leaves a ``_SUCCESS`` marker only when the job
finished; readers that require the marker never take a half-written table.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SUCCESS_MARKER = "_SUCCESS"


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for this run under the session's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (or the checkpoint folder
    set on the context), which a cluster points at shared storage. Nothing is
    created here; Spark creates the folder on the first write.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    return posixpath.join(base.rstrip("/"), f"{name}-{uuid.uuid4().hex[:12]}")


def layer_path(root: str, layer: str, table: str) -> str:
    """Where a table of a layer lives: ``<root>/<layer>/<table>``."""
    return posixpath.join(root.rstrip("/"), layer, table)


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its filesystem (local, HDFS or an object store)."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    jvm = spark.sparkContext._jvm
    paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(hpath))
    # One text for all names: asking for each one takes far longer in a large folder.
    found = jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return [path.rsplit("/", 1)[-1] for path in found.split("\0")] if found else []


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small text file on any filesystem."""
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file in one step; an error if there is one already.

    The text is written beside it first, so that no reader meets a part of it.
    """
    fs, hpath = _fs_and_path(spark, path)
    _, draft = _fs_and_path(spark, f"{path}.{uuid.uuid4().hex}")
    fs.mkdirs(hpath.getParent())
    stream = fs.create(draft, False)
    stream.write(bytearray(text, "utf-8"))
    stream.close()
    if fs.exists(hpath) or not fs.rename(draft, hpath):
        fs.delete(draft, False)
        raise FileExistsError(f"{path} exists already; another job has changed this table")


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table folder carries the marker of a finished write."""
    return path_exists(spark, posixpath.join(path, SUCCESS_MARKER))


def _normalized(path: str) -> str:
    p = path.split("://", 1)[-1]
    if p.startswith("file:"):
        p = p[len("file:") :]
    return posixpath.normpath("/" + p.lstrip("/"))


def check_not_inside(target: str, sources: Sequence[str]) -> None:
    """Refuse a write whose target is, contains or lies inside a path being read."""
    t = _normalized(target)
    for s in sources:
        s = _normalized(s)
        if t == s or t.startswith(s + "/") or s.startswith(t + "/"):
            raise ValueError(f"refusing to overwrite {target}: the plan reads {s}")


def write_partitioned(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    compression: str = "snappy",
    mode: str = "overwrite",
    rebalance: bool = True,
) -> None:
    """Write ``df`` as Parquet partitioned by ``keys``, replacing the whole table.

    A ``rebalance`` on the keys groups each partition value into few files;
    adaptive execution splits a value that is too large, so a hot key does not
    become one giant task. ``partitionOverwriteMode`` is forced to ``static``
    on this writer so that an overwrite never leaves partitions of an older
    table behind. Rows whose key is NULL go to the null partition. Rows read from a layer
    that is partitioned by the same keys need no ``rebalance``: each of its files gives one
    file at most, and nothing is shuffled.
    """
    out = df.hint("rebalance", *keys) if keys and rebalance else df
    (
        out.write.mode(mode)
        .option("partitionOverwriteMode", "static")
        .option("compression", compression)
        .partitionBy(*keys)
        .parquet(path)
    )


def read_layer(spark: SparkSession, path: str, schema: StructType, require_complete: bool = False) -> DataFrame:
    """Read a partitioned layer with a known schema; partition columns come last.

    With the schema given, nothing is inferred: partition values are parsed
    to the declared types, and a layer with no data files reads as an empty
    DataFrame with these columns. So does a missing folder, unless
    ``require_complete`` asks for a finished write: then a missing folder or
    marker is an error.
    """
    if require_complete and not is_complete(spark, path):
        raise RuntimeError(f"{path} has no {SUCCESS_MARKER} marker; it is missing or its last write did not finish")
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def publish_layer(
    df: DataFrame,
    root: str,
    layer: str,
    table: str,
    keys: Sequence[str],
    schema: StructType | None = None,
    compression: str = "snappy",
) -> DataFrame:
    """Publish ``df`` as ``<root>/<layer>/<table>`` and return the published table.

    Missing folders are created, a rerun replaces the table whole (no old
    partition survives) and the write ends with a completion marker that
    :func:`read_layer` can require.
    """
    target = layer_path(root, layer, table)
    write_partitioned(df, target, keys, compression=compression)
    return read_layer(df.sparkSession, target, schema or df.schema, require_complete=True)
