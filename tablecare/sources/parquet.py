"""Parquet sources and sinks with verified writes.

Writes overwrite their target, are Snappy-compressed, and are checked by reading the
folder back: the number of rows the write saw (counted on the fly with an
``Observation``, so no second pass over the input) must equal the number read back,
otherwise ``WriteVerificationError`` is raised.  A failed write raises as well, so a
job never reports success for a partial output.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecare.session import scratch_folder


class WriteVerificationError(RuntimeError):
    """The rows read back from a written folder differ from the rows written."""


@dataclass(frozen=True)
class WriteResult:
    path: str
    rows_written: int
    rows_read_back: int


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its stored schema."""
    return spark.read.parquet(table_path(folder, name))


def read_if_written(reader: DataFrameReader, path: str) -> DataFrame | None:
    """What ``reader`` finds at ``path``; None if nothing has been written there yet."""
    try:
        return reader.load(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def keep(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a fresh folder of the session's shared folder and read again.

    For intermediate results that several later steps read: they are computed once, and
    when executors are lost only the step in progress repeats."""
    folder = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def move_folders(spark: SparkSession, source: str, target: str, folders: Iterable[str]) -> None:
    """Move ``folders`` from ``source`` to the same places in ``target``, one after the other.

    Nothing is replaced.  Both must lie in one file system, any that Spark can use."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(target).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for folder in folders:
        to = path(f"{target}/{folder}")
        files.mkdirs(to.getParent())
        if files.exists(to) or not files.rename(path(f"{source}/{folder}"), to):
            raise FileExistsError(f"{to.toString()} exists or can't be written")


def require_columns(df: DataFrame, names: Sequence[str]) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"missing declared columns: {', '.join(missing)}")


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    max_records_per_file: int | None = None,
    rebalance: bool = True,
) -> WriteResult:
    """Overwrite ``path`` with Snappy Parquet and verify the row count by reading back.

    With ``partition_by`` the folder gets one sub-folder per value (NULL in a folder
    of its own).  Rows are rebalanced on the partition columns first; adaptive
    execution splits a very large partition value over several tasks, so one hot
    value becomes several files instead of one straggler task, and
    ``max_records_per_file`` caps file size further.
    """
    observation = Observation(f"tablecare_write_{uuid.uuid4().hex}")
    if partition_by and rebalance:
        df = df.hint("rebalance", *partition_by)
    # Counted in the writing stage itself: Spark applies a result task's metrics
    # once even when the task is retried, so the count survives lost executors.
    counted = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    writer = counted.write.mode("overwrite").option("compression", "snappy")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    written = int(observation.get["rows"])
    # With the written schema even a folder without any data file can be read.
    read_back = df.sparkSession.read.schema(df.schema).parquet(path).count()
    if read_back != written:
        raise WriteVerificationError(
            f"{path}: wrote {written} rows but read back {read_back}"
        )
    return WriteResult(path, written, read_back)


def read_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by ``write_parquet`` with the given schema.

    Partition columns take the types of ``schema`` instead of inferred ones, so a
    department called ``2024`` stays a string, and columns come back in schema order.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
