"""Structured Streaming jobs over landing files of raw employee rows.

Each job reads Parquet files as they arrive in a landing folder, keeps its progress
(and any aggregation state) in a checkpoint folder, and writes its results so that
a restart after a stop neither loses nor repeats rows:

* ``clean_rows`` applies only row-by-row steps and appends to a Parquet file sink,
  whose commit log makes every micro-batch's files appear exactly once.
* ``dq_counts`` and ``latest_per_key`` keep keyed state (``groupBy`` aggregation in
  update mode) and write each micro-batch's changed rows into an ``epoch=<id>``
  partition.  Rewriting an epoch after a restart replaces that partition only, and
  readers take the newest value per key across epochs.
* ``confirmed_rows`` joins the stream of rows with that of the landing manifest.  Rows wait in
  the join's state until their batch is confirmed.

Jobs run with ``trigger(availableNow=True)``: they process everything that has
landed, then stop; scheduling them again picks up new files.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecare.operators import clean, dedup, enrich, quality
from tablecare.sources.local import local_table
from tablecare.sources.parquet import read_if_written
from tablecare.spec import EMPLOYEE

CLEAN_COLUMNS = (
    "employee_id", "employee_name", "department", "state", "salary", "age", "bonus",
    "updated_at", "dq_age_ok", "dq_salary_ok", "dq_bonus_ok", "dq_employee_id_ok",
    "dq_name_ok", "dq_status", "dq_score", "total_compensation", "bonus_percentage",
    "age_group", "compensation_tier", "batch_id",
)


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job reads, writes and keeps its progress.

    ``source`` is the landing folder or a pattern such as ``/landing/staff_raw*.parquet``,
    whose matches may be files or folders of files.  ``max_files_per_trigger`` bounds the files one
    micro-batch reads, so a backlog of landings is worked off in batches of a known
    size instead of one batch holding everything that has landed."""

    source: str
    target: str
    checkpoint: str
    max_files_per_trigger: int = 64


def read_landing(spark: SparkSession, paths: StreamPaths, schema: T.StructType) -> DataFrame:
    """Stream the Parquet files landing in ``paths.source``, oldest first."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", paths.max_files_per_trigger
    )
    return reader.parquet(paths.source)


def row_steps(stream: DataFrame) -> DataFrame:
    """Row-by-row cleaning: prepared rows, quality flags, derived columns, batch id."""
    rows = clean.prepare(stream, EMPLOYEE, keep=("updated_at", "batch_id"))
    rows = enrich.enrich(quality.apply_rules(rows))
    return rows.select(*CLEAN_COLUMNS)


def _run(query_builder, paths: StreamPaths) -> None:
    query = query_builder.option("checkpointLocation", paths.checkpoint).trigger(
        availableNow=True
    ).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def clean_rows(spark: SparkSession, paths: StreamPaths, schema: T.StructType) -> DataFrame:
    """Append cleaned rows to the Parquet folder ``paths.target``; return what it holds."""
    rows = row_steps(read_landing(spark, paths, schema))
    writer = rows.writeStream.format("parquet").outputMode("append").option(
        "path", paths.target
    )
    _run(writer, paths)
    return spark.read.parquet(paths.target).select(*CLEAN_COLUMNS)


def confirmed_rows(
    spark: SparkSession, paths: StreamPaths, schema: T.StructType, manifest: str, manifest_schema: T.StructType
) -> tuple[DataFrame, int]:
    """Append cleaned rows to ``paths.target`` once an attempt of their batch has landed
    according to the streamed files ``manifest``; return what the folder holds and how many
    rows still wait.

    Rows and attempts may arrive in any order and however far apart, so nothing expires.  Of
    several landed attempts only the first counts.  Keep the state of a large stream on disk:
    set ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider."""
    rows = row_steps(read_landing(spark, paths, schema))
    attempts = read_landing(spark, StreamPaths(manifest, paths.target, paths.checkpoint), manifest_schema)
    confirmed = attempts.where(F.col("status") == "LANDED").select("batch_id").dropDuplicates(["batch_id"])
    published = rows.join(confirmed, "batch_id").select(*CLEAN_COLUMNS)
    _run(published.writeStream.format("parquet").outputMode("append").option("path", paths.target), paths)
    out = spark.read.schema(published.schema).parquet(paths.target)
    return out, spark.read.schema(schema).parquet(paths.source).count() - out.count()


def _epoch_writer(target: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        (
            batch.withColumn("epoch", F.lit(epoch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("epoch")
            .parquet(target)
        )

    return write


def _read_epochs(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(schema.fields + [T.StructField("epoch", T.LongType())])
    stored = read_if_written(spark.read.schema(full).format("parquet"), target)
    # Nothing is written while the stream has had no rows.
    return local_table(spark, [], full) if stored is None else stored


def dq_counts(spark: SparkSession, paths: StreamPaths, schema: T.StructType) -> DataFrame:
    """Running rows per ``dq_status``; returns the latest counts ``(dq_status, n)``."""
    rows = quality.apply_rules(
        clean.prepare(read_landing(spark, paths, schema), EMPLOYEE)
    )
    counts = rows.groupBy("dq_status").agg(F.count(F.lit(1)).alias("n"))
    writer = counts.writeStream.outputMode("update").foreachBatch(_epoch_writer(paths.target))
    _run(writer, paths)
    stored = _read_epochs(spark, paths.target, counts.schema)
    return stored.groupBy("dq_status").agg(F.max_by("n", "epoch").alias("n"))


def latest_per_key(
    spark: SparkSession,
    paths: StreamPaths,
    schema: T.StructType,
    keys: Sequence[str] = EMPLOYEE.keys,
    order_by: str = "updated_at",
) -> DataFrame:
    """Keep the newest version of every key as rows stream in; late rows older than
    the stored version never replace it.  Returns one row per key."""
    rows = clean.prepare(
        read_landing(spark, paths, schema), EMPLOYEE, keep=("updated_at", "batch_id")
    )
    newest = dedup.dedup_latest(rows, keys, order_by)
    writer = newest.writeStream.outputMode("update").foreachBatch(
        _epoch_writer(paths.target)
    )
    _run(writer, paths)
    return dedup.dedup_latest(_read_epochs(spark, paths.target, newest.schema).drop("epoch"), keys, order_by)
