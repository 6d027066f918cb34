"""Merge landed batches into a keyed table, one batch at a time, restartably.

The table is a folder of changes: each batch's newest row per key, in a partition named for
the batch and its landing time.  These partitions say what has been merged, so a rerun after a
stop goes on with the batches that are missing, and a batch that has landed again is merged
again.  The table's rows are the newest per key over all partitions.

All new batches are prepared in one pass.  To merge one is to move its finished partition into
the table, so a batch costs no Spark job of its own, however many have landed.

Batches that prove faulty can be withdrawn.  Their ids are kept beside the changes, and every
later reader leaves their rows out; a key then falls back to its newest other version.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecare.operators.batches import landing_times
from tablecare.operators.dedup import dedup_latest
from tablecare.sources.local import local_table
from tablecare.sources.parquet import move_folders, read_if_written, write_parquet

log = logging.getLogger("tablecare")

#: The partition columns of the changes.
_PART = "merged_batch long, landing long"


@dataclass
class UpsertResult:
    table: DataFrame
    merged: list[int]
    already_merged: list[int]
    unlanded_rows: int


def _changes(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The stored rows with the batch and landing they belong to."""
    full = T.StructType(schema.fields + T._parse_datatype_string(_PART).fields)
    stored = read_if_written(spark.read.schema(full).format("parquet"), f"{root}/changes")
    return local_table(spark, [], full) if stored is None else stored


def _withdrawn(spark: SparkSession, root: str) -> DataFrame:
    """``(batch, up_to)``: withdrawn batches with the landing up to which they are."""
    stored = read_if_written(spark.read.schema("batch long, up_to long").format("parquet"), f"{root}/withdrawn")
    stored = local_table(spark, [], "batch long, up_to long") if stored is None else stored
    return stored.groupBy("batch").agg(F.max("up_to").alias("up_to"))


def _marked(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The stored rows, with ``withdrawn`` saying whether their batch was."""
    joined = _changes(spark, root, schema).join(_withdrawn(spark, root), F.col("merged_batch") == F.col("batch"), "left")
    return joined.select(*schema.fieldNames(), F.coalesce(F.col("landing") <= F.col("up_to"), F.lit(False)).alias("withdrawn"))


def keyed_table(spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str], order_by: str = "updated_at") -> DataFrame:
    """The newest row per key among all merged batches that were not withdrawn."""
    return _newest(_marked(spark, root, schema), keys, order_by)


def _newest(marked: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    return dedup_latest(marked.where("NOT withdrawn").drop("withdrawn"), keys, order_by)


def merge_landed_batches(
    rows: DataFrame,
    manifest: DataFrame,
    root: str,
    keys: Sequence[str],
    order_by: str = "updated_at",
    batch: str = "batch_id",
) -> UpsertResult:
    """Upsert the rows of each landed batch, in landing order, into the table at
    ``root``; a row replaces its key's stored row only if its ``order_by`` is later
    (NULL lowest).  Rows of batches that never landed are counted, not merged."""
    spark = rows.sparkSession
    landed = landing_times(manifest).select(batch, F.unix_micros("landed_at").alias("landing"))
    delivered = rows.groupBy(batch).agg(F.count(F.lit(1)).alias("n")).join(landed, batch, "left").collect()
    schedule = sorted((r["landing"], r[batch]) for r in delivered if r["landing"] is not None)
    stored = _changes(spark, root, rows.schema).select("landing", "merged_batch").distinct().collect()
    known = {tuple(r) for r in stored}
    new = [b for b in schedule if b not in known]
    if new:
        times = local_table(spark, new, f"landing long, {batch} long")
        timed = rows.join(times, batch).select(*rows.columns, "landing")
        newest = dedup_latest(timed, [*keys, batch, "landing"], order_by).withColumn("merged_batch", F.col(batch))
        # A batch's rows lie together: they fill one file, or a few if there are very many.
        prepared = f"{root}/prepared-{uuid.uuid4().hex}"
        newest.hint("rebalance", "merged_batch").write.partitionBy("merged_batch", "landing").parquet(prepared)
        move_folders(spark, prepared, f"{root}/changes", [f"merged_batch={b}/landing={landing}" for landing, b in new])
    return UpsertResult(
        keyed_table(spark, root, rows.schema, keys, order_by),
        [b for _, b in new],
        sorted({b for _, b in known}),
        sum(r["n"] for r in delivered if r["landing"] is None),
    )


def withdraw_batches(
    spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str], batches: Sequence[int],
    order_by: str = "updated_at", batch: str = "batch_id",
) -> DataFrame:
    """Withdraw ``batches`` from the table at ``root``, write the corrected table to
    ``<root>/corrected`` and return what changes in the table of all merged batches.

    Each changed key is a ``restore`` with the row it falls back to, or a ``delete``.  Only the
    landings merged so far are withdrawn: a batch delivered anew counts again.  A rerun gives
    the same table and the same changes."""
    ids = local_table(spark, [(b,) for b in batches], "batch long")
    landings = _changes(spark, root, schema).groupBy(F.col("merged_batch").alias("batch")).agg(F.max("landing").alias("up_to"))
    landings.join(ids, "batch", "left_semi").write.mode("append").parquet(f"{root}/withdrawn")
    # The table can have thousands of partitions; both results use one listing of them.
    marked = _marked(spark, root, schema)
    written = write_parquet(_newest(marked, keys, order_by), f"{root}/corrected")
    log.info("withdraw_batches: %d rows in the corrected table", written.rows_written)

    values = [c for c in schema.fieldNames() if c not in (*keys, order_by, batch)]
    version = F.struct(order_by, *values)
    both = marked.groupBy(*keys).agg(
        F.max(version).alias("before"), F.max(F.when(~F.col("withdrawn"), version)).alias("after")
    )
    change = F.when(F.col("after").isNull(), "delete").otherwise("restore").alias("change")
    changed = both.where(~F.col("before").eqNullSafe(F.col("after")))
    return changed.select(change, *keys, *[F.col(f"after.{c}").alias(c) for c in (*values, order_by)])
