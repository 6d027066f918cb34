"""Landing batches: reconcile the manifest with delivered rows, find late arrivals.

The manifest has one row per landing attempt.  A batch counts as landed when one
of its attempts has status ``LANDED``; its landing time is the latest such attempt.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecare.functions.numbers import nan_to_null
from tablecare.operators.dedup import dedup_latest
from tablecare.sources.parquet import keep


def landing_times(batches: DataFrame) -> DataFrame:
    """``(batch_id, landed_at)`` for every batch with a ``LANDED`` attempt."""
    landed = F.col("status") == F.lit("LANDED")
    return (
        batches.where(landed)
        .groupBy("batch_id")
        .agg(F.max("landed_at").alias("landed_at"))
    )


def with_landing_time(rows: DataFrame, landed: DataFrame) -> DataFrame:
    """Rows of landed batches with their batch's ``landed_at``; rows of batches that
    never landed are left out."""
    return rows.join(landed, "batch_id")


def reconcile_batches(
    batches: DataFrame, delivered: dict[str, DataFrame]
) -> DataFrame:
    """One row per batch id seen in the manifest or in any delivering table.

    ``delivered`` maps an output count column (``n_main``) to a one-column DataFrame
    of batch ids, one row per delivered row.  Each table is reduced to counts per
    batch before the joins, so the joins only see one row per batch.
    """
    manifest = batches.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.lower(F.max_by("source_system", "attempt")).alias("source_system"),
        F.max(
            F.when(F.col("status") == F.lit("LANDED"), F.col("landed_at"))
        ).alias("landed_at"),
        F.lit(True).alias("__in_manifest"),
    )
    out = manifest
    for name, ids in delivered.items():
        per_batch = ids.toDF("batch_id").groupBy("batch_id").agg(
            F.count(F.lit(1)).alias(name)
        )
        out = out.join(per_batch, "batch_id", "full_outer")
    counts = [F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in delivered]
    total_rows = sum((F.coalesce(F.col(n), F.lit(0)) for n in delivered), F.lit(0))
    verdict = (
        F.when(F.col("__in_manifest").isNull(), F.lit("ORPHAN"))
        .when(F.col("landed_at").isNull(), F.lit("NOT_LANDED"))
        .when(total_rows == 0, F.lit("EMPTY"))
        .otherwise(F.lit("OK"))
    )
    return out.select(
        "batch_id",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"),
        "source_system",
        "landed_at",
        *counts,
        verdict.alias("verdict"),
    )


def late_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: str = "updated_at",
    landed_at: str = "landed_at",
    batch: str = "batch_id",
) -> DataFrame:
    """Rows that landed after a newer version of their key had already landed.

    A row is late when another row of its key (NULL equal to NULL) has a strictly
    later ``order_by`` and a strictly earlier ``landed_at``.  Returns one row per
    distinct ``(keys, order_by, batch)`` of late rows with ``newer_<order_by>``, the
    greatest such later value.

    No pairs are formed: rows are first reduced to the greatest ``order_by`` per
    ``(key, landing time)``, at most one row per key and batch, and a running
    maximum over strictly earlier landing times gives each landing time the newest
    version landed before it.  A row is late exactly when that maximum exceeds its
    own value, and then the maximum is the answer.
    """
    keys = list(keys)
    base = rows.where(F.col(order_by).isNotNull() & F.col(landed_at).isNotNull())
    versions = base.select(*keys, order_by, batch, landed_at).distinct()
    per_landing = base.groupBy(*keys, landed_at).agg(F.max(order_by).alias("__max"))
    micros = F.unix_micros(F.col(landed_at))
    w = (
        Window.partitionBy(*keys)
        .orderBy(micros)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    earlier = per_landing.select(
        *keys, landed_at, F.max("__max").over(w).alias("__newer")
    )
    cond = [versions[k].eqNullSafe(earlier[k]) for k in keys]
    cond.append(versions[landed_at] == earlier[landed_at])
    joined = versions.join(earlier, cond, "inner")
    newer = f"newer_{order_by}"
    return joined.where(F.col("__newer") > versions[order_by]).select(
        *[versions[k] for k in keys],
        versions[order_by],
        versions[batch],
        F.col("__newer").alias(newer),
    )


def changes_by_batch(
    rows: DataFrame, landed: DataFrame, keys: Sequence[str], order_by: str = "updated_at", batch: str = "batch_id"
) -> DataFrame:
    """What each landed batch changes in a table that keeps the newest row per key.

    Batches merge by landing time, then id.  A key's first batch is an ``insert``; a later
    one is an ``update`` if its greatest ``order_by`` exceeds all earlier ones (NULL lowest).
    Rows are first reduced to one per key and batch, which bounds the window over a key."""
    keys = list(keys)
    values = [c for c in rows.columns if c not in (*keys, order_by, batch)]
    newest = dedup_latest(rows, [*keys, batch], order_by).join(landed, batch)
    merged = Window.partitionBy(*keys).orderBy("landed_at", batch)
    earlier = merged.rowsBetween(Window.unboundedPreceding, -1)
    previous = f"previous_{order_by}"
    first = F.row_number().over(merged) == 1
    later = F.col(order_by).isNotNull() & (F.col(previous).isNull() | (F.col(order_by) > F.col(previous)))
    out = newest.withColumns({"__first": first, previous: F.max(order_by).over(earlier)})
    change = F.when(F.col("__first"), "insert").when(later, "update").alias("change")
    return out.select(batch, "landed_at", change, *keys, *values, order_by, previous).where("change IS NOT NULL")


def drift_by_batch(
    rows: DataFrame, landed: DataFrame, columns: Sequence[str], batch: str = "batch_id", accuracy: int = 1600, points: int = 500
) -> DataFrame:
    """Per landed batch and numeric column, how far the batch's values lie from those of all
    batches landed before it (ties by id): the greatest difference between the two shares of
    values up to any number, and both medians.

    Every batch is summed up once, in a mergeable quantile sketch for each column.  Earlier
    batches are then merged sketches, so no value is read twice and the window holds one small
    row per batch.  The distance is taken at ``points`` quantiles of both sides."""
    values = [nan_to_null(F.col(c).cast("double")) for c in columns]
    sums = [x for c, v in zip(columns, values) for x in (F.count(v).alias(f"{c}__n"), F.kll_sketch_agg_double(v, F.lit(accuracy)).alias(f"{c}__sketch"))]
    stacked = ", ".join(f"'{c}', `{c}__n`, `{c}__sketch`" for c in columns)
    sketches = rows.groupBy(batch).agg(*sums).selectExpr(batch, f"stack({len(columns)}, {stacked}) as (column_name, n_values, sketch)")
    sketches = keep(sketches.join(landed, batch), "batch-sketches")
    earlier = Window.partitionBy("column_name").orderBy("landed_at", batch).rowsBetween(Window.unboundedPreceding, -1)
    filled = F.when(F.col("n_values") > 0, F.col("sketch"))
    merged = sketches.select(
        batch, "landed_at", "column_name", "n_values", filled.alias("own"),
        F.coalesce(F.sum("n_values").over(earlier), F.lit(0)).alias("n_earlier"),
        F.kll_merge_agg_double(filled, F.lit(accuracy)).over(earlier).alias("merged"),
    )
    merged = merged.withColumn("before", F.when(F.col("n_earlier") > 0, F.col("merged")))
    shares = F.array(*[F.lit(k / points) for k in range(1, points + 1)])
    return merged.select(
        batch, "landed_at", "column_name", "n_values", "n_earlier",
        (_most_apart(*[F.kll_sketch_get_quantile_double(s, shares) for s in ("own", "before")]) / points).alias("distance"),
        F.kll_sketch_get_quantile_double("own", F.lit(0.5)).alias("median"),
        F.kll_sketch_get_quantile_double("before", F.lit(0.5)).alias("earlier_median"),
    )


def _most_apart(a: Column, b: Column) -> Column:
    """The greatest difference, over all numbers x, between how many elements of the arrays
    ``a`` and ``b`` are at most x."""
    step = lambda values, by: F.transform(values, lambda x: F.struct(x.alias("x"), F.lit(by).alias("by")))
    start = F.struct(F.lit(None).cast("double").alias("x"), F.lit(0).alias("ahead"), F.lit(0).alias("most"))

    def take(seen: Column, e: Column) -> Column:
        # A number counts once all elements equal to it have been taken.
        passed = F.when(seen["x"] < e["x"], F.greatest(seen["most"], F.abs(seen["ahead"]))).otherwise(seen["most"])
        return F.struct(e["x"].alias("x"), (seen["ahead"] + e["by"]).alias("ahead"), passed.alias("most"))

    return F.aggregate(F.sort_array(F.concat(step(a, 1), step(b, -1))), start, take, lambda seen: seen["most"])


def quality_by_batch(rows: DataFrame, landed: DataFrame, batch: str = "batch_id") -> DataFrame:
    """Per landed batch, in landing order: rows, PASS and FAIL rows, the failing
    share, and rows whose salary or age could not be read.

    ``rows`` are checked rows (``dq_status`` and the prepared columns) carrying
    ``batch``; ``landed`` is ``landing_times``.  Rows of batches that never landed
    are left out.  Counts are per-batch aggregations joined to the small landing
    table and sorted (a distributed range sort) by landing time, then batch id."""
    per_batch = rows.groupBy(batch).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("dq_status") == F.lit("PASS")).alias("n_pass"),
        F.count_if(F.col("dq_status") == F.lit("FAIL")).alias("n_fail"),
        F.count_if(F.col("salary").isNull()).alias("n_salary_missing"),
        F.count_if(F.col("age").isNull()).alias("n_age_missing"),
    )
    joined = per_batch.join(landed, batch)
    return joined.orderBy("landed_at", batch).select(
        batch,
        "landed_at",
        "n_rows",
        "n_pass",
        "n_fail",
        F.round(F.col("n_fail") / F.col("n_rows") * 100.0, 2).alias("fail_pct"),
        "n_salary_missing",
        "n_age_missing",
    )
