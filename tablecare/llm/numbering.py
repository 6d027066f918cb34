"""Consecutive numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a group that are numbered together.
RANGE_ROWS = 1_000


def numbered(rows: DataFrame, group: str, order: list[str], name: str, counts: DataFrame) -> DataFrame:
    """``rows`` with ``name``, their number from 0 within ``group``.

    Rows stand in the order of a hash of the columns ``order``.  Hash ranges of a group are
    counted first and number their rows on their own, so one large group is spread over many
    tasks.  ``counts`` has a row (group, n) for each group."""
    key: Column = F.shiftrightunsigned(F.xxhash64(*order, F.lit("number")), 1)
    sized = rows.join(counts.select(group, F.ceil(F.col("n") / RANGE_ROWS).alias("__ranges")), group)
    sized = sized.withColumn("__key", key).withColumn("__range", F.floor(F.col("__key") / F.lit(float(1 << 63)) * F.col("__ranges")))
    before = Window.partitionBy(group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sized.groupBy(group, "__range").agg(F.count(F.lit(1)).alias("__n"))
    starts = starts.select(group, "__range", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    place = F.row_number().over(Window.partitionBy(group, "__range").orderBy("__key", *order)) - 1
    out = sized.withColumn("__place", place).join(starts, [group, "__range"])
    return out.select(*rows.columns, (F.col("__before") + F.col("__place")).cast("long").alias(name))
