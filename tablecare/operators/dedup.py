"""Deduplication by key.

Keys compare exactly and a NULL key part equals another NULL, as in ``GROUP BY``.
Both operators are aggregations, so Spark combines rows map-side before the shuffle:
a key that holds a large share of all rows shrinks to one row per map task before it
reaches its reducer, and no single task receives all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedup_by_key(
    df: DataFrame, keys: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """One row per key, any one of the key's rows, whole.

    With ``count_as`` each surviving row also carries how many input rows its key
    had, so ``rows_removed`` can report the rows removed after a single pass."""
    keys = list(keys)
    if not count_as:
        return df.dropDuplicates(keys)
    rest = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.any_value(F.struct(*[F.col(c) for c in rest])).alias("__row"),
        F.count(F.lit(1)).alias(count_as),
    )
    return picked.select(
        *[F.col(c) if c in keys else F.col(f"__row.{c}").alias(c) for c in df.columns],
        F.col(count_as),
    )


def rows_removed(deduplicated: DataFrame, count_as: str) -> int:
    """Input rows minus surviving rows, from a result built with ``count_as``."""
    row = deduplicated.agg(
        F.coalesce(F.sum(count_as), F.lit(0)).alias("rows_in"), F.count(F.lit(1)).alias("rows_out")
    ).first()
    return int(row["rows_in"]) - int(row["rows_out"])


def dedup_latest(
    df: DataFrame, keys: Sequence[str], order_by: str, count_as: str | None = None
) -> DataFrame:
    """One row per key: a row with the key's greatest ``order_by`` value.

    A NULL ``order_by`` ranks below every value.  Rows tied on it are broken by the
    remaining columns, so the survivor is a whole input row and the result does not
    depend on partitioning.  Implemented as ``max(struct(order_by, ...))`` per key,
    which Spark pre-aggregates in each map task.  With ``count_as`` the result also
    carries, per key, how many input rows it replaced.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != order_by]
    aggs = [F.max(F.struct(F.col(order_by), *[F.col(c) for c in rest])).alias("__top")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    picked = df.groupBy(*keys).agg(*aggs)
    out = [F.col(c) if c in keys else F.col(f"__top.{c}").alias(c) for c in df.columns]
    if count_as:
        out.append(F.col(count_as))
    return picked.select(*out)


def repeated_keys(
    df: DataFrame, keys: Sequence[str], order_by: str | None = None
) -> DataFrame:
    """Keys with two or more rows: ``n_rows``, ``n_distinct`` whole rows and the
    greatest non-NULL ``order_by`` value (``latest_<order_by>``).

    Two aggregations: whole rows first (map-side combined), then keys, so a key
    with very many rows is still combined before each shuffle."""
    keys = list(keys)
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    aggs = [
        F.sum("__n").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
    ]
    if order_by:
        aggs.append(F.max(order_by).alias(f"latest_{order_by}"))
    return per_row.groupBy(*keys).agg(*aggs).where(F.col("n_rows") >= 2)
