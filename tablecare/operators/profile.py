"""Table profiling: shape, NULLs, duplicates, numeric dirt, categorical values.

Each report is a DataFrame built from aggregations, so it can be shown, joined or
written.  Statistics that share a scan share one ``agg``: every per-column count of
a report comes from a single pass however many columns there are, and per-value
counts of several columns share one shuffle by stacking them into
``(column_name, value)`` rows first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecare.functions.numbers import read_plain_number
from tablecare.functions.text import has_visible_char, strip_unicode_space
from tablecare.sources.local import local_table
from tablecare.sources.parquet import require_columns
from tablecare.spec import EMPLOYEE, TableSpec


def record_text(df: DataFrame, spec: TableSpec = EMPLOYEE) -> DataFrame:
    """The declared record columns as read, without any cleaning or typing."""
    require_columns(df, spec.record_names)
    return df.select(*spec.record_names)


def _stack(wide: DataFrame, columns: Sequence[str], suffixes: Sequence[str], names: str) -> DataFrame:
    parts = []
    for c in columns:
        parts.append(", ".join([f"'{c}'"] + [f"`{c}__{s}`" for s in suffixes]))
    return wide.selectExpr(f"stack({len(columns)}, {', '.join(parts)}) as ({names})")


def long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value)``: one row per input row and column."""
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return df.selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, value)")


def _names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return local_table(df.sparkSession, [(c,) for c in columns], "column_name string")


def shape(df: DataFrame) -> DataFrame:
    """One row: ``n_rows`` and ``n_columns``."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
    )


def null_pct(null_count: Column, rows: Column) -> Column:
    """``100 * nulls / rows`` rounded half to even to two decimals; 0 for no rows."""
    return F.coalesce(F.bround(F.try_divide(null_count * 100.0, rows), 2), F.lit(0.0))


def nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: ``null_count`` and ``null_pct``.  Blank strings are not NULL."""
    columns = list(df.columns if columns is None else columns)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__nulls") for c in columns]
    wide = df.agg(*aggs)
    parts = ", ".join(f"'{c}', `{c}__nulls`, `__rows`" for c in columns)
    stacked = wide.selectExpr(
        f"stack({len(columns)}, {parts}) as (column_name, null_count, rows)"
    )
    return stacked.select(
        "column_name", "null_count", null_pct(F.col("null_count"), F.col("rows")).alias("null_pct")
    )


def duplicates(df: DataFrame) -> DataFrame:
    """One row: ``n_rows``, ``n_distinct`` whole rows (NULL equal to NULL),
    ``duplicate_count`` and ``has_duplicates``."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    totals = per_row.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
    )
    dup = F.col("n_rows") - F.col("n_distinct")
    return totals.select(
        "n_rows", "n_distinct", dup.alias("duplicate_count"), (dup > 0).alias("has_duplicates")
    )


def special_number_text(c: str) -> Column:
    """Holds a visible character and, without '.', '-', '$' and ',', is not all digits."""
    digits_only = F.translate(F.col(c), ".-$,", "").rlike(r"\A[0-9]+\z")
    return F.col(c).isNotNull() & has_visible_char(c) & ~digits_only


def unparseable_number_text(c: str) -> Column:
    """Not blank, and not a plain decimal or scientific number."""
    return has_visible_char(c) & read_plain_number(c).isNull()


def numeric_dirt(df: DataFrame, columns: Sequence[str] = EMPLOYEE.numericals) -> DataFrame:
    """Per numeric text column: ``n_special``, ``n_unparseable`` and ``dirty``,
    scanning every value in one pass."""
    aggs = []
    for c in columns:
        aggs.append(F.count_if(special_number_text(c)).alias(f"{c}__special"))
        aggs.append(F.count_if(unparseable_number_text(c)).alias(f"{c}__unparseable"))
    stacked = _stack(
        df.agg(*aggs), columns, ("special", "unparseable"), "column_name, n_special, n_unparseable"
    )
    return stacked.withColumn(
        "dirty", (F.col("n_special") > 0) | (F.col("n_unparseable") > 0)
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value, n)`` for every value of each column, NULL included."""
    return long_values(df, columns).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n")
    )


def top_values(
    df: DataFrame, columns: Sequence[str] = EMPLOYEE.categoricals, k: int = 10,
    counts: DataFrame | None = None,
) -> DataFrame:
    """The ``k`` most frequent non-NULL values per column: ``(column_name, rank,
    value, n)``, ties broken by value in code-point order.  Spark keeps only the
    top ``k`` per column in each task before the window's shuffle."""
    vc = value_counts(df, columns) if counts is None else counts
    w = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("value"))
    return (
        vc.where(F.col("value").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("column_name", F.col("rank").cast("int"), "value", "n")
    )


def variations(top: DataFrame, columns: Sequence[str] = EMPLOYEE.categoricals) -> DataFrame:
    """Per column: whether any of its top values changes when stripped of white space
    or upper-cased; false when it has none."""
    v = F.col("value")
    changed = (v != strip_unicode_space(v)) | (v != F.upper(v))
    found = top.groupBy("column_name").agg(F.bool_or(changed).alias("__var"))
    return (
        _names(top, columns)
        .join(found, "column_name", "left")
        .select("column_name", F.coalesce("__var", F.lit(False)).alias("has_variations"))
    )


def cardinality(
    df: DataFrame, columns: Sequence[str] = EMPLOYEE.categoricals,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Per column: distinct values compared exactly, NULL counted as one value."""
    vc = value_counts(df, columns) if counts is None else counts
    found = vc.groupBy("column_name").agg(F.count(F.lit(1)).alias("__n"))
    return (
        _names(df, columns)
        .join(found, "column_name", "left")
        .select("column_name", F.coalesce("__n", F.lit(0)).cast("long").alias("n_distinct"))
    )


def approx_cardinality(
    df: DataFrame, columns: Sequence[str] | None = None, rsd: float = 0.02
) -> DataFrame:
    """Per column: exact ``n_rows`` and a HyperLogLog++ estimate of distinct non-NULL
    values with relative standard deviation ``rsd``.  One pass, fixed memory."""
    columns = list(df.columns if columns is None else columns)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.approx_count_distinct(c, rsd).alias(f"{c}__approx") for c in columns]
    parts = ", ".join(f"'{c}', `__rows`, `{c}__approx`" for c in columns)
    return df.agg(*aggs).selectExpr(
        f"stack({len(columns)}, {parts}) as (column_name, n_rows, n_distinct_approx)"
    )
