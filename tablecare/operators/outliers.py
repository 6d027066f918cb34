"""Outliers by the 1.5 x IQR rule: quartiles, fences, per-row flags and removal.

Quartiles come from one aggregation over all numeric columns together.  The default
is Spark's quantile sketch at relative error 0.05 (tiny, mergeable, one pass).  Exact
quartiles (``exact_quantiles``) never gather a column's values in one place: they count
each distinct value once and rank only the range of values that holds a quartile.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecare.functions.numbers import nan_to_null
from tablecare.sources.local import local_table
from tablecare.sources.parquet import keep

QUARTILES = (0.25, 0.75)


@dataclass(frozen=True)
class Fence:
    n_values: int
    q1: float | None
    q3: float | None

    @property
    def lower(self) -> float | None:
        return None if self.q1 is None else self.q1 - 1.5 * (self.q3 - self.q1)

    @property
    def upper(self) -> float | None:
        return None if self.q3 is None else self.q3 + 1.5 * (self.q3 - self.q1)


def _values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Numeric columns as DOUBLE with NaN turned into NULL."""
    return df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in columns])


def approx_quartiles(
    df: DataFrame, columns: Sequence[str], rel_error: float = 0.05
) -> dict[str, Fence]:
    """Approximate quartiles of each column in one pass (sketch accuracy
    ``1 / rel_error``); NULLs and NaNs are skipped."""
    accuracy = max(1, int(round(1.0 / rel_error))) if rel_error > 0 else 1_000_000
    vals = _values(df, columns)
    aggs = []
    for c in columns:
        aggs.append(F.count(c).alias(f"{c}__n"))
        aggs.append(F.percentile_approx(c, list(QUARTILES), accuracy).alias(f"{c}__q"))
    row = vals.agg(*aggs).first()
    out = {}
    for c in columns:
        q = row[f"{c}__q"]
        q1, q3 = (None, None) if q is None else (float(q[0]), float(q[1]))
        out[c] = Fence(int(row[f"{c}__n"]), q1, q3)
    return out


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float] = QUARTILES,
    partitions: int | None = None,
) -> dict[str, tuple[int, list[float | None]]]:
    """Exact quantiles: for each column and p, the value at 1-based position
    ``ceil(p * n)`` of its ``n`` non-NULL values in ascending order.

    The rows are read once, to count each distinct value.  These are partitioned by ranges
    of their values (``partitions`` of them, by default as many as Spark chooses).  The rows
    behind each range say which one holds a target rank, and only there values are ranked.
    """
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    long = _values(df, columns).selectExpr(f"stack({len(columns)}, {pairs}) as (name, value)")
    counts = long.where("value is not null").groupBy("name", "value").agg(F.count(F.lit(1)).alias("times"))
    order = ("name", "value")
    ranges = counts.repartitionByRange(partitions, *order) if partitions else counts.repartitionByRange(*order)
    counts = keep(ranges.withColumn("part", F.spark_partition_id()), "distinct-numbers")
    sums = counts.groupBy("name", "part").agg(F.sum("times").alias("n")).orderBy("name", "part").collect()

    sizes = {c: sum(r["n"] for r in sums if r["name"] == c) for c in columns}
    ranks = {(c, i): max(1, math.ceil(p * n)) for c, n in sizes.items() if n for i, p in enumerate(probs)}
    wanted = []  # column, number of the probability, range, and rank within it
    for (c, i), rank in ranks.items():
        for r in (r for r in sums if r["name"] == c):
            if rank <= r["n"]:
                wanted.append((c, i, r["part"], rank))
                break
            rank -= r["n"]
    targets = local_table(df.sparkSession, wanted, "name string, i int, part int, rank long")
    up_to = F.sum("times").over(Window.partitionBy("name", "part").orderBy("value"))
    ranked = counts.join(targets.select("name", "part").distinct(), ["name", "part"], "left_semi").withColumn("up_to", up_to)
    found = ranked.join(targets, ["name", "part"]).where("rank > up_to - times and rank <= up_to")
    picked = {(r["name"], r["i"]): r["value"] for r in found.select("name", "i", "value").collect()}
    return {c: (sizes[c], [picked.get((c, i)) for i in range(len(probs))]) for c in columns}


def exact_quartiles(df: DataFrame, columns: Sequence[str], **kw) -> dict[str, Fence]:
    out = {}
    for c, (n, qs) in exact_quantiles(df, columns, QUARTILES, **kw).items():
        out[c] = Fence(n, qs[0], qs[1])
    return out


def fences_frame(spark, fences: Mapping[str, Fence]) -> DataFrame:
    """``(column_name, n_values, q1, q3, lower_fence, upper_fence)``, one row per column."""
    rows = [(c, f.n_values, f.q1, f.q3, f.lower, f.upper) for c, f in fences.items()]
    return local_table(
        spark,
        rows,
        "column_name string, n_values long, q1 double, q3 double, "
        "lower_fence double, upper_fence double",
    )


def group_fences(
    df: DataFrame, group: str, columns: Sequence[str], rel_error: float = 0.05
) -> DataFrame:
    """Per value of ``group`` (NULL is a group too) and numeric column: approximate
    quartiles, 1.5 IQR fences and the values below and above them,
    ``(group, column_name, n_values, q1, q3, lower_fence, upper_fence, n_low,
    n_high)``.

    Two passes.  The first builds one quantile sketch per group and column; map
    tasks merge their sketches before the shuffle, so a group holding most rows
    costs no more than the others.  The second joins every row to its group's
    fences and
    counts the values outside them in a second map-side-combined aggregation."""
    accuracy = max(1, int(round(1.0 / rel_error))) if rel_error > 0 else 1_000_000
    vals = df.select(
        F.col(group), *[nan_to_null(F.col(c).cast("double")).alias(c) for c in columns]
    )
    sketch = []
    for c in columns:
        sketch.append(F.count(c).alias(f"{c}__n"))
        sketch.append(F.percentile_approx(c, list(QUARTILES), accuracy).alias(f"{c}__q"))
    per_group = vals.groupBy(group).agg(*sketch)
    bounds = [F.col(group).alias("__group")]
    for c in columns:
        q1, q3 = F.col(f"{c}__q")[0], F.col(f"{c}__q")[1]
        bounds += [
            F.col(f"{c}__n"),
            q1.alias(f"{c}__q1"),
            q3.alias(f"{c}__q3"),
            (q1 - F.lit(1.5) * (q3 - q1)).alias(f"{c}__lower"),
            (q3 + F.lit(1.5) * (q3 - q1)).alias(f"{c}__upper"),
        ]
    # Once written its size is known, and rows need not move to meet few groups.
    fences = keep(per_group.select(*bounds), "group-fences")
    joined = vals.join(fences, vals[group].eqNullSafe(fences["__group"]), "inner")
    counted = joined.groupBy(*fences.columns).agg(
        *[
            agg
            for c in columns
            for agg in (
                F.count_if(F.col(c) < F.col(f"{c}__lower")).alias(f"{c}__low"),
                F.count_if(F.col(c) > F.col(f"{c}__upper")).alias(f"{c}__high"),
            )
        ]
    )
    fields = ("n", "q1", "q3", "lower", "upper", "low", "high")
    parts = ", ".join(
        f"'{c}', " + ", ".join(f"`{c}__{x}`" for x in fields) for c in columns
    )
    return counted.selectExpr(
        f"`__group` AS `{group}`",
        f"stack({len(columns)}, {parts}) as (column_name, n_values, q1, q3, "
        "lower_fence, upper_fence, n_low, n_high)",
    )


def flag(df: DataFrame, fences: Mapping[str, Fence], prefix: str = "outlier_") -> DataFrame:
    """Add ``outlier_<c>``: true strictly outside the fences, false between them
    (inclusive), NULL for a NULL value or when the column has no fences."""
    cols = {}
    for c, f in fences.items():
        if f.lower is None:
            cols[prefix + c] = F.lit(None).cast("boolean")
        else:
            v = nan_to_null(F.col(c).cast("double"))
            cols[prefix + c] = ~v.between(F.lit(f.lower), F.lit(f.upper))
    return df.withColumns(cols)


def remove(df: DataFrame, flag_columns: Sequence[str]) -> DataFrame:
    """Drop rows with any true flag; a NULL flag does not count as true."""
    if not flag_columns:
        return df
    any_true = reduce(or_, [F.coalesce(F.col(f), F.lit(False)) for f in flag_columns])
    return df.where(~any_true)


def counts(df: DataFrame, fences: Mapping[str, Fence]) -> DataFrame:
    """Per column: non-NULL values, values below the lower and above the upper fence."""
    aggs, parts = [], []
    for c, f in fences.items():
        v = nan_to_null(F.col(c).cast("double"))
        aggs.append(F.count(v).alias(f"{c}__n"))
        if f.lower is None:
            aggs.append(F.lit(0).cast("long").alias(f"{c}__lo"))
            aggs.append(F.lit(0).cast("long").alias(f"{c}__hi"))
        else:
            aggs.append(F.count_if(v < F.lit(f.lower)).alias(f"{c}__lo"))
            aggs.append(F.count_if(v > F.lit(f.upper)).alias(f"{c}__hi"))
        parts.append(f"'{c}', `{c}__n`, `{c}__lo`, `{c}__hi`")
    return df.agg(*aggs).selectExpr(
        f"stack({len(parts)}, {', '.join(parts)}) as (column_name, n_values, n_low, n_high)"
    )
