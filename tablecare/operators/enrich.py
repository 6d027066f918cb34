"""Derived columns and audit fields.  All projections: no shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecare.spec import ETL_VERSION

# Age bands: upper edges (exclusive) with their labels, and the label for the rest.
AGE_EDGES = (25, 35, 45, 55)
AGE_LABELS = ("Under 25", "25-34", "35-44", "45-54")
AGE_TOP_LABEL = "55+"

# Compensation tiers on total compensation, in the same form.
TIER_EDGES = (50000, 100000, 200000)
TIER_LABELS = ("Entry", "Mid", "Senior")
TIER_TOP_LABEL = "Executive"


def total(columns: Sequence[str]) -> Column:
    """Sum of the columns with a missing part counted as zero; never NULL."""
    return reduce(
        lambda a, b: a + b, [F.coalesce(F.col(c), F.lit(0.0)) for c in columns]
    )


def percentage(numerator: str, denominator: str) -> Column:
    """``numerator / denominator * 100`` when the denominator is above 0, else 0.
    A missing numerator over a positive denominator stays NULL."""
    den = F.col(denominator)
    return F.when(den > 0, F.col(numerator) / den * 100.0).otherwise(F.lit(0.0))


def bands(c: str, edges: Sequence[float], labels: Sequence[str], top: str) -> Column:
    """First label whose edge the value is below; ``top`` otherwise, NULL included."""
    if len(edges) != len(labels):
        raise ValueError("each edge needs a label")
    expr = None
    for edge, label in zip(edges, labels):
        cond = F.col(c) < F.lit(edge)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(top) if expr is None else expr.otherwise(F.lit(top))


def add_total_compensation(df: DataFrame) -> DataFrame:
    return df.withColumn("total_compensation", total(["salary", "bonus"]))


def add_bonus_percentage(df: DataFrame) -> DataFrame:
    return df.withColumn("bonus_percentage", percentage("bonus", "salary"))


def add_age_group(df: DataFrame) -> DataFrame:
    return df.withColumn("age_group", bands("age", AGE_EDGES, AGE_LABELS, AGE_TOP_LABEL))


def add_compensation_tier(df: DataFrame) -> DataFrame:
    """Tier from ``total_compensation``, computed first if absent."""
    if "total_compensation" not in df.columns:
        df = add_total_compensation(df)
    return df.withColumn(
        "compensation_tier",
        bands("total_compensation", TIER_EDGES, TIER_LABELS, TIER_TOP_LABEL),
    )


def enrich(df: DataFrame) -> DataFrame:
    """Add total_compensation, bonus_percentage, age_group and compensation_tier."""
    total_col = total(["salary", "bonus"])
    return df.withColumns(
        {
            "total_compensation": total_col,
            "bonus_percentage": percentage("bonus", "salary"),
            "age_group": bands("age", AGE_EDGES, AGE_LABELS, AGE_TOP_LABEL),
        }
    ).withColumn(
        "compensation_tier",
        bands("total_compensation", TIER_EDGES, TIER_LABELS, TIER_TOP_LABEL),
    )


def audit(
    df: DataFrame,
    source_system: str,
    batch_id: str,
    ingestion_ts: datetime,
    etl_version: str = ETL_VERSION,
) -> DataFrame:
    """Stamp rows with their source system, batch id, ingestion time and job version.

    ``ingestion_ts`` is one instant chosen by the caller for the whole run, so every
    row carries the same value even if the rows are computed more than once."""
    return df.withColumns(
        {
            "source_system": F.lit(source_system).cast("string"),
            "batch_id": F.lit(batch_id).cast("string"),
            "ingestion_ts": F.lit(ingestion_ts).cast("timestamp"),
            "etl_version": F.lit(etl_version).cast("string"),
        }
    )
