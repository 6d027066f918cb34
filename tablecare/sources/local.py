"""Small tables built on the driver: step flags, fences, reconciliation counts, rules.

Their rows travel inside the plan as one JSON literal that Spark parses once, so no Python
worker is started to read them.  Data tables, and anything that grows with them, stay with
Spark instead.
"""

from __future__ import annotations

import decimal
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def local_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: T.StructType | str
) -> DataFrame:
    """A DataFrame over ``rows`` (tuples in schema order) held in the plan itself.

    Timestamps are refused: as Python values they lose the session's time zone."""
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    if not rows:
        return spark.range(0).select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
        )
    if any(isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)) for f in schema.fields):
        raise TypeError("keep tables with timestamps in Spark")
    names = schema.fieldNames()
    plain = lambda v: str(v) if isinstance(v, decimal.Decimal) else v
    text = json.dumps([dict(zip(names, map(plain, r))) for r in rows])
    parsed = F.from_json(F.lit(text), T.ArrayType(schema), {"mode": "FAILFAST"})
    return spark.range(1).select(F.inline(parsed))
