"""Cleaning operators: column naming, text hygiene, number reading and typing.

Every operator here is a projection: one output row per input row, no shuffle.  Each
step is a single ``select``/``withColumns`` so Catalyst collapses the chain into one
projection over the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecare.functions.names import snake_case_names
from tablecare.functions.numbers import clean_number, nan_to_null, read_plain_number, to_int
from tablecare.functions.text import blank_to_null, hygiene, strip_controls
from tablecare.sources.parquet import require_columns
from tablecare.spec import EMPLOYEE, TableSpec


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column to snake case; rows and values are unchanged.

    Raises ``ValueError`` if two columns would end with the same name."""
    return df.toDF(*snake_case_names(df.columns))


def trim_blank_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Trim U+0020 spaces around text values; an empty result becomes NULL.

    By default every STRING column is cleaned; other columns are untouched."""
    cols = string_columns(df) if columns is None else list(columns)
    return df.withColumns({c: blank_to_null(c) for c in cols})


def strip_control_chars(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Delete control characters (U+0000-U+001F, U+007F) anywhere in text values."""
    cols = string_columns(df) if columns is None else list(columns)
    return df.withColumns({c: strip_controls(c) for c in cols})


def _number_from(df: DataFrame, name: str, reader) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.StringType):
        return reader(F.col(name))
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return nan_to_null(F.col(name)).cast("double")
    return F.col(name).cast("double")


def clean_numerics(df: DataFrame, columns: Sequence[str] = EMPLOYEE.numericals) -> DataFrame:
    """Turn free-form amounts into DOUBLE (see ``functions.clean_number``).

    Columns that are absent are skipped; numeric columns are cast, NaN becoming NULL."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: _number_from(df, c, clean_number) for c in present})


def _typed(number: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.IntegerType):
        return to_int(number)
    return number.cast(dtype)


def typed_number(df: DataFrame, name: str, dtype: T.DataType, cleaned: bool = True) -> Column:
    """Column ``name`` read as a number of ``dtype`` the way ``prepare`` reads it
    (``cleaned=True``) or the way ``conform`` does (``cleaned=False``)."""
    reader = clean_number if cleaned else read_plain_number
    return _typed(_number_from(df, name, reader), dtype)


def conform(df: DataFrame, spec: TableSpec = EMPLOYEE) -> DataFrame:
    """Select the declared record columns in order and give them their declared types.

    Text is copied untouched.  Numbers are read strictly: only a plain decimal or
    scientific number counts (``' 85000 '`` is 85000, ``'$85,000.00'`` is NULL);
    integers are truncated toward zero.  A missing declared column raises
    ``ValueError``; extra columns are dropped.
    """
    require_columns(df, spec.record_names)
    out = []
    for name, dtype in spec.record:
        if isinstance(dtype, T.StringType):
            out.append(F.col(name).cast("string").alias(name))
        else:
            out.append(_typed(_number_from(df, name, read_plain_number), dtype).alias(name))
    return df.select(*out)


def prepare(
    df: DataFrame,
    spec: TableSpec = EMPLOYEE,
    keep: Sequence[str] = ("updated_at",),
    trim_text: bool = True,
    clean_numbers: bool = True,
) -> DataFrame:
    """Prepared rows: record columns typed and cleaned, plus the ``keep`` columns.

    Text gets hygiene (trim spaces, empty to NULL, delete control characters).
    Numbers are read with ``clean_number`` and integers truncated toward zero.  With
    ``trim_text=False`` text is left as it is; with ``clean_numbers=False`` numbers
    are read strictly as in ``conform``.  One row per input row; a missing declared
    column raises ``ValueError``.
    """
    require_columns(df, spec.record_names + list(keep))
    reader = clean_number if clean_numbers else read_plain_number
    out = []
    for name, dtype in spec.record:
        if isinstance(dtype, T.StringType):
            text = F.col(name).cast("string")
            out.append((hygiene(text) if trim_text else text).alias(name))
        else:
            out.append(_typed(_number_from(df, name, reader), dtype).alias(name))
    out.extend(F.col(k) for k in keep)
    return df.select(*out)
