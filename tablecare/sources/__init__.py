"""Reading tables and writing verified Parquet outputs."""

from tablecare.sources.parquet import (
    WriteResult,
    WriteVerificationError,
    keep,
    read_back,
    read_table,
    require_columns,
    table_path,
    write_parquet,
)

__all__ = [
    "WriteResult",
    "WriteVerificationError",
    "keep",
    "read_back",
    "read_table",
    "require_columns",
    "table_path",
    "write_parquet",
]
