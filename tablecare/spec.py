"""Table specifications: which columns a table has and what role each one plays.

Operators take column names as arguments; a ``TableSpec`` bundles the choices for one
kind of table so a job can pass them around as one value.  ``EMPLOYEE`` is the preset
for the raw HR employee feed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    """Declared record columns of a table and the role of each.

    ``record`` lists the columns in output order with their declared Spark types.
    ``keys`` identify one entity (one employee), ``categoricals`` hold spellings to be
    standardised, ``numericals`` hold free-form numbers, ``order_by`` names the column
    whose greatest value marks the newest version of a key.
    """

    record: tuple[tuple[str, T.DataType], ...]
    keys: tuple[str, ...]
    categoricals: tuple[str, ...]
    numericals: tuple[str, ...]
    order_by: str | None = None
    extra: tuple[tuple[str, T.DataType], ...] = field(default=())

    @property
    def record_names(self) -> list[str]:
        return [name for name, _ in self.record]

    @property
    def text_columns(self) -> list[str]:
        return [name for name, dtype in self.record if isinstance(dtype, T.StringType)]

    def dtype(self, name: str) -> T.DataType:
        for n, dtype in self.record + self.extra:
            if n == name:
                return dtype
        raise KeyError(name)

    @property
    def prepared_names(self) -> list[str]:
        """Record columns followed by the ordering column, as prepared rows carry them."""
        names = self.record_names
        if self.order_by and self.order_by not in names:
            names = names + [self.order_by]
        return names


EMPLOYEE = TableSpec(
    record=(
        ("employee_id", T.StringType()),
        ("employee_name", T.StringType()),
        ("department", T.StringType()),
        ("state", T.StringType()),
        ("salary", T.DoubleType()),
        ("age", T.IntegerType()),
        ("bonus", T.DoubleType()),
    ),
    keys=("employee_id", "employee_name"),
    categoricals=("department", "state"),
    numericals=("salary", "age", "bonus"),
    order_by="updated_at",
    extra=(("updated_at", T.TimestampType()), ("batch_id", T.LongType())),
)

# Version string stamped on every row written by the cleaning job.
ETL_VERSION = "2.0"
