"""Table contract: check required columns by name and type, then project them.

The check reads only the schema on the driver and starts no Spark job, so it
costs the same for a ten-row table and a ten-terabyte one.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class SchemaViolation(ValueError):
    """Raised when a table lacks required columns or holds them with another type."""

    def __init__(self, violations: list[str]):
        self.violations = violations
        super().__init__("table does not meet its contract: " + "; ".join(violations))


def schema_violations(df: DataFrame, required: Iterable[tuple[str, str]]) -> list[str]:
    """Every missing or mistyped required column, as readable messages.

    Names match case-sensitively; position, nullability and extra columns do
    not matter.
    """
    actual = {}
    for name, dtype in df.dtypes:
        actual.setdefault(name, dtype)
    problems = []
    for name, dtype in required:
        if name not in actual:
            problems.append(f"missing column {name!r} of type {dtype}")
        elif actual[name] != dtype:
            problems.append(f"column {name!r} has type {actual[name]}, expected {dtype}")
    return problems


def require_columns(df: DataFrame, required: Iterable[tuple[str, str]]) -> DataFrame:
    """Pass ``df`` through as its required columns, in requirement order.

    Raises :class:`SchemaViolation` naming every violation at once when a
    required name is missing or has another type.
    """
    required = list(required)
    problems = schema_violations(df, required)
    if problems:
        raise SchemaViolation(problems)
    # By position, because column references would not tell names apart by case alone.
    position = {name: i for i, name in reversed(list(enumerate(df.columns)))}
    numbered = df.toDF(*[f"_{i}" for i in range(len(df.columns))])
    return numbered.select(*[F.col(f"_{position[name]}").alias(name) for name, _ in required])


def require_tables(tables: Mapping[str, tuple[DataFrame, Iterable[tuple[str, str]]]]) -> list[DataFrame]:
    """Apply :func:`require_columns` to several named tables, in order.

    One :class:`SchemaViolation` names every violation of every table.
    """
    checked = {name: (df, list(required)) for name, (df, required) in tables.items()}
    problems = [f"{name}: {x}" for name, (df, required) in checked.items() for x in schema_violations(df, required)]
    if problems:
        raise SchemaViolation(problems)
    return [require_columns(df, required) for df, required in checked.values()]
