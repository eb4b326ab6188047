"""Helpers for column references and expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def prevent_recomputation(expr: Column) -> Column:
    """Wrap a `withColumn` expression so Spark doesn't recompute it in a later filter or join."""
    return explode(array(expr))


def quote_identifier(name: str) -> str:
    """Quote a name as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"
