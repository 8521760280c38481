"""Consistent handling of missing values (null or NaN), and arithmetic that is safe on empty groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnan,
    lit,
    nanvl,
    try_divide,
    try_multiply,
)
from pyspark.sql.types import DoubleType, FloatType, StructField


def named(name: str) -> Column:
    """Return the top-level column with this exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def is_floating(field: StructField) -> bool:
    return isinstance(field.dataType, (DoubleType, FloatType))


def is_missing(field: StructField) -> Column:
    """Return whether the column is null or NaN. The result is never null."""
    column = named(field.name)
    return column.isNull() | isnan(column) if is_floating(field) else column.isNull()


def number(name: str) -> Column:
    """Cast a numeric column to double and replace NaN with null.

    Spark sorts NaN above every number and propagates it through sums, whereas comparisons and aggregates skip nulls.
    """
    return nanvl(named(name).cast("double"), lit(None))


def sum_or_zero(column: Column | str) -> Column:
    return coalesce(F.sum(column), lit(0))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return 100 * numerator / denominator, or null if the denominator is zero or null."""
    return try_divide(try_multiply(numerator, lit(100.0)), denominator)


def percent_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return coalesce(percent(numerator, denominator), lit(0.0))
