"""Reshaping helpers for analyzing many columns in a single table scan."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, inline, lit, struct
from pyspark.sql.types import StructField

from holdfast.functions.nulls import named, number


def get_fields(df: DataFrame, names: Iterable[str] | None = None) -> list[StructField]:
    """Return the schema fields for `names`, or all fields by default. Unknown names raise KeyError."""
    fields = {field.name: field for field in df.schema}
    names = list(fields if names is None else names)
    if unknown := [name for name in names if name not in fields]:
        raise KeyError(f"Column not found: {', '.join(unknown)}")
    return [fields[name] for name in names]


def aggregate_to_rows(
    df: DataFrame, key: str, aggs_by_label: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Aggregate in a single pass and return one row per entry of `aggs_by_label`, even if the input is empty."""
    structs = [
        struct(lit(label).alias(key), *aggs) for label, aggs in aggs_by_label.items()
    ]
    return df.agg(array(*structs).alias("rows")).select(inline("rows"))


def _melt(
    df: DataFrame, values: Mapping[str, Column], id_cols: Sequence[str | Column]
) -> DataFrame:
    return df.unpivot(
        list(id_cols),
        [value.alias(name) for name, value in values.items()],
        "variable",
        "value",
    )


def melt_text(
    df: DataFrame, variables: Sequence[str], id_cols: Sequence[str | Column] = ()
) -> DataFrame:
    """Unpivot `variables` into rows of `variable` and string `value`, keeping nulls."""
    return _melt(
        df,
        {
            field.name: named(field.name).cast("string")
            for field in get_fields(df, variables)
        },
        id_cols,
    )


def melt_numeric(
    df: DataFrame, variables: Sequence[str], id_cols: Sequence[str | Column] = ()
) -> DataFrame:
    """Unpivot `variables` into rows of `variable` and double `value`, dropping nulls and NaNs."""
    melted = _melt(
        df,
        {field.name: number(field.name) for field in get_fields(df, variables)},
        id_cols,
    )
    return melted.filter(col("value").isNotNull())


def add_placeholder_rows(df: DataFrame, key: str, labels: Sequence[str]) -> DataFrame:
    """Add an otherwise null row for each label, so that grouping by `key` keeps labels that have no data."""
    placeholders = df.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(labels))).alias(key)
    )
    return df.unionByName(placeholders, allowMissingColumns=True)


def explode_dimensions(
    df: DataFrame, dimensions: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Unpivot `dimensions` and an overall 'all' dimension into `dimension` and `value` rows, keeping `id_cols`."""
    melted = melt_text(df.withColumn("all", lit("all")), ["all", *dimensions], id_cols)
    return melted.withColumnRenamed("variable", "dimension")
