"""Test helpers for reading tables without Spark and comparing results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

NAN = float("nan")

TABLES = (
    "customer_data",
    "customer_csv",
    "customer_updates",
    "customer_scores",
    "holdout_scores",
    "saved_models",
    "intake_forms",
)

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def read_arrow(data_dir: str | Path, name: str) -> pa.Table:
    return pq.read_table(Path(data_dir, f"{name}.parquet"))


def _sort_key(row: Sequence) -> tuple:
    """Build a sort key with non-float values first, so floating-point error does not change the row order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.8e}" for value in row if isinstance(value, float)
    ]


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_rows_equal(
    actual: DataFrame, expected: Iterable[Sequence] | DataFrame
) -> None:
    """Assert that the rows match in any order, comparing doubles with a relative tolerance of 1e-9."""
    actual_rows = sorted(map(tuple, actual.collect()), key=_sort_key)
    expected_rows = sorted(
        map(tuple, expected.collect() if isinstance(expected, DataFrame) else expected),
        key=_sort_key,
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows in place of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _values_match(a, b) for a, b in zip(row, expected_row, strict=True)
        ), f"{row} in place of {expected_row}"


def assert_matches_sql(
    actual: DataFrame, sql: str, data_dir: str, tables: Sequence[str] = TABLES
) -> None:
    """Assert that the columns, types and rows match the result of running `sql` in DuckDB on the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in tables:
            connection.execute(
                f"CREATE TABLE {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        result = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        assert actual.dtypes == list(zip(result.columns, expected_types))
        assert_rows_equal(actual, result.fetchall())


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC by comparing every positive example with every negative example."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (
        float(np.sign(scores[labels == 1, None] - scores[None, labels == 0]).mean() + 1)
        / 2
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Return the total number of shuffle records written when the DataFrame was collected."""
    total = 0
    stack = [df._jdf.queryExecution().executedPlan().finalPhysicalPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        children = node.children()
        stack += (
            [node.plan()]
            if "QueryStage" in node.nodeName()
            else map(children.apply, range(children.size()))
        )
    return total


def write_csv_files(data_dir: str, output_dir: Path) -> str:
    """Reconstruct the source CSV files from the raw lines in the `customer_csv` table."""
    output_dir.mkdir()
    for name, file_rows in (
        read_arrow(data_dir, "customer_csv")
        .to_pandas()
        .sort_values("line_no")
        .groupby("file_name")
    ):
        (output_dir / name).write_text("".join(file_rows.line + "\n"), encoding="utf-8")
    return str(output_dir)
