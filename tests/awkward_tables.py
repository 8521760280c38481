"""Dirty and empty variants of the supplied tables. All data quality issues are synthetic."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import NAN, TABLES, read_arrow

_HOT_ID = "000000000-HOT"
# The last two strings sort in opposite orders by code point and by UTF-16 code unit.
_EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "nan",
    "NaN",
    "N/A",
    "Unknown",
    "-99",
    "all",
    "All",
    'a "b", c\\',
    "～",
    "\U0001f600",
]
_EDGE_CASE_INTEGERS = [None, -99, 0, 1, 2, 6, 12, 18, 20, 24, 35, 50]
_EDGE_CASE_AMOUNTS = [None, NAN, -99.0, -2.5, -0.0, 0.0, 20.0, 50.0, 100.0, 1e9]
_EDGE_CASE_SCORES = [
    None,
    NAN,
    -0.0,
    0.0,
    0.1,
    0.255,
    0.2549,
    0.3,
    0.5,
    0.6,
    0.7,
    0.8999999999999999,
    1.0,
    1e-300,
]
_EDGE_CASE_CSV_FIELDS = [
    *(
        "",
        '""',
        '"a,b"',
        '"say ""hi"""',
        '"',
        'a"b',
        '"a"b',
        ' "a"',
        "\\",
        '"\\"',
        '","',
        "NA",
        "null",
        " ",
    ),
    *(
        "2147483647",
        "2147483648",
        "-2147483648",
        "007",
        "-0",
        "+1",
        " 1",
        "1.",
        ".5",
        "1e3",
        "41.0",
        '"12"',
        "٣",
    ),
]
_NON_NULLABLE_COLUMNS = ("row_no", "update_id", "changed_at", "model_name")


def _get_edge_case_values(field: pa.Field) -> list:
    if pa.types.is_floating(field.type):
        return _EDGE_CASE_SCORES if "score" in field.name else _EDGE_CASE_AMOUNTS
    if pa.types.is_integer(field.type):
        return _EDGE_CASE_INTEGERS
    return [None] if pa.types.is_boolean(field.type) else _EDGE_CASE_STRINGS


def _corrupt_cells(table: pa.Table, rng: random.Random) -> list[dict]:
    rows = table.to_pylist()
    for field in table.schema:
        if field.name not in _NON_NULLABLE_COLUMNS:
            for row in rng.sample(rows, len(rows) // 10):
                row[field.name] = rng.choice(_get_edge_case_values(field))
    return rows


def _corrupt_lines(table: pa.Table, rng: random.Random) -> list[dict]:
    rows = table.to_pylist()
    unquoted_rows = [
        row for row in rows if row["line"].count(",") == 31 and '"' not in row["line"]
    ]
    for field_index in (0, 2, 23, 31):
        for value in _EDGE_CASE_CSV_FIELDS:
            fields = rng.choice(unquoted_rows)["line"].split(",")
            fields[field_index] = value
            rows.append(
                {"file_name": f"spoiled_{len(rows) % 30}.csv", "line": ",".join(fields)}
            )
    rows += [
        {"file_name": "blank.csv", "line": line}
        for line in ("", "Customer_ID,", " ", "," * 31, "," * 32)
    ]
    return [{**row, "line_no": 2 * index} for index, row in enumerate(rows)]


def _corrupt_table(name: str, table: pa.Table, rng: random.Random) -> list[dict]:
    if name == "saved_models":
        return table.to_pylist()
    if name == "customer_csv":
        return _corrupt_lines(table, rng)
    rows = _corrupt_cells(table, rng)
    for row in rng.sample(rows, len(rows) // 3 if name != "customer_scores" else 3):
        row["customer_id"] = _HOT_ID
    if name == "customer_data":
        rows = [
            {
                **row,
                "total_refunds": None,
                "total_extra_data_charges": 0.1,
                "married": None,
            }
            for row in rows
        ]
    if name == "customer_updates":
        for row in rng.sample(rows, len(rows) // 3):
            row["changed_at"] = datetime(2025, 3, 31, 23, 59, 59, 999_999)
        rows = list({row["update_id"]: row for row in rows}.values())
        rows += rng.choices(rows, k=50)
    if name == "holdout_scores":
        for model, flags in {
            "all_churn": [1],
            "all_stay": [0],
            "imprecise": [0, 0, 1],
            "unusable": [None],
        }.items():
            rows += [
                {"model_name": model, "churn_flag": flag, "score": score}
                for flag in flags
                for score in _EDGE_CASE_SCORES
            ]
    return rows


def write_dirty_tables(source_dir: str, output_dir: Path) -> str:
    """Write shuffled tables with edge-case values in 10% of cells and a hot key on a third of the customer rows."""
    rng = random.Random(1)
    for name in TABLES:
        table = read_arrow(source_dir, name)
        rows = _corrupt_table(name, table, rng)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_empty_tables(source_dir: str, output_dir: Path) -> str:
    """Write an empty copy of each table, except `saved_models`, which keeps its rows."""
    for name in TABLES:
        table = read_arrow(source_dir, name)
        pq.write_table(
            table if name == "saved_models" else table.schema.empty_table(),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
