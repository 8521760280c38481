"""Helpers for building small test tables with manually verifiable results. All customer data is synthetic."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import read_arrow


def write_tables(template_dir: str, folder: Path, **tables: list[dict]) -> str:
    """Write Parquet tables using the schemas in `template_dir`. Omitted values are null, and `row_no` starts at 1."""
    for name, rows in tables.items():
        numbered_rows = [
            {"row_no": row_no, "line_no": row_no, **row}
            for row_no, row in enumerate(rows, start=1)
        ]
        pq.write_table(
            pa.Table.from_pylist(numbered_rows, read_arrow(template_dir, name).schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def make_rows(columns: str, *rows: tuple, **defaults) -> list[dict]:
    return [defaults | dict(zip(columns.split(), row, strict=True)) for row in rows]
