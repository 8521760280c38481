"""Helpers for running this package's code in the executors' Python workers."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.llm.arrays import is_run_start
from holdfast.session import get_shuffle_partitions
from holdfast.sources import files, scratch

_LIBRARY = "holdfast"
_ARCHIVE = f"{_LIBRARY}-code.zip"
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_RESULT_ROWS = 1024


def _add_sources(
    archive: zipfile.ZipFile, source_dir: Traversable, archive_dir: str
) -> None:
    for entry in source_dir.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{archive_dir}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{archive_dir}/{entry.name}", entry.read_bytes())


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library's code to the executors once, and cap the Arrow batch size unless it is already configured.

    Spark's default batch size of 10,000 rows is far too large when each row is a whole document.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    if any(name.endswith(_ARCHIVE) for name in spark.sparkContext.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        _add_sources(archive, resources.files(_LIBRARY), _LIBRARY)
    archive_path = f"{scratch.new_scratch_path(spark)}/{_ARCHIVE}"
    files.write_bytes_atomic(spark, archive_path, buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path)


def make_table_builder(schema: str) -> Callable[[Iterable[tuple]], pa.Table]:
    """Return a function that executors can use to convert tuples to an Arrow table with the given DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_table(rows: Iterable[tuple]) -> pa.Table:
        columns = list(zip(*rows)) or [()] * len(arrow_schema)
        return pa.table(
            [
                pa.array(values, field.type)
                for values, field in zip(columns, arrow_schema)
            ],
            schema=arrow_schema,
        )

    return build_table


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    schema: str,
    output_batch_size: int = _RESULT_ROWS,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches, buffering at most `output_batch_size` result tuples per task."""
    prepare_workers(df.sparkSession)
    build_table = make_table_builder(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = iter(func(batches))
        while chunk := list(islice(results, output_batch_size)):
            yield from build_table(chunk).to_batches()

    return df.mapInArrow(process_partition, schema)


def _iter_key_runs(
    batches: Iterator[pa.RecordBatch], key_col: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        keys = batch[key_col].to_numpy()
        for start, end in pairwise([*np.flatnonzero(is_run_start(keys)), len(keys)]):
            yield keys[start], batch[start:end]


def map_groups(
    df: DataFrame,
    key_col: str,
    func: Callable[[pa.Table], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Group by `key_col` and apply `func` to each group. Keys must be non-null numbers and group sizes bounded.

    This handles many small groups better than `applyInArrow`, which sends each group to Python as a separate stream.
    The partition count is fixed because adaptive query execution would coalesce by data size rather than compute cost.
    """

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, runs in groupby(_iter_key_runs(batches, key_col), itemgetter(0)):
            yield from func(pa.Table.from_batches(map(itemgetter(1), runs)))

    sorted_df = df.repartition(
        get_shuffle_partitions(df.sparkSession), key_col
    ).sortWithinPartitions(key_col)
    return map_batches(sorted_df, process_groups, schema)
