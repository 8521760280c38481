"""Batch many small entries into array columns when Spark's per-row overhead would exceed the size of an entry.

A packet is one row holding all entries for a document `block` and hash `bucket` pair, with a typed array per field.
Grouping by `bucket` shuffles packets to their hash bucket, and grouping by `block` shuffles them back to their block.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from holdfast.llm.arrays import is_run_start


class PacketType:
    """The field names and Arrow types for one type of packet entry."""

    def __init__(self, **fields: pa.DataType):
        self.fields = fields

    @property
    def schema(self) -> StructType:
        array_types = {name: pa.list_(dtype) for name, dtype in self.fields.items()}
        return from_arrow_schema(
            pa.schema({"bucket": pa.int32(), "block": pa.int32(), **array_types})
        )

    def pack(
        self,
        bucket: np.ndarray | int,
        block: np.ndarray | int,
        **fields: np.ndarray | pa.Array
    ) -> pa.Table:
        """Pack entries into one row per non-empty (bucket, block) pair."""
        bucket, block = (
            np.asarray(ids, np.int32) for ids in np.broadcast_arrays(bucket, block)
        )
        order = np.lexsort((block, bucket))
        starts = np.flatnonzero(
            is_run_start(bucket[order]) | is_run_start(block[order])
        )
        offsets = np.append(starts, len(order)).astype(np.int32)
        arrays = {
            name: pa.ListArray.from_arrays(
                offsets, pa.array(fields[name], dtype).take(order)
            )
            for name, dtype in self.fields.items()
        }
        return pa.table(
            {"bucket": bucket[order[starts]], "block": block[order[starts]], **arrays}
        )

    def unpack(self, packets: pa.Table) -> pa.Table:
        """Explode packets into one row per entry, in arbitrary order. Rows of other types (null arrays) are skipped."""
        lengths = (
            pc.list_value_length(packets[next(iter(self.fields))])
            .fill_null(0)
            .to_numpy()
        )
        row_idx = np.repeat(np.arange(len(packets)), lengths)
        keys = {name: packets[name].take(row_idx) for name in ("bucket", "block")}
        return pa.table(
            keys | {name: pc.list_flatten(packets[name]) for name in self.fields}
        )
