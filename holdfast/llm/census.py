"""Corpus-wide fingerprint counting, with lookup of the global counts for each document.

A corpus has about one fingerprint per word, too many to shuffle as rows. Instead, documents are hash-partitioned into
blocks of a few megabytes. Each block pre-aggregates its fingerprints and sends the partial counts in packets to
hash-range buckets. Each bucket sums them and returns totals only for fingerprints that occur more than once. Even for a
hot fingerprint, a bucket receives just one small entry per block.

Block and bucket assignment depends only on row content, so a retried task emits the same entries.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from holdfast.llm.packets import PacketType
from holdfast.session import get_shuffle_partitions

BLOCK_BYTES = 4 << 20
REPORTS = PacketType(tag=pa.int32(), count=pa.int32())

_MIN_BLOCK_BYTES = 512 << 10
_ROW_BYTES = 64
_TOTALS = PacketType(tag=pa.int32(), total=pa.int64())


@dataclass(frozen=True)
class Census:
    """The partitioning scheme for a fingerprint count, with equal numbers of blocks and buckets.

    A 32-bit tag identifies a fingerprint within its bucket. Tag collisions can cause overcounting but never
    undercounting, and every block sees the same count.
    """

    blocks: int

    @classmethod
    def sized_for(cls, rows: DataFrame, size: Column) -> "Census":
        """Choose a block count that bounds task memory and gives full parallelism unless blocks would be too small."""
        total_bytes = rows.agg(F.sum(size.cast("long") + _ROW_BYTES)).first()[0] or 1
        parallelism = min(
            2 * get_shuffle_partitions(rows.sparkSession),
            math.ceil(total_bytes / _MIN_BLOCK_BYTES),
        )
        return cls(max(math.ceil(total_bytes / BLOCK_BYTES), parallelism))

    def block_of(self, row_hash: Column) -> Column:
        return pmod(row_hash, lit(self.blocks)).cast("int")

    def bucket_of(self, fingerprints: np.ndarray) -> np.ndarray:
        return (fingerprints >> 32) * np.uint64(self.blocks) >> 32

    def _keys(self, fingerprints: np.ndarray) -> np.ndarray:
        return self.bucket_of(fingerprints) << 32 | fingerprints.astype(np.uint32)

    def report(self, block: int, fingerprints: np.ndarray) -> pa.Table:
        """Count a block's fingerprints and pack the partial counts by bucket."""
        keys, counts = np.unique(self._keys(fingerprints), return_counts=True)
        return REPORTS.pack(keys >> 32, block, tag=keys.astype(np.int32), count=counts)

    def answers(self, partial_counts_df: DataFrame) -> DataFrame:
        """Sum the partial counts in each bucket and pack the totals greater than one by block."""

        def sum_counts(bucket_key, packets):
            entries = REPORTS.unpack(packets)
            block, tag, count = (
                entries[name].to_numpy() for name in ("block", "tag", "count")
            )
            tag_index = np.unique(tag, return_inverse=True)[1]
            total = np.bincount(tag_index, count).astype(np.int64)[tag_index]
            repeated = total > 1
            return _TOTALS.pack(
                bucket_key[0].as_py(),
                block[repeated],
                tag=tag[repeated],
                total=total[repeated],
            )

        return partial_counts_df.groupBy("bucket").applyInArrow(
            sum_counts, _TOTALS.schema
        )

    def counts(self, packed_totals: pa.Table, fingerprints: np.ndarray) -> np.ndarray:
        """Return the corpus-wide count of each fingerprint in a block."""
        if not len(entries := _TOTALS.unpack(packed_totals)):
            return np.ones(len(fingerprints), np.int64)
        bucket, tag, total = (
            entries[name].to_numpy() for name in ("bucket", "tag", "total")
        )
        keys = bucket.astype(np.uint64) << 32 | tag.view(np.uint32)
        order = np.argsort(keys, kind="stable")
        lookup_keys = self._keys(fingerprints)
        indices = order.take(np.searchsorted(keys[order], lookup_keys), mode="clip")
        return np.where(keys[indices] == lookup_keys, total[indices], 1)
