"""An exact similarity join of documents by the Jaccard index of their word shingles.

Documents are compared in size-banded tiles, first by bitmap and then by sorted shingle set. Tiling the whole corpus
would be quadratic, so tiles are generated only where a link is possible:

1. Exact duplicates are linked to their smallest id, and only that id proceeds to the next steps.
2. `Census` counts the frequency of every shingle. Two similar sets must share one of their rarest shingles (the prefix
   filter of Chaudhuri, Ganti and Kaushik, 2006), so a document whose prefix shingles are all unique is pruned.
3. Each prefix shingle's leader is its document with the lowest rarity score, and all documents with that prefix shingle
   join the leader's candidate group. Any two similar documents are both in the group of their rarest shared shingle.
   They share no rarer shingle, which bounds the size of a member's matches in that group (the positional filter of
   Xiao et al., 2008).
4. Each group is split into bands by set size, and each band into parts of bounded size. Two parts with compatible set
   sizes form a tile. Bitmaps are shuffled to the tiles first, and full sets only for rows that pass the bitmap filter.

Shingles are compared by 64-bit hashes.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log,
    min_by,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from holdfast.functions.nulls import named
from holdfast.llm import shingles
from holdfast.llm.census import REPORTS, Census
from holdfast.llm.components import with_components
from holdfast.llm.frames import (
    WORD_PATTERN,
    broadcast_if_small,
    lookup,
    utf8,
    with_aggregates,
)
from holdfast.llm.workers import map_groups, prepare_workers, make_table_builder
from holdfast.sources.scratch import materialize_parquet

SHINGLE_WORDS = 5
THRESHOLD = 0.8
PART_SHINGLES = 1 << 19

# Each row counts as at least this many shingles, which also caps the number of rows per part.
_ROW_SHINGLES = 1024
_SHINGLE_SET_SCHEMA = "id long, row long, size long, shared long, rarity double, prefix array<long>, bitmap binary, shingles binary"
_TILE_ASSIGNMENT_SCHEMA = "tile long, side int, id long, row long"
_LINK_SCHEMA = "a long, b long, similarity double"


def _find_exact_duplicates(docs: DataFrame) -> tuple[DataFrame, Census]:
    """Return the rows whose non-blank text also occurs under a smaller id, and a `Census` sized for the corpus."""
    is_valid = col("text").cast("string").rlike(WORD_PATTERN) & col("id").isNotNull()
    digest = when(is_valid, unhex(sha2("text", 256))).alias("digest")
    digests = materialize_parquet(
        docs.select("id", "row", digest, octet_length("text").alias("size"))
    )
    texts = with_aggregates(
        digests.filter("digest IS NOT NULL"), ["digest"], F.min("id").alias("original")
    )
    duplicates = texts.filter("id != original").select("id", "row", "original")
    return materialize_parquet(duplicates), Census.sized_for(digests, col("size"))


def _is_eligible(block: pa.Table, packets: pa.Table) -> np.ndarray:
    is_duplicate = pc.is_in(block["row"], packets["copy"].drop_null().combine_chunks())
    return pc.and_not(block["id"].is_valid(), is_duplicate).to_numpy()


def _build_sets(
    docs: DataFrame,
    duplicates: DataFrame,
    census: Census,
    words: int,
    threshold: Fraction,
) -> DataFrame:
    """Compute each row's shingle set size, plus the shared prefix shingles, bitmap and full set for candidate rows."""
    as_table = make_table_builder(_SHINGLE_SET_SCHEMA)

    def report_shingles(key, block, packets):
        texts = block["text"].filter(_is_eligible(block, packets))
        return census.report(key[0].as_py(), shingles.shingle_sets(texts, words).values)

    def compute_signature(hashes: np.ndarray, counts: np.ndarray) -> tuple:
        prefix_length = len(hashes) - math.ceil(threshold * len(hashes)) + 1
        n_unique = np.count_nonzero(counts == 1)
        if not len(hashes) or n_unique >= prefix_length:
            return None, None, None, None, None
        prefix = hashes[np.argsort(counts, kind="stable")[n_unique:prefix_length]].view(
            np.int64
        )
        return (
            len(hashes) - n_unique,
            np.mean(1 / counts),
            prefix,
            shingles.bitmap(hashes),
            hashes.tobytes(),
        )

    def build_block_sets(block, packets):
        sets = shingles.shingle_sets(block["text"], words)
        counts = census.counts(packets, sets.values)
        ends = np.where(
            _is_eligible(block, packets), sets.offsets[1:], sets.offsets[:-1]
        )
        rows = zip(
            block["id"].to_pylist(),
            block["row"].to_pylist(),
            sets.lengths,
            map(slice, sets.offsets, ends),
        )
        return as_table(
            (id, row, size, *compute_signature(sets.values[span], counts[span]))
            for id, row, size, span in rows
        )

    def cogroup_by_block(packets: DataFrame):
        blocks = docs.withColumn("block", census.block_of(col("row")))
        return blocks.groupBy("block").cogroup(packets.groupBy("block"))

    duplicate_keys = duplicates.select(
        census.block_of(col("row")).alias("block"), col("row").alias("copy")
    )
    counts = census.answers(
        cogroup_by_block(duplicate_keys).applyInArrow(report_shingles, REPORTS.schema)
    )
    return materialize_parquet(
        cogroup_by_block(
            counts.unionByName(duplicate_keys, allowMissingColumns=True)
        ).applyInArrow(build_block_sets, _SHINGLE_SET_SCHEMA)
    )


def _build_candidate_groups(sets: DataFrame) -> DataFrame:
    """Return the `id`, `row`, `size` and `bitmap` of each member of a candidate group, keyed by `leader`.

    `overlap` is an upper bound on the shingles a member shares with any document it must be compared to in this group.
    """
    postings = sets.select(
        "id", "row", "rarity", "shared", posexplode("prefix").alias("rarer", "shingle")
    )
    postings = postings.withColumn("overlap", col("shared") - col("rarer")).drop(
        "shared", "rarer"
    )
    postings_with_leader = with_aggregates(
        postings, ["shingle"], F.min(struct("rarity", "id"))["id"].alias("leader")
    )
    signatures = sets.filter("bitmap IS NOT NULL").select("id", "row", "size", "bitmap")
    members = postings_with_leader.groupBy("leader", "id", "row").agg(
        F.max("overlap").alias("overlap")
    )
    return materialize_parquet(members.join(signatures, ["id", "row"]))


@dataclass(frozen=True)
class _Join:
    copies: DataFrame
    sets: DataFrame
    members: DataFrame
    threshold: Fraction
    part_shingles: int

    @classmethod
    def prepare(
        cls,
        docs: DataFrame,
        id: str,
        text: str,
        words: int,
        threshold: float,
        part_shingles: int,
    ) -> "_Join":
        if words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must be above 0 and at most 1"
            )
        prepare_workers(docs.sparkSession)
        threshold_fraction = Fraction(threshold).limit_denominator(1_000_000)
        rows = docs.select(named(id).cast("long").alias("id"), utf8(text).alias("text"))
        rows = rows.withColumn("row", xxhash64("id", "text"))
        duplicates, census = _find_exact_duplicates(rows)
        sets = _build_sets(rows, duplicates, census, words, threshold_fraction)
        duplicate_links = duplicates.select(
            col("original").alias("a"),
            col("id").alias("b"),
            lit(1.0).alias("similarity"),
        )
        return cls(
            duplicate_links,
            sets,
            _build_candidate_groups(sets),
            threshold_fraction,
            part_shingles,
        )

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Return one row per member and tile. Two members are paired only if at least one is `probing`.

        A member's `reach` is the largest set size it can match given its overlap. Two members that both have a reach
        below their own size cannot match, so variants of one text that differ too much are never paired.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        band = floor(log(max(denominator / numerator, 1.1), "size")).alias("band")
        members = members.withColumn(
            "reach", expr(f"overlap * {numerator + denominator} div {numerator} - size")
        )
        members = members.withColumn(
            "cell", struct("probing", band, expr("reach < size").alias("falls_short"))
        )
        cells = members.groupBy("leader", "cell").agg(
            ceil(
                F.sum(greatest("size", lit(_ROW_SHINGLES))) / self.part_shingles
            ).alias("parts"),
            count("*").alias("rows"),
            F.min("size").alias("smallest"),
            F.max("reach").alias("reach"),
        )
        # These lists stay small: a group has at most four cells per band, and bands are on a logarithmic scale.
        layouts = cells.groupBy("leader").agg(
            collect_list(struct(*cells.columns[1:])).alias("cells")
        )
        cell = col("cell")

        def is_candidate_cell(other: Column) -> Column:
            is_size_compatible = (other.reach >= col("size")) & (
                col("reach") >= other.smallest
            )
            should_compare = (cell.probing | other.cell.probing) & ~(
                cell.falls_short & other.cell.falls_short
            )
            return (
                is_size_compatible
                & should_compare
                & ((other.cell != cell) | (other.rows > 1))
            )

        n_parts = F.filter("cells", lambda other: other.cell == cell)[0].parts
        member_part = col("own")
        other_part = struct(col("other.cell"), "part")
        side = (
            when(member_part < other_part, shingles.LEFT)
            .when(member_part > other_part, shingles.RIGHT)
            .otherwise(shingles.BOTH)
        )
        tile = xxhash64(
            "leader", least(member_part, other_part), greatest(member_part, other_part)
        )
        return (
            lookup(members, layouts, ["leader"])
            .withColumn(
                "own", struct("cell", pmod(xxhash64("row"), n_parts).alias("part"))
            )
            .withColumn("other", explode(F.filter("cells", is_candidate_cell)))
            .withColumn("part", explode(sequence(lit(0), col("other.parts") - 1)))
            .select(
                tile.alias("tile"), side.alias("side"), "id", "row", "size", "bitmap"
            )
        )

    def links(
        self, members: DataFrame, is_probing: Column, spanning: bool
    ) -> DataFrame:
        """Find the links within candidate groups where at least one endpoint satisfies `is_probing`."""
        threshold = self.threshold

        def filter_by_bitmap(tile: pa.Table):
            is_candidate = np.zeros(len(tile), bool)
            for row, candidates in shingles.find_candidates(tile, threshold):
                is_candidate[row] = is_candidate[candidates] = True
            return zip(
                *(
                    tile[name].to_numpy()[is_candidate]
                    for name in ("tile", "side", "id", "row")
                )
            )

        assignments = map_groups(
            self._tiles(members.withColumn("probing", is_probing)),
            "tile",
            filter_by_bitmap,
            _TILE_ASSIGNMENT_SCHEMA,
        )
        sets = self.sets.filter("bitmap IS NOT NULL").select(
            "id", "row", "size", "bitmap", "shingles"
        )
        candidate_sets = assignments.join(sets, ["id", "row"])
        return map_groups(
            candidate_sets,
            "tile",
            lambda tile: shingles.verified_links(tile, threshold, spanning),
            _LINK_SCHEMA,
        )


def similar_pairs(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    *,
    id: str = "doc_id",
    text: str = "text",
    part_shingles: int = PART_SHINGLES,
) -> DataFrame:
    """Return all links between distinct texts as ids `a` < `b` with their `similarity`, plus one per exact duplicate.

    Each text is represented by its smallest id, and its exact duplicates are linked only to that id. A large group of
    near duplicates has quadratically many links; `near_duplicate_groups` finds the groups without enumerating them.
    See that function for shingling rules and edge cases.
    """
    join = _Join.prepare(docs, id, text, words, threshold, part_shingles)
    links = (
        join.links(join.members, lit(True), spanning=False)
        .unionByName(join.copies)
        .filter("a != b")
    )
    pairs = links.groupBy(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return pairs.agg(F.max("similarity").alias("similarity"))


def near_duplicate_groups(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    *,
    id: str = "doc_id",
    text: str = "text",
    part_shingles: int = PART_SHINGLES,
) -> DataFrame:
    """Return each row's id, `n_shingles` and `component_id` (the smallest id in its connected component).

    A text's shingles are its distinct n-grams of `words` words, after splitting on ASCII whitespace and lowercasing
    A to Z. A shorter text is a single shingle. Two documents are linked if their Jaccard index is at least `threshold`.

    Members of a candidate group are first compared with its leader. Those that match are already connected and need no
    pairwise comparison, so a group of near duplicates of one text takes linear time. `part_shingles` only limits memory
    per tile.

    A null, empty or blank text has no shingles and no links. A row with a null id has no links and a null component.
    Rows with the same id keep their own `n_shingles` and share their links. Texts are never truncated, other columns
    are ignored, and empty input produces empty output.
    """
    join = _Join.prepare(docs, id, text, words, threshold, part_shingles)
    # Skip the positional filter: every link to a leader saves work later, even one that another group would find.
    unbounded_members = join.members.withColumn("overlap", col("size"))
    leader_links = materialize_parquet(
        join.links(unbounded_members, col("id") == col("leader"), spanning=True)
    )
    symmetric_links = (
        leader_links.select("a", "b").union(leader_links.select("b", "a")).distinct()
    )
    linked_to_leader = symmetric_links.toDF("leader", "id").withColumn(
        "settled", lit(True)
    )
    non_leaders = join.members.filter("id != leader").join(
        linked_to_leader, ["leader", "id"], "left"
    )
    edges = (
        join.links(non_leaders, isnull("settled"), spanning=True)
        .union(leader_links)
        .union(join.copies)
    )
    return with_components(join.sets.select("id", "size"), edges).toDF(
        id, "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    *,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each group found by `near_duplicate_groups`.

    Ties on id are broken by the smallest text. Rows with a null id belong to no group and are all kept.
    """
    groups = near_duplicate_groups(docs, words, threshold, id=id, text=text).toDF(
        "id", "size", "component_id"
    )
    id_counts = (
        groups.filter("id IS NOT NULL")
        .groupBy("id", expr("id = component_id").alias("is_first"))
        .count()
    )
    duplicate_ids = materialize_parquet(
        id_counts.filter("NOT is_first OR count > 1").drop("count")
    )
    rows = docs.select(
        named(id).alias("id"),
        utf8(text).alias("text"),
        struct(*map(named, docs.columns)).alias("row"),
    )
    deduplicated = rows.join(
        broadcast_if_small(duplicate_ids), "id", "left_anti"
    ).select("row")
    if not (tied_ids := duplicate_ids.filter("is_first")).isEmpty():
        tied_rows = rows.join(broadcast_if_small(tied_ids), "id", "left_semi")
        deduplicated = deduplicated.union(
            tied_rows.groupBy("id").agg(min_by("row", "text")).drop("id")
        )
    return deduplicated.select("row.*")
