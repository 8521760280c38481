"""Queries that run the corpus operators on the tables in a data directory, using production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    char_length,
    col,
    crc32,
    expr,
    lit,
    octet_length,
    sha2,
    size,
)

from holdfast.llm.bpe import Tokenizer
from holdfast.llm.discriminant import QualityClassifier
from holdfast.llm.extraction import extract_main_text
from holdfast.llm.frames import utf8
from holdfast.llm.grid_join import near_duplicate_vectors
from holdfast.llm.jaccard import near_duplicate_groups
from holdfast.llm.mixing import Mixture
from holdfast.llm.quality_rules import GROUP_COLUMNS, QualityRules
from holdfast.llm.repeats import remove_repeats
from holdfast.llm.sharding import TEXT_SIZE, ShardedTable
from holdfast.llm.statistics import STATISTICS, with_statistics
from holdfast.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from holdfast.sources.inputs import read_table, create_small_df, table_path
from holdfast.sources.scratch import new_scratch_path, materialize_parquet

SHARDS = 16
TRAINING_MIX = Mixture(weights=(3, 1, 2), budget_share=1.5, max_passes=2)
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)

# DuckDB equivalent of the sizes and targets in `source_mixture`. With sources ordered by when they reach their caps,
# the words per unit of weight is the maximum that any prefix of capped sources leaves for the remaining sources.
SOURCE_TARGETS_SQL = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
), sources AS (
    SELECT
        source,
        sum(size)::BIGINT AS words,
        [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized
    GROUP BY source
), levels AS (
    SELECT (2 * sum(words) OVER unfilled - 0.5 * sum(words) OVER ()) / sum(weight) OVER unfilled AS level
    FROM sources
    WINDOW unfilled AS (ORDER BY words / weight DESC)
)
SELECT doc_id, size, words AS source_size, least(2 * words, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    return near_duplicate_groups(_read_texts(spark, data_dir), words=4, threshold=0.85)


def balanced_shards(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Reshard the document files into 16 shards of near-equal byte size and return each document's shard and slot."""
    table = ShardedTable.adopt(spark, table_path(data_dir, "documents"), SHARDS)
    balanced = table.reshard(
        table.equal_capacities(SHARDS), output_dir or new_scratch_path(spark)
    )
    return balanced.rows().select(
        "doc_id",
        expr(TEXT_SIZE).cast("long").alias("size"),
        crc32(utf8("text")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", char_length("text").cast("long").alias("n_chars")
    )


def token_digests(
    spark: SparkSession, data_dir: str, *, vocabulary: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    round_trip = Tokenizer(spark, vocabulary).round_trip(col("text"))
    return _read_texts(spark, data_dir).select(
        "doc_id",
        (octet_length(round_trip.ids) / 4).cast("long").alias("n_tokens"),
        sha2(round_trip.ids, 256).alias("ids_sha256"),
        sha2(round_trip.decoded, 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on the labels of two thirds of the documents, then score all documents."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
    stats_df = materialize_parquet(
        with_statistics(_read_texts(spark, data_dir)).drop("text")
    ).withColumn("held_out", held_out)
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    classifier = QualityClassifier.fit(
        stats_df.filter("NOT held_out").join(labels, "doc_id"), "quality"
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return classifier.score(stats_df).select("doc_id", "held_out", "score", predicted)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label embeddings with a cosine similarity of at least 0.93, and keep the first of each group."""
    return near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.93, within="label"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest rule that matches its URL."""
    rules = create_small_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    verdicts = apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the training mix samples from each document, with its source's size and target."""
    allocations = TRAINING_MIX.account(read_table(spark, data_dir, "documents"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return allocations.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the base rules and the outlier threshold for its language and source."""
    docs = read_table(spark, data_dir, "documents")
    stats_df = materialize_parquet(
        with_statistics(docs).select("doc_id", *GROUP_COLUMNS, *STATISTICS)
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return (
        QualityRules.fit(stats_df)
        .judge(stats_df)
        .select("doc_id", *count_cols, "base_failed", "kept", "distance")
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 50 bytes that also occur in an earlier document, and return per-document metrics."""
    n_removed = aggregate(
        "removed", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return remove_repeats(_read_texts(spark, data_dir), min_length=50).select(
        "doc_id",
        (octet_length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
