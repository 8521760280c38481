"""Convert raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage consumes the previous stage's output. All but the last preserve the columns of the documents table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    char_length,
    col,
    isnotnull,
    octet_length,
    size,
    struct,
    when,
)

from holdfast.functions.nulls import named
from holdfast.llm.bpe import Tokenizer
from holdfast.llm.jaccard import drop_near_duplicates
from holdfast.llm.quality_rules import keep_quality_documents
from holdfast.llm.queries import TRAINING_MIX
from holdfast.llm.repeats import remove_repeats
from holdfast.sources.inputs import read_table
from holdfast.sources.scratch import materialize_parquet


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return keep_quality_documents(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (five-word shingle Jaccard similarity >= 0.8), keeping the lowest ID in each group."""
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of at least 50 bytes that occur in an earlier document, and drop documents this leaves empty.

    Documents with no duplicate passages pass through unchanged, even if their text is null or empty.
    """
    metadata = struct(*map(named, docs.drop("text").columns)).alias("rest")
    input_df = docs.select(
        "doc_id", "text", isnotnull("text").alias("has_text"), metadata
    )
    deduped_df = remove_repeats(input_df, min_length=50, whole_characters=True)
    is_unchanged = size("removed") == 0
    text = when(col("has_text"), col("kept").cast("string"))
    overrides = {
        "text": text,
        "n_chars": when(is_unchanged, col("rest.n_chars")).otherwise(char_length(text)),
    }
    columns = [
        overrides.get(name, col("rest")[name]).alias(name) for name in docs.columns
    ]
    return deduped_df.filter(is_unchanged | (octet_length("kept") > 0)).select(*columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the training mix."""
    return TRAINING_MIX.apply(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`. Null or empty text produces no tokens."""
    encoded_df = docs.withColumn("token_ids", Tokenizer(spark).encode(col("text")))
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long")).drop(
        "text"
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", keep_one_per_group),
    ("repeated_passages", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_parquet(stage(spark, docs, sf_dir))
    return docs
