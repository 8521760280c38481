"""Helpers for small synthetic test corpora of random words, with deliberate duplicates and near-duplicates."""

import random
import re
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession

from holdfast.sources.inputs import create_small_df

_SYLLABLES = (
    "an",
    "ber",
    "ci",
    "do",
    "el",
    "fü",
    "ga",
    "hé",
    "in",
    "jo",
    "ka",
    "lu",
    "mi",
    "ño",
    "or",
    "pa",
    "ré",
    "st",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def random_prose(rng: random.Random, n_words: int) -> str:
    """Generate text from random words, with a few sentences per line."""
    text, is_sentence_start = "", True
    for word in random_words(rng, n_words):
        text += word.capitalize() if is_sentence_start else word
        is_sentence_start = rng.random() < 0.1
        text += rng.choice([". ", ". ", ".\n"]) if is_sentence_start else " "
    return text.strip()


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for word in random_words(rng, n_edits):
        words[rng.randrange(len(words))] = word
    return " ".join(words)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_small_df(spark, rows, "doc_id long, text string")


def find_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    components: dict[int, set[int]] = {}
    for src, dst in edges:
        if dst not in components.get(src, ()):
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def run_duckdb_query(query: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return connection.sql(query).fetchall()
