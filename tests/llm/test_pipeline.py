"""Test the pipeline stages on synthetic cases, feeding each stage the output of the previous one."""

import os
import random
from collections import Counter

import pytest
import tokenizers
from pyspark.sql.functions import count, lit

import corpus_pipeline
from holdfast.llm.bpe import DEFAULT_VOCABULARY
from holdfast.llm.frames import with_aggregates
from holdfast.sources.inputs import create_small_df
from holdfast.sources.scratch import materialize_parquet
from tests.llm.corpus import apply_random_edits, random_prose
from tests.support import get_physical_plan

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_affects_only_the_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    texts = {id: random_prose(rng, rng.randint(150, 300)) for id in range(60)}
    passage = texts[2][100:600]
    texts |= {
        100: texts[0],
        101: apply_random_edits(rng, texts[1], 2),
        102: f"{random_prose(rng, 100)} ({passage}) {random_prose(rng, 100)}",
    }
    texts |= {
        200: None,
        201: "spam " * 80,
        202: random_prose(rng, 200).upper().replace(" ", "!! "),
    }
    docs = create_small_df(
        spark,
        [
            (id, text, "en", "abc"[id % 3], text and len(text))
            for id, text in texts.items()
        ],
        SCHEMA,
    )
    results = []
    for stage in STAGES.values():
        assert docs.dtypes == create_small_df(spark, [], SCHEMA).dtypes
        docs = materialize_parquet(stage(spark, docs, str(tmp_path)))
        results.append(docs.collect())
    filtered, deduplicated, without_repeats, mixed, encoded = results

    assert sorted(row.doc_id for row in filtered) == [*range(60), 100, 101, 102]
    assert sorted(row.doc_id for row in deduplicated) == [*range(60), 102]
    texts[102] = texts[102].replace(passage, "")
    expected = [(id, texts[id], len(texts[id])) for id in [*range(60), 102]]
    assert (
        sorted((row.doc_id, row.text, row.n_chars) for row in without_repeats)
        == expected
    )
    copy_counts = Counter(row.doc_id for row in mixed)
    assert set(mixed) < set(without_repeats) and set(copy_counts.values()) == {1, 2}
    sampled_words, available_words = (
        sum(len(row.text.split()) for row in rows) for rows in (mixed, without_repeats)
    )
    assert sampled_words == pytest.approx(1.5 * available_words, rel=0.03)
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    assert Counter(row.doc_id for row in encoded) == copy_counts
    assert all(
        row.token_ids == reference_tokenizer.encode(texts[row.doc_id]).ids
        for row in encoded
    )


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_rules", [3, 3, 4, None]),
        ("near_duplicates", [1, 2, 3, 4, None]),
        ("repeated_passages", [1, 2, 3, 3, 4]),
        ("source_mixing", [3, 3, 3, 3, 4, None, None]),
        ("bpe_encoding", [1, 2, 3, 3, 4, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_column_name_collisions(spark, name, ids):
    rng = random.Random(1)
    text = random_prose(rng, 100)
    rows = [
        (id, doc_text, None, None, None)
        for id, doc_text in [(1, None), (2, ""), (3, text), (3, text), (None, text)]
    ]
    extra_columns = [
        "id",
        "row",
        "rest",
        "kept",
        "removed",
        "size",
        "copies",
        "has_text",
    ]
    docs = create_small_df(
        spark, [*rows, (4, random_prose(rng, 50_000), "en", "long", 0)], SCHEMA
    )
    actual = STAGES[name](
        spark, docs.withColumns(dict.fromkeys(extra_columns, lit("mine"))), ""
    ).collect()
    assert Counter(row.doc_id for row in actual) == Counter(ids)
    assert {row[column] for row in actual for column in extra_columns} == {"mine"}


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    create_small_df(spark, [], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        corpus_pipeline.run(spark, str(tmp_path))
        .select("doc_id", "token_ids")
        .collect()
        == []
    )


def test_group_aggregates_use_skew_join_for_hot_key(large_table_session):
    df = large_table_session.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, null, id) AS key", "id"
    )
    actual = with_aggregates(df, ["key"], count("*").alias("n"))
    assert Counter(row.n for row in actual.collect()) == {1: 20_000, 10_000: 10_000}
    assert "skew=true" in get_physical_plan(actual)
