"""Test the token automaton against reference BPE merging, and the tokenizer against Hugging Face `tokenizers`."""

import hashlib
import os
import random
import struct
from itertools import product

import pyarrow as pa
import pytest
import regex
import tokenizers
from pyspark.sql.functions import col, lit

from holdfast.llm.arrays import Ragged
from holdfast.llm.automaton import TokenAutomaton
from holdfast.llm.bpe import DEFAULT_VOCABULARY, Tokenizer
from holdfast.llm.queries import token_digests
from tests.llm.corpus import documents, random_prose
from tests.support import assert_rows_equal, get_physical_plan, read_arrow


def get_vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(get_vocabulary_path(DEFAULT_VOCABULARY))


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer(spark)


def merge_by_rank(word: bytes, merges) -> list[bytes]:
    tokens = [bytes([byte]) for byte in word]
    for pair in merges:
        for index in range(len(tokens) - 1):
            if tuple(tokens[index : index + 2]) == pair:
                tokens[index : index + 2] = [b"".join(pair)]
    return tokens


@pytest.mark.parametrize("seed", range(25))
def test_automaton_matches_reference_bpe(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 12:
        pair = rng.choice(tokens), rng.choice(tokens)
        if len(token := b"".join(pair)) <= 5 and token not in tokens:
            tokens.append(token)
            merges.append(pair)
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(
            [bytes([byte]) for byte in range(256)] + tokens[2:]
        )
    }
    automaton = TokenAutomaton(vocabulary, merges)
    words = [bytes(letters) for n in range(10) for letters in product(b"ab", repeat=n)]
    words += [bytes(rng.choices(b"ab", k=n)) for n in range(50, 80)]
    expected_ids = [
        [vocabulary[part] for part in merge_by_rank(word, merges)] for word in words
    ]
    assert list(map(automaton.encode, words)) == expected_ids
    assert (
        automaton.encode_many(Ragged.from_binary(pa.array(words)))
        .to_lists()
        .to_pylist()
        == expected_ids
    )
    for sequence in product(
        [token for token in tokens if merge_by_rank(token, merges) == [token]], repeat=3
    ):
        is_canonical = merge_by_rank(b"".join(sequence), merges) == list(sequence)
        assert (
            automaton.accepts([vocabulary[part] for part in sequence]) == is_canonical
        )


def test_edge_case_texts_match_reference_encoding_and_round_trip(
    spark, tokenizer, library
):
    rng = random.Random(0)
    fragments = [
        *" \t\n\r\x0b\x1c\x85\xa0\u2028\u3000\0'''sStdm1\u0663\xbd.-\u0301\u4e2d\U0001f600",
        "  ",
        "re",
        "ve",
        "ll",
        "l",
    ]
    fragments += ["<|endoftext|>", "<|endoftext"]
    assigned_chars = regex.findall(
        r"[^\p{Cn}\p{Co}\p{Cs}]", "".join(map(chr, range(0x110000)))
    )
    texts = [
        None,
        "",
        " ",
        "same",
        "same",
        "a" * 30_001,
        " " * 999,
        "!" * 500,
        random_prose(rng, 100_000),
    ]
    texts += ["".join(f"{character}'s1" for character in assigned_chars)]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(5000)
    ]
    encoded_df = documents(spark, list(enumerate(texts))).withColumn(
        "ids", tokenizer.encode(col("text"))
    )
    rows = (
        encoded_df.withColumn("decoded", tokenizer.decode(col("ids")))
        .toArrow()
        .to_pylist()
    )
    assert len(rows) == len(texts)
    for row in rows:
        assert (
            row["ids"]
            == library.encode(row["text"] or "", add_special_tokens=False).ids
        )
        assert row["decoded"] == (row["text"] or "")


def test_decoding_arbitrary_ids_matches_reference(spark, tokenizer, library):
    rng = random.Random(1)
    sequences = [
        [],
        [60_000, 50_256],
        *[rng.choices([*range(256), 8582, 50_256], k=6) for _ in range(500)],
    ]
    ids_df = spark.createDataFrame(
        [(None,), ([None, -1, 64],), *zip(sequences)], "ids array<long>"
    )
    expected = [
        "",
        "a",
        *[
            library.decode(sequence, skip_special_tokens=False)
            for sequence in sequences
        ],
    ]
    assert [
        row[0] for row in ids_df.select(tokenizer.decode(col("ids"))).collect()
    ] == expected


def test_handles_empty_table_and_invalid_utf8(spark, tokenizer):
    assert documents(spark, []).select(tokenizer.encode(col("text"))).collect() == []
    invalid_utf8 = lit(b"a\xffb").cast("string")
    assert (
        spark.range(1)
        .select(tokenizer.decode(tokenizer.encode(invalid_utf8, packed=True)))
        .first()[0]
        == "a\ufffdb"
    )


def test_rejects_non_byte_level_vocabulary(spark):
    with pytest.raises(ValueError, match="byte-level"):
        Tokenizer(spark, get_vocabulary_path("word_bpe_49k.json"))


def test_token_digests_matches_reference_and_encodes_once_without_shuffle(
    spark, tiny_tables, library
):
    expected = []
    for row in read_arrow(tiny_tables, "documents").to_pylist():
        ids = library.encode(row["text"], add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *[hashlib.sha256(payload).hexdigest() for payload in payloads],
            )
        )
    result_df = token_digests(spark, tiny_tables)
    assert (
        get_physical_plan(result_df).count("encode_and_decode"),
        get_physical_plan(result_df).count("Exchange"),
    ) == (1, 0)
    assert_rows_equal(result_df, expected)
