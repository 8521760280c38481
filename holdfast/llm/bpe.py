"""Byte-level BPE encoding and decoding as column functions. Requires no shuffle and broadcasts the automaton once."""

import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from holdfast.llm.arrays import Ragged, lengths_to_offsets
from holdfast.llm.automaton import TokenAutomaton
from holdfast.llm.workers import prepare_workers

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Byte-level pre-tokenization regex, parameterised by the letter (L) and number (N) character classes.
_PRETOKENIZE_TEMPLATE = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?{L}+| ?{N}+| ?[^\s{L}{N}]+|\s+(?!\S)|\s+"
)
# Letters and numbers added after Unicode 16.0. The tokenizers library treats them as symbols.
_RECENT_UNICODE_CHARS = (
    "\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    "\U0001e6fe\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f"
)
_PRETOKENIZE_PATTERN = regex.compile(
    _PRETOKENIZE_TEMPLATE.format(L=r"\p{L}", N=r"\p{N}")
)
_PRETOKENIZE_COMPAT_PATTERN = regex.compile(
    _PRETOKENIZE_TEMPLATE.format(
        L=rf"[\p{{L}}--[{_RECENT_UNICODE_CHARS}]]",
        N=rf"[\p{{N}}--[{_RECENT_UNICODE_CHARS}]]",
    ),
    regex.V1,
)
_RECENT_UNICODE_PATTERN = re.compile(
    f"[{_RECENT_UNICODE_CHARS[0]}-{_RECENT_UNICODE_CHARS[-1]}](?<=[{_RECENT_UNICODE_CHARS}])"
)

_TOKEN_ID_DTYPE = np.dtype("<i4")


def _byte_alphabet() -> dict[int, int]:
    """Map vocabulary file code points to bytes. Non-printable bytes use code points starting at U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)).difference(printable))
    return {byte: byte for byte in printable} | dict(
        enumerate(non_printable, start=0x100)
    )


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    options += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    options += [
        token.get(flag)
        for token in config["added_tokens"]
        for flag in ("single_word", "lstrip", "rstrip")
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(options)
    ):
        raise ValueError(
            "Only plain byte-level BPE, without a normalizer, word markers or dropout, is supported"
        )


class _Codec:
    """A compiled vocabulary, cached on each worker across tasks."""

    def __init__(self, config: dict):
        _check_supported(config)
        alphabet = _byte_alphabet()
        model = config["model"]
        self.added = {token["content"]: token["id"] for token in config["added_tokens"]}
        regular_tokens = [token for token in model["vocab"] if token not in self.added]
        token_bytes = {
            token: token.translate(alphabet).encode("latin-1")
            for token in regular_tokens
        }
        vocabulary = {
            data: model["vocab"][token] for token, data in token_bytes.items()
        }
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.automaton = TokenAutomaton(
            vocabulary,
            [(token_bytes[left], token_bytes[right]) for left, right in pairs],
        )
        id_to_bytes = {id: data for data, id in vocabulary.items()}
        id_to_bytes |= {id: token.encode() for token, id in self.added.items()}
        # All unknown ids map to an extra empty entry at the end.
        self.labels = pa.array(
            [id_to_bytes.get(id, b"") for id in range(max(id_to_bytes) + 2)],
            pa.large_binary(),
        )
        self.added_paths = pa.array(
            [np.array(id, _TOKEN_ID_DTYPE).tobytes() for id in self.added.values()],
            pa.binary(),
        )
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def _split(self, text: str) -> list[str]:
        """Pre-tokenize text into words, keeping each special token as a separate word."""
        words = []
        for index, segment in enumerate(self.added_pattern.split(text)):
            pattern = (
                _PRETOKENIZE_PATTERN
                if segment.isascii() or not _RECENT_UNICODE_PATTERN.search(segment)
                else _PRETOKENIZE_COMPAT_PATTERN
            )
            words += (
                [segment] if index % 2 else pattern.findall(segment, concurrent=False)
            )
        return words

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids, running the automaton once per distinct word in the batch."""
        words_per_text = [
            pa.array(self._split((data or b"").decode(errors="replace")), pa.string())
            for data in texts.tolist()
        ]
        words = (
            pa.chunked_array(words_per_text, pa.string())
            .combine_chunks()
            .dictionary_encode()
        )
        bpe_ids = self.automaton.encode_many(
            Ragged.from_binary(words.dictionary)
        ).to_binary()
        special_ids = self.added_paths.take(
            pc.index_in(words.dictionary, pa.array(list(self.added), pa.string()))
        )
        ids = Ragged.from_binary(pc.coalesce(special_ids, bpe_ids).take(words.indices))
        return Ragged(
            ids.values,
            ids.offsets[lengths_to_offsets([len(chunk) for chunk in words_per_text])],
        ).to_binary()

    def decode(self, ids: Ragged) -> pa.Array:
        unknown_id = len(self.labels) - 1
        token_bytes = Ragged.from_binary(
            self.labels.take(np.minimum(ids.values.view(np.uint32), unknown_id))
        )
        texts = Ragged(token_bytes.values, token_bytes.offsets[ids.offsets]).to_binary()
        return pa.array(
            [data.decode(errors="replace") for data in texts.to_pylist()], pa.string()
        )


class Tokenizer:
    """A byte-level BPE tokenizer loaded from a file in the tokenizers library's JSON format.

    Output matches that library's when special tokens are neither added nor skipped. The file is read on the driver,
    from `TOKENIZER_DIR` by default. Broadcast size scales with the vocabulary, not the corpus.

    Token ids are `array<int>` or, with `packed`, one binary value of little-endian int32s, the format trainers read.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        prepare_workers(spark)
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY),
            encoding="utf-8",
        ) as file:
            self._codec = spark.sparkContext.broadcast(_Codec(json.load(file)))

    def encode(self, text: Column, *, packed: bool = False) -> Column:
        """Encode each text as token ids without truncation. Null and empty texts produce an empty sequence.

        Special tokens map to their ids, and invalid UTF-8 is replaced with U+FFFD. Rows are encoded independently,
        so duplicate rows, other columns and empty tables need no special handling.
        """
        codec = self._codec

        @arrow_udf("binary" if packed else "array<int>")
        def encode_texts(texts: pa.Array) -> pa.Array:
            packed_ids = codec.value.encode(texts)
            return (
                packed_ids
                if packed
                else Ragged.from_binary(packed_ids, _TOKEN_ID_DTYPE).to_lists()
            )

        return encode_texts(text.cast("binary"))

    def decode(self, ids: Column) -> Column:
        """Decode array or packed ids to text. Null and unknown ids are skipped; truncated characters become U+FFFD."""
        codec = self._codec

        @arrow_udf("string")
        def decode_ids(column: pa.Array) -> pa.Array:
            if pa.types.is_list(column.type):
                values, offsets = Ragged.from_lists(column, missing=-1)
                sequences = Ragged(
                    values.clip(-1, np.iinfo(_TOKEN_ID_DTYPE).max).astype(
                        _TOKEN_ID_DTYPE
                    ),
                    offsets,
                )
            else:
                sequences = Ragged.from_binary(column, _TOKEN_ID_DTYPE)
            return codec.value.decode(sequences)

        return decode_ids(ids)

    def round_trip(self, text: Column) -> Column:
        """Return a struct of packed `ids` and their `decoded` text, using one Python worker per task instead of two."""
        codec = self._codec

        @arrow_udf("ids binary, decoded string")
        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = codec.value.encode(texts)
            decoded = codec.value.decode(Ragged.from_binary(ids, _TOKEN_ID_DTYPE))
            return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

        return encode_and_decode(text.cast("binary"))
