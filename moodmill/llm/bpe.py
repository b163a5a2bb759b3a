"""Byte-level BPE encoding and decoding of whole columns, without a shuffle.

Each task collects the distinct words in about a megabyte of text and encodes the uncached ones in
a single trie traversal. The results match the ``tokenizers`` library without added special tokens,
truncation or padding. That library is used only for pre-tokenization.
"""

import json
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from tokenizers.pre_tokenizers import ByteLevel

from moodmill.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    sizes_to_offsets,
    iter_text_slices,
)
from moodmill.llm.bpe_trie import MergeTable
from moodmill.llm.pieces import (
    PieceEncoder,
    read_tokenizer,
    uses_byte_level_pretokenizer,
)
from moodmill.llm.tables import text_or_empty
from moodmill.llm.workers import prepare_workers

# In a byte-level vocabulary, printable Latin-1 bytes map to themselves and all other bytes map to
# code points starting at 256.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_NON_PRINTABLE_BYTES = sorted(set(range(256)) - _PRINTABLE_BYTES)
_BYTE_TO_SYMBOL = [
    chr(b if b in _PRINTABLE_BYTES else 256 + _NON_PRINTABLE_BYTES.index(b))
    for b in range(256)
]
_SYMBOL_TO_BYTE = {symbol: byte for byte, symbol in enumerate(_BYTE_TO_SYMBOL)}

# Latin-1 letters with an optional leading space always pre-tokenize to a single word.
_SINGLE_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")

_UNSUPPORTED_OPTIONS = (
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)

# Workers hold the merge tables as Python objects, leaving less memory for text and the word cache.
_SLICE_BYTES = 1 << 20
_CACHE_BYTES = 20 << 20


def encode(docs_df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Encode ``text`` into a ``token_ids`` column, replacing any existing column of that name.

    Null or empty text yields an empty list, and long text is never truncated. Special token
    strings map to their ids. Rows are encoded independently, so duplicate rows and null ids are
    preserved.
    """
    definition = _prepare_tokenizer(docs_df, tokenizer_path)

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _load_codec(definition).encode(batches)

    return docs_df.withColumn("token_ids", encode_udf(_valid_utf8_text()))


def decode(encoded_df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, replacing any existing column of that name.

    Special tokens are included in the output. Null lists, null ids and unknown ids decode to the
    empty string, and invalid UTF-8 is replaced with U+FFFD.
    """
    definition = _prepare_tokenizer(encoded_df, tokenizer_path)

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_load_codec(definition).decode, batches)

    return encoded_df.withColumn("decoded", decode_udf("token_ids"))


def encode_and_decode(
    docs_df: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Apply `encode` and then `decode` in a single round trip to the Python workers."""
    definition = _prepare_tokenizer(docs_df, tokenizer_path)

    @arrow_udf("token_ids array<int>, decoded string")
    def encode_decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _load_codec(definition)
        for ids in codec.encode(batches):
            yield pa.StructArray.from_arrays(
                [ids, codec.decode(ids)], ["token_ids", "decoded"]
            )

    fields = {name: col("token_ids")[name] for name in ("token_ids", "decoded")}
    return docs_df.withColumn(
        "token_ids", encode_decode_udf(_valid_utf8_text())
    ).withColumns(fields)


def _valid_utf8_text() -> Column:
    return make_valid_utf8(text_or_empty())


def _prepare_tokenizer(df: DataFrame, tokenizer_path: str | None) -> str:
    """Check that the tokenizer is supported, prepare the workers and return the tokenizer JSON."""
    tokenizer_json = read_tokenizer(tokenizer_path)
    definition = json.loads(tokenizer_json)
    model = definition["model"]
    is_plain_bpe = model["type"] == "BPE" and not any(
        map(model.get, _UNSUPPORTED_OPTIONS)
    )
    if not (
        is_plain_bpe
        and uses_byte_level_pretokenizer(definition)
        and _SYMBOL_TO_BYTE.keys() <= model["vocab"].keys()
    ):
        raise ValueError(
            "only plain byte-level BPE tokenizers without a normalizer are supported"
        )
    prepare_workers(df.sparkSession)
    return tokenizer_json


class _Codec:
    """BPE encoder and decoder, cached on each worker and reused across tasks."""

    def __init__(self, definition: dict):
        model = definition["model"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merges = MergeTable(model["vocab"], merges)
        self._special = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        self._vocabulary = model["vocab"] | self._special
        longest_first = sorted(self._special, key=len, reverse=True)
        self._find_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._splitter = ByteLevel(add_prefix_space=False)
        self._pieces = PieceEncoder(definition, self._encode_pieces, _CACHE_BYTES)

    def encode(self, batches: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
        for texts in batches:
            for row_slice in iter_text_slices(texts, _SLICE_BYTES):
                yield to_list_array(*self._pieces.encode(texts[row_slice]))

    def decode(self, id_lists: pa.Array) -> pa.StringArray:
        unknown_id = len(self._token_bytes) - 1
        ids = pc.list_flatten(id_lists).fill_null(unknown_id).to_numpy()
        ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        data, byte_offsets = flatten_bytes(self._token_bytes.take(ids))
        row_offsets = sizes_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        texts = to_binary_array(data, byte_offsets[row_offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    @cached_property
    def _token_bytes(self) -> pa.Array:
        """Lookup table from token id to bytes, with a trailing empty entry for unknown ids."""
        values = [b""] * (max(self._vocabulary.values()) + 2)
        for text, token_id in self._vocabulary.items():
            is_byte_level = _SYMBOL_TO_BYTE.keys() >= set(text)
            values[token_id] = (
                bytes(map(_SYMBOL_TO_BYTE.get, text))
                if is_byte_level
                else text.encode()
            )
        return pa.array(values, pa.large_binary())

    def _encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        pretokenized = [self._split(piece) for piece in pieces]
        words = (
            part for parts in pretokenized for part in parts if isinstance(part, str)
        )
        encodings = self._merges.encode(words) | {
            token_id: [token_id] for token_id in self._special.values()
        }
        return [
            [token_id for part in parts for token_id in encodings[part]]
            for parts in pretokenized
        ]

    def _split(self, piece: str) -> list[str | int]:
        """Pre-tokenize a piece into words (as byte-level symbols) and special token ids."""
        if not self._find_special.search(piece) and _SINGLE_WORD_PATTERN.fullmatch(
            piece
        ):
            return [piece.encode().decode("latin-1").translate(_BYTE_TO_SYMBOL)]
        parts = []
        for text in self._find_special.split(piece):
            if text in self._special:
                parts.append(self._special[text])
            else:
                parts.extend(word for word, _ in self._splitter.pre_tokenize_str(text))
        return parts


@lru_cache(maxsize=1)
def _load_codec(definition: str) -> _Codec:
    return _Codec(json.loads(definition))
