"""Cache tokenization so that each distinct word is encoded once rather than per occurrence.

A byte-level tokenizer pre-tokenizes text into words, and no token crosses a word boundary. Some
byte pairs are a word boundary in every context. Splitting at those pairs yields pieces, mostly
single words, whose concatenated encodings exactly match the encoding of the full text.
"""

import os
import string
from collections.abc import Callable, Sequence
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from moodmill.llm.arrays import to_binary_array, flatten_bytes, sizes_to_offsets

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_CACHE_BYTES = 48 << 20
_PIECE_BATCH_SIZE = 5000

# Unicode has no whitespace characters above this code point.
_MAX_WHITESPACE_CODE_POINT = 0x3000


def read_tokenizer(path: str | None) -> str:
    """Read the tokenizer JSON at `path`, or the default one in ``TOKENIZER_DIR`` if unset."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


def uses_byte_level_pretokenizer(config: dict) -> bool:
    """Return whether a tokenizer uses standard byte-level pre-tokenization on unmodified text."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    context_flags = ("single_word", "lstrip", "rstrip")
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["model"].get("dropout")
        and not any(
            token[flag] for token in config["added_tokens"] for flag in context_flags
        )
    )


def _boundaries(config: dict) -> np.ndarray:
    """Build a lookup table marking the byte pairs that are guaranteed word boundaries."""
    is_boundary = np.zeros((256, 256), bool)
    if uses_byte_level_pretokenizer(config):
        whitespace_chars = filter(
            str.isspace, map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1))
        )
        is_boundary[:, list(string.whitespace.encode())] = True
        is_boundary[[char.encode()[-1] for char in whitespace_chars]] = False
        is_boundary[
            np.ix_(
                list(string.ascii_letters.encode()), list(string.punctuation.encode())
            )
        ] = True
        for token in config["added_tokens"]:
            for pair in pairwise(token["content"].encode()):
                is_boundary[pair] = False
    return is_boundary.ravel()


class PieceEncoder:
    """Encodes batches of texts, calling `encode_pieces` only for cache misses.

    `encode_pieces` receives sorted pieces and returns their token ids. If the tokenizer does not
    use standard byte-level pre-tokenization, it receives whole texts instead. Half of the cache is
    evicted whenever its size exceeds `cache_bytes`.
    """

    def __init__(
        self,
        config: dict,
        encode_pieces: Callable[[list[str]], list[Sequence[int]]],
        cache_bytes: int = _CACHE_BYTES,
    ):
        self._boundaries = _boundaries(config)
        self._encode_pieces = encode_pieces
        self._cache_bytes = cache_bytes
        self._pieces = self._encodings = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and each text's offset into them."""
        content, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-1] = self._boundaries[
            content[:-1].astype(np.uint16) << 8 | content[1:]
        ]
        is_boundary[offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = to_binary_array(content, piece_offsets).dictionary_encode()
        id_bytes, byte_offsets = flatten_bytes(
            self._look_up(pieces.dictionary).take(pieces.indices)
        )
        return (
            id_bytes.view(np.int32),
            byte_offsets[np.searchsorted(piece_offsets, offsets)] // 4,
        )

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        while self._pieces.nbytes + self._encodings.nbytes > self._cache_bytes:
            # Evict the newer half, since frequent pieces tend to be cached early.
            half = len(self._pieces) // 2
            self._pieces, self._encodings = self._pieces[:half], self._encodings[:half]
        input_indices = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        cache_indices = np.full(len(pieces), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        misses = misses[pc.sort_indices(pieces.take(misses)).to_numpy()]
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        self._add(pieces.take(misses))
        return self._encodings.take(cache_indices)

    def _add(self, pieces: pa.Array) -> None:
        encodings = [self._encodings]
        for start in range(0, len(pieces), _PIECE_BATCH_SIZE):
            batch = pieces[start : start + _PIECE_BATCH_SIZE].cast(pa.string())
            ids_per_piece = self._encode_pieces(
                batch.to_numpy(zero_copy_only=False).tolist()
            )
            token_ids = np.fromiter(chain.from_iterable(ids_per_piece), np.int32)
            encodings.append(
                to_binary_array(
                    token_ids, sizes_to_offsets(list(map(len, ids_per_piece)))
                )
            )
        self._pieces = pa.concat_arrays([self._pieces, pieces])
        self._encodings = pa.concat_arrays(encodings)
