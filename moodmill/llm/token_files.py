"""Read and write token ids as Arrow stream files of fixed-length sequences for trainers to mmap.

Documents are tokenized, terminated with an end id, concatenated and split into sequences. Each row
of a file is one sequence:

- ``input_ids``: a fixed-size list of 16-bit ids, or 32-bit ids if the vocabulary needs them;
- ``attention_mask``: a fixed-size list of bits, unset on the padding of a file's last sequence;
- ``doc_ids`` and ``doc_ends``: the ids and end offsets of documents that end in the sequence.

A document may span sequences but not files, so each task reads and writes files independently.
"""

import json
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, xxhash64, zeroifnull
from tokenizers import Tokenizer

from moodmill.llm import workers
from moodmill.llm.arrays import (
    to_binary_array,
    flatten_lists,
    to_list_array,
    sizes_to_offsets,
    iter_text_slices,
)
from moodmill.llm.pieces import PieceEncoder, read_tokenizer
from moodmill.llm.tables import store, text_or_empty, with_exclusive_prefix_sums
from moodmill.storage import folders
from moodmill.storage.runs import Run, get_latest_run, publish

_WRITTEN_FILES_SCHEMA = (
    "file string, n_documents bigint, n_tokens bigint, n_sequences bigint"
)
FILES_SCHEMA = f"{_WRITTEN_FILES_SCHEMA}, first_token bigint, first_sequence bigint"


class _Stream(NamedTuple):
    """A chunk of token ids, with the ids and end offsets of the documents that end in it."""

    ids: np.ndarray
    doc_ids: pa.Array
    ends: np.ndarray

    def followed_by(self, other: "_Stream") -> "_Stream":
        return _Stream(
            np.concatenate([self.ids, other.ids]),
            pa.concat_arrays([self.doc_ids, other.doc_ids]),
            np.concatenate([self.ends, other.ends + len(self.ids)]),
        )

    def cut(self, size: int) -> tuple["_Stream", "_Stream"]:
        doc_split = np.searchsorted(self.ends, size, side="right")
        return (
            _Stream(self.ids[:size], self.doc_ids[:doc_split], self.ends[:doc_split]),
            _Stream(
                self.ids[size:], self.doc_ids[doc_split:], self.ends[doc_split:] - size
            ),
        )


_EMPTY_STREAM = _Stream(
    np.empty(0, np.uint16), pa.array([], pa.int64()), np.empty(0, np.int64)
)


def write_token_files(
    docs: DataFrame,
    location: str,
    end_id: int,
    tokenizer_path: str | None = None,
    sequence_length: int = 2048,
    tokens_per_file: int = 1 << 28,
) -> Run:
    """Tokenize every ``text`` and publish the ids at `location`, in ascending ``doc_id`` order.

    The run contains the ``tokens`` folder and the ``files`` manifest table, which lists valid files
    with their global token and sequence offsets. Files roll over soon after `tokens_per_file`.

    Null or empty text encodes to just `end_id`, and text is never truncated. Null ids sort first.
    Rows with duplicate ids are all written, ordered by text hash. Other columns are ignored, and
    empty input produces no files.
    """
    if sequence_length < 1 or not 0 <= end_id < 1 << 31:
        raise ValueError(
            "the sequence length must be positive and the end id a token id"
        )
    spark = docs.sparkSession
    workers.prepare_workers(spark)
    definition = read_tokenizer(tokenizer_path)
    text = make_valid_utf8(text_or_empty()).alias("text")
    texts = docs.select(
        col("doc_id").cast("bigint"), "text", xxhash64("text").alias("tie")
    )
    sorted_docs = texts.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )

    with publish(spark, location) as run:
        folder = folders.as_uri(spark, run.path("tokens"))

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoder, max_token_id = _load_encoder(definition)
            id_type = np.uint16 if max(max_token_id, end_id) < 1 << 16 else np.uint32
            chunks = _encode(batches, encoder, end_id)
            for file_index, first_chunk in enumerate(chunks):
                name = workers.file_name(file_index, ".arrows")
                file_chunks = _take_until_token_limit(
                    chain([first_chunk], chunks), tokens_per_file
                )
                counts = _write_file(
                    f"{folder}/{name}", file_chunks, sequence_length, id_type
                )
                yield pa.RecordBatch.from_pylist([{"file": name, **counts}])

        manifest = store(
            sorted_docs.select("doc_id", text).mapInArrow(
                write_partition, _WRITTEN_FILES_SCHEMA
            )
        )
        offset_cols = {
            "first_token": col("n_tokens"),
            "first_sequence": col("n_sequences"),
        }
        count_cols = ("n_documents", "n_tokens", "n_sequences")
        totals = {name: zeroifnull(F.sum(name)) for name in count_cols}
        run.write_table(
            "files",
            with_exclusive_prefix_sums(manifest.rows, ["file"], **offset_cols),
            **totals,
        )
        run.summary.update(
            n_files=manifest.count, sequence_length=sequence_length, end_id=end_id
        )
    return run


def read_documents(spark: SparkSession, location: str) -> DataFrame:
    """Read the documents from the token files at `location`.

    Each row has ``doc_id``, ``start`` (the global token offset, excluding padding), ``n_tokens``,
    and ``ids`` as little-endian unsigned 32-bit integers, including the end id.
    """
    workers.prepare_workers(spark)
    run = get_latest_run(spark, location, "set of token files")
    folder = folders.as_uri(spark, run.path("tokens"))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_file(f"{folder}/{entry['file']}", entry["first_token"])

    files = run.read_table("files", FILES_SCHEMA).repartition(
        max(run.summary["n_files"], 1)
    )
    return files.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


class TokenFile:
    """Random-access reader for one file's sequences. Files on mounted storage are memory-mapped."""

    def __init__(self, uri: str):
        with workers.memory_map_file(uri) as source:
            self._batches = list(pa.ipc.open_stream(source))
        self._firsts = sizes_to_offsets(
            [len(batch) for batch in self._batches]
        ).tolist()

    def __len__(self) -> int:
        return self._firsts[-1]

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as zero-copy views."""
        index = range(len(self))[index]
        batch_index = bisect_right(self._firsts, index) - 1
        batch = self._batches[batch_index]
        row = index - self._firsts[batch_index]
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )


@lru_cache(maxsize=1)
def _load_encoder(definition: str) -> tuple[PieceEncoder, int]:
    """Return the encoder and its maximum token id, cached per worker across tasks."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_pieces(pieces: list[str]) -> list[list[int]]:
        return [
            tokenizer.encode(piece, add_special_tokens=False).ids for piece in pieces
        ]

    return PieceEncoder(json.loads(definition), encode_pieces), max(
        tokenizer.get_vocab().values()
    )


def _encode(
    batches: Iterable[pa.RecordBatch], encoder: PieceEncoder, end_id: int
) -> Iterator[_Stream]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            ids, offsets = encoder.encode(batch["text"][row_slice])
            ends = offsets[1:] + np.arange(1, len(offsets))
            yield _Stream(
                np.insert(ids, offsets[1:], end_id), batch["doc_id"][row_slice], ends
            )


def _take_until_token_limit(
    chunks: Iterator[_Stream], token_budget: int
) -> Iterator[_Stream]:
    for chunk in chunks:
        yield chunk
        token_budget -= len(chunk.ids)
        if token_budget <= 0:
            return


def _pack_sequences(stream: _Stream, length: int, id_type: type) -> pa.RecordBatch:
    ids = np.pad(stream.ids.astype(id_type), (0, -len(stream.ids) % length))
    mask = np.repeat([True, False], [len(stream.ids), len(ids) - len(stream.ids)])
    list_offsets = np.searchsorted(
        stream.ends, np.arange(0, len(ids) + 1, length), side="right"
    )
    columns = {
        "input_ids": pa.FixedSizeListArray.from_arrays(ids, length),
        "attention_mask": pa.FixedSizeListArray.from_arrays(mask, length),
        "doc_ids": to_list_array(stream.doc_ids, list_offsets),
        "doc_ends": to_list_array(
            ((stream.ends - 1) % length + 1).astype(np.int32), list_offsets
        ),
    }
    return pa.record_batch(columns)


def _write_file(
    uri: str, chunks: Iterable[_Stream], length: int, id_type: type
) -> dict[str, int]:
    schema = _pack_sequences(_EMPTY_STREAM, length, id_type).schema
    remainder = _EMPTY_STREAM
    n_documents = 0
    n_tokens = 0
    with workers.create_file(uri) as sink, pa.ipc.new_stream(sink, schema) as writer:
        for chunk in chunks:
            n_documents += len(chunk.ends)
            n_tokens += len(chunk.ids)
            pending = remainder.followed_by(chunk)
            complete_sequences, remainder = pending.cut(
                len(pending.ids) // length * length
            )
            writer.write_batch(_pack_sequences(complete_sequences, length, id_type))
        writer.write_batch(_pack_sequences(remainder, length, id_type))
    return {
        "n_documents": n_documents,
        "n_tokens": n_tokens,
        "n_sequences": -(-n_tokens // length),
    }


def _read_file(uri: str, start: int) -> Iterator[pa.RecordBatch]:
    remainder = _EMPTY_STREAM
    with workers.memory_map_file(uri) as source:
        for batch in pa.ipc.open_stream(source):
            sequences = batch["input_ids"]
            ends, list_offsets = flatten_lists(batch["doc_ends"])
            row_indices = np.repeat(np.arange(len(batch)), np.diff(list_offsets))
            ends = ends + row_indices * sequences.type.list_size
            chunk = _Stream(
                sequences.flatten().to_numpy(), batch["doc_ids"].flatten(), ends
            )
            pending = remainder.followed_by(chunk)
            offsets = np.concatenate([[0], pending.ends])
            complete_docs, remainder = pending.cut(offsets[-1])
            columns = {
                "doc_id": complete_docs.doc_ids,
                "start": start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(complete_docs.ids.astype("<u4"), offsets),
            }
            yield pa.record_batch(columns)
            start += offsets[-1]
