import hashlib
import json
import os
import random
from itertools import pairwise, product
from pathlib import Path

import pyarrow as pa
import pytest

from moodmill.llm import bpe, pieces, queries
from moodmill.llm.arrays import to_list_array
from moodmill.llm.bpe_trie import MergeTable
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    create_df_with_conflicting_columns,
    make_edge_case_documents,
)
from tests.support import create_df, read_rows, collect_sorted_tuples

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 '.!=-1aeàé中😀",
    " ",
    "the",
    "'s",
    "ll",
    "<|endoftext|>",
    "<|",
]


def make_random_texts(count):
    rng = random.Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(count)]


def apply_merges_sequentially(word, merges):
    tokens = list(word)
    while candidates := [
        (merges.index(p), i) for i, p in enumerate(pairwise(tokens)) if p in merges
    ]:
        position = min(candidates)[1]
        tokens[position : position + 2] = ["".join(tokens[position : position + 2])]
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_trie_encoding_matches_sequential_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 12:
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens and len("".join(pair)) < 7:
            merges.append(pair)
            tokens.append("".join(pair))
    words = [
        "".join(letters)
        for length in range(9)
        for letters in product("ab", repeat=length)
    ]
    rng.shuffle(words)
    encodings = MergeTable(
        {token: id_ for id_, token in enumerate(tokens)}, merges
    ).encode(words)
    for word in words:
        assert [tokens[id_] for id_ in encodings[word]] == apply_merges_sequentially(
            word, merges
        )


def test_shared_prefix_is_traversed_once(monkeypatch):
    table = MergeTable({"a": 0, "b": 1, "ab": 2}, [("a", "b")])
    steps = []
    monkeypatch.setattr(
        table, "_step", lambda text: steps.append(text) or table._endings(text)
    )
    table.encode(["ab" * 50 + "a", "ab" * 50 + "b", "ab" * 50])
    assert len(steps) == 102


def test_encoding_is_unchanged_when_cache_is_full(tokenizer, monkeypatch):
    def reference_encode(texts):
        return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]

    monkeypatch.setattr(pieces, "_CACHE_BYTES", 2000)
    encoder = pieces.PieceEncoder(json.loads(tokenizer.to_str()), reference_encode)
    texts = make_random_texts(2000)
    for start in range(0, len(texts), 200):
        batch = texts[start : start + 200]
        assert to_list_array(
            *encoder.encode(pa.array(batch))
        ).to_pylist() == reference_encode(batch)


def test_edge_case_texts_match_reference_tokenizer_and_round_trip(spark, tokenizer):
    docs = [
        *make_edge_case_documents(),
        *enumerate([*make_random_texts(800), "a" * 100_001, "=" * 777]),
    ]
    docs_df = create_df_with_conflicting_columns(spark, DOCUMENTS_SCHEMA, docs)
    for result_df in bpe.decode(bpe.encode(docs_df)), bpe.encode_and_decode(docs_df):
        assert result_df.columns == [*docs_df.columns, "decoded"]
        actual = result_df.select("text", "token_ids", "decoded").toArrow().to_pylist()
        assert len(actual) == len(docs)
        for text, ids, decoded in map(dict.values, actual):
            assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids
            assert decoded == (text or "")


def test_decoding_invalid_ids_matches_reference_tokenizer(spark, tokenizer):
    rng = random.Random(1)
    id_lists = [rng.choices([*range(90, 260), 50_256, 99_999], k=8) for _ in range(200)]
    ids_df = create_df(
        spark,
        "n int, token_ids array<int>",
        [*enumerate([*id_lists, None, [None, -1, 64]])],
    )
    expected = [*tokenizer.decode_batch(id_lists, skip_special_tokens=False), "", "a"]
    assert collect_sorted_tuples(bpe.decode(ids_df).select("n", "decoded")) == list(
        enumerate(expected)
    )


def test_bpe_digests_match_reference_tokenizer(spark, small_dir, tokenizer):
    def compute_digests(row):
        ids = tokenizer.encode(row["text"], add_special_tokens=False).ids
        texts = ",".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(t.encode()).hexdigest() for t in texts),
        )

    expected = sorted(map(compute_digests, read_rows(small_dir, "documents")))
    assert collect_sorted_tuples(queries.bpe_digests(spark, small_dir)) == expected


def test_handles_empty_input_and_rejects_non_byte_level_tokenizer(spark):
    empty_df = create_df(spark, DOCUMENTS_SCHEMA, [])
    assert bpe.encode_and_decode(empty_df).collect() == []
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(
            empty_df, str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        )
