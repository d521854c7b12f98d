"""Token ids and decoded text must match the ``tokenizers`` reference implementation."""

import json
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from lendsift.llm import tokenizing
from lendsift.llm.merges import MergeTable, Trie, code_points
from lendsift.llm.tokenizing import Tokenizer
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    tokenizer_path,
    with_extra_columns,
)
from tests.support import assert_same_rows, create_dataframe, to_tuples

EDGE_CASE_FRAGMENTS = [
    *"aAbsé'.,!$ \n\t  \x1c1²ßİΣ́漢🙂<|>",
    *(
        "'s",
        "'ll",
        "  ",
        "the",
        "</w>",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    path = tokenizer_path(request.param)
    return Tokenizer.from_file(path), tokenizers.Tokenizer.from_file(path)


def reference_token_ids(reference, text):
    return reference.encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def encode_locally(tokenizer, *batches):
    arrays = (pa.array(texts, pa.string()) for texts in batches)
    encoded = tokenizing._encode_batches(arrays, tokenizer._splitter, tokenizer._merges)
    return [ids for batch in encoded for ids in batch.to_pylist()]


def merge_by_rank(word, merges):
    tokens = list(word)
    while candidates := [
        (merges.index(pair), i)
        for i, pair in enumerate(zip(tokens, tokens[1:]))
        if pair in merges
    ]:
        _, i = min(candidates)
        tokens[i : i + 2] = ["".join(tokens[i : i + 2])]
    return tokens


def test_trie_shares_nodes_for_common_prefixes():
    symbols, offsets = code_points(pa.array(["car", "cart", "cat", "dog", "dot"]))
    trie = Trie.of(symbols, np.diff(offsets))
    assert "".join(map(chr, trie.symbols)) == "carttdogt"
    assert trie.depths.tolist() == [0, 1, 2, 3, 2, 0, 1, 2, 2]
    paths = [path.tolist() for path in np.split(trie.paths, offsets[1:-1])]
    assert paths == [[0, 1, 2], [0, 1, 2, 3], [0, 1, 4], [5, 6, 7], [5, 6, 8]]


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=14))
def test_arbitrary_merge_table_matches_reference_bpe(index_pairs):
    tokens, merges = ["a", "b"], []
    for index_pair in index_pairs:
        pair = tuple(tokens[index % len(tokens)] for index in index_pair)
        if "".join(pair) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    words = ["".join(word) for n in range(1, 8) for word in product("ab", repeat=n)]
    table = MergeTable.of(
        {token: token_id for token_id, token in enumerate(tokens)}, merges
    )
    expected = {
        word: pack_token_ids([*map(tokens.index, merge_by_rank(word, merges))])
        for word in words
    }
    assert dict(zip(words, table.encode_words(pa.array(words)).to_pylist())) == expected


def test_shared_prefix_is_traversed_once(monkeypatch):
    table = MergeTable.of({"a": 0, "b": 1}, [])
    visited = []
    original_walk = MergeTable._walk

    def spy_walk(self, trie):
        for token in original_walk(self, trie):
            visited.append(token)
            yield token

    monkeypatch.setattr(MergeTable, "_walk", spy_walk)
    table.encode_words(pa.array(["a" * 50 + suffix for suffix in ("ba", "a", "b")]))
    assert len(visited) == 53


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        max_size=4,
    )
)
def test_token_ids_match_reference_for_arbitrary_text(both, texts):
    tokenizer, reference = both
    assert encode_locally(tokenizer, texts) == [
        pack_token_ids(reference_token_ids(reference, text)) for text in texts
    ]


@pytest.mark.parametrize("memory", [0, tokenizing.MAX_REMEMBERED_BYTES])
def test_segment_cache_size_does_not_affect_token_ids(both, monkeypatch, memory):
    tokenizer, reference = both
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", memory)
    texts = [generate_text(300, seed) for seed in (1, 2, 1)]
    expected = [pack_token_ids(reference_token_ids(reference, text)) for text in texts]
    assert encode_locally(tokenizer, *([text] for text in texts), []) == expected


def test_encodes_word_exceeding_16_bit_trie_depth(both):
    tokenizer, reference = both
    word = "".join(generate_text(20_000, seed=3).split())
    texts = [word, f"{word}s {word[:70_000]}"]
    assert encode_locally(tokenizer, texts) == [
        pack_token_ids(reference_token_ids(reference, text)) for text in texts
    ]


def test_encoding_and_decoding_edge_case_rows_matches_reference(spark, both):
    tokenizer, reference = both
    rows = [*EDGE_CASE_ROWS, (200, "a<|endoftext|>b <|startoftext|>")]
    docs = with_extra_columns(
        create_documents_df(spark, rows), "ids", "decoded", "segments"
    )
    result = tokenizer.decode(tokenizer.encode(docs)).select(
        "doc_id", "ids", "decoded", "segments"
    )
    expected_ids = [
        (doc_id, reference_token_ids(reference, text)) for doc_id, text in rows
    ]
    expected = [
        (
            doc_id,
            pack_token_ids(ids),
            reference.decode(ids, skip_special_tokens=False),
            "segments",
        )
        for doc_id, ids in expected_ids
    ]
    assert_same_rows(result, expected)


def test_decoding_null_unknown_and_malformed_ids_matches_reference(spark, both):
    tokenizer, reference = both
    id_sequences = [[], [70_000], [65, 2**32 - 1, 66], [127, 65]]
    df = create_dataframe(
        spark,
        [(None,), *((pack_token_ids(ids),) for ids in id_sequences)],
        "ids binary",
    )
    expected = [
        (reference.decode(ids, skip_special_tokens=False),)
        for ids in [[], *id_sequences]
    ]
    assert_same_rows(tokenizer.decode(df).select("decoded"), expected)


def test_empty_input_returns_no_rows(spark, both):
    tokenizer, _ = both
    assert (
        to_tuples(tokenizer.decode(tokenizer.encode(create_documents_df(spark, []))))
        == []
    )


def test_rejects_unsupported_tokenizer_definitions():
    definition = json.loads(Path(tokenizer_path("word_bpe_49k.json")).read_bytes())
    definition["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="plain merges"):
        Tokenizer(definition)
    with pytest.raises(ValueError, match="two earlier ones"):
        MergeTable.of({"a": 0, "aa": 1, "aaa": 2}, [("aa", "a"), ("a", "a")])
