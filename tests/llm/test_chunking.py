import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lendsift.llm import chunking
from lendsift.llm.chunking import (
    HASH_SPAN,
    MIN_RUN,
    WINDOW,
    chunk_bounds,
    drop_repeated_passages,
    gear_hashes,
    remove_repeated_passages,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.support import assert_same_rows, to_tuples

PASSAGE = generate_text(55, seed=1000)


def split_into_chunks(text):
    data = text.encode()
    return [data[start:end] for start, end in pairwise(chunk_bounds(data))]


def deduplicate_sequentially(texts):
    """Reference implementation: deduplicate passages sequentially using a set of seen chunks."""
    seen = set()
    for data in map(str.encode, texts):
        output, run = b"", b""
        for start, end in pairwise(chunk_bounds(data)):
            chunk_key = data[max(start - HASH_SPAN, 0) : start], data[start:end]
            if chunk_key in seen:
                run += data[start:end]
            else:
                output = output + (run if len(run) < MIN_RUN else b"") + data[start:end]
                run = b""
            seen.add(chunk_key)
        yield (output + (run if len(run) < MIN_RUN else b"")).decode()


def test_gear_hashes_match_bytewise_rolling_hash():
    data = generate_text(50, seed=1).encode()
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = ((rolling_hash << 1) + int(chunking._GEAR_TABLE[byte])) % 2**16
        expected.append(rolling_hash)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


def test_insertion_changes_only_nearby_chunks():
    text = generate_text(2000, seed=2)
    before = split_into_chunks(text)
    after = split_into_chunks(f"{text[:5000]} inserted words {text[5000:]}")
    changed_chunks = Counter(before) - Counter(after)
    assert sum(map(len, changed_chunks.elements())) <= 2 * WINDOW + HASH_SPAN
    assert len(set(map(len, before))) > 20


def test_chunk_boundaries_follow_whitespace_and_never_split_characters():
    assert all(
        chunk[-1:].isspace()
        for chunk in split_into_chunks(generate_text(500, seed=3))[:-1]
    )
    cjk_text = "".join(map(chr, random.Random(4).choices(range(0x4E00, 0x5000), k=500)))
    assert "".join(chunk.decode() for chunk in split_into_chunks(cjk_text)) == cjk_text
    assert len(split_into_chunks(cjk_text)) > 30


@pytest.mark.parametrize(
    "unit", ["-", "ha ", "漢", "Buy it now. ", "one line that comes again\n"]
)
def test_periodic_text_splits_into_identical_chunks_within_size_bounds(unit):
    text = unit * 2000
    ((chunk, count),) = Counter(split_into_chunks(text)).most_common(1)
    assert HASH_SPAN <= len(chunk) <= WINDOW
    assert count * len(chunk) >= len(text.encode()) - 2 * WINDOW - HASH_SPAN


def test_removes_periodic_passage_at_any_offset(spark):
    texts = [
        f"{generate_text(40, n)} {'la di da ' * 40}{generate_text(40, 500 + n)}"
        for n in range(20)
    ]
    for doc_id, text, _ in to_tuples(
        remove_repeated_passages(create_documents_df(spark, enumerate(texts)))
    ):
        assert text.startswith(generate_text(40, doc_id)) and text.endswith(
            generate_text(40, 500 + doc_id)[20:]
        )
        assert text.count("la di da ") * len("la di da ") <= 2 * WINDOW + HASH_SPAN


def test_keeps_only_first_occurrence_of_passage_over_fifty_words(spark):
    texts = [
        f"{generate_text(7 * n, n)} {PASSAGE} {generate_text(30, 500 + n)}"
        for n in range(60)
    ]
    result_df = remove_repeated_passages(create_documents_df(spark, enumerate(texts)))
    for doc_id, text, spans in to_tuples(result_df):
        if doc_id == 0:
            assert (text, spans) == (texts[0], [])
        else:
            (span,), data = spans, texts[doc_id].encode()
            assert text.encode() == data[: span["start"]] + data[span["end"] :]
            assert (
                span["end"] - span["start"]
                >= len(PASSAGE.encode()) - 2 * WINDOW - HASH_SPAN
            )


@pytest.mark.parametrize("n_parts", [1, 7])
def test_matches_sequential_deduplication_in_id_order(shuffling_spark, n_parts):
    rng = random.Random(5)
    passages = [generate_text(rng.randint(5, 120), seed) for seed in range(150)]
    texts = [" ".join(rng.choices(passages, k=3)) for _ in range(80)]
    result_df = remove_repeated_passages(
        create_documents_df(shuffling_spark, enumerate(texts), n_parts)
    )
    assert_same_rows(
        result_df.select("doc_id", "text"), enumerate(deduplicate_sequentially(texts))
    )


def test_documents_sharing_only_one_line_are_unchanged(spark):
    rows = [
        (n, f"{generate_text(12, seed=999)}\n{generate_text(200, n)}")
        for n in range(50)
    ]
    assert_same_rows(drop_repeated_passages(create_documents_df(spark, rows)), rows)


def test_batch_marks_only_lowest_ordinal_of_shared_chunk_as_unseen():
    columns = {
        "ordinal": [3, 1, 2],
        "text_hash": [0, 0, 0],
        "text": [PASSAGE.encode()] * 3,
    }
    (chunks,) = chunking._chunk_batches(iter([pa.record_batch(columns)]), WINDOW)
    assert {row["ordinal"] for row in chunks.to_pylist() if not row["seen"]} == {1}


def test_batch_emits_chunks_of_duplicate_rows_once():
    columns = {
        "ordinal": [1] * 50,
        "text_hash": [0] * 50,
        "text": [PASSAGE.encode()] * 50,
    }
    (chunks,) = chunking._chunk_batches(iter([pa.record_batch(columns)]), WINDOW)
    assert chunks["start"].to_pylist() == chunking.chunk_bounds(PASSAGE.encode())[:-1]


def test_preserves_edge_case_rows_and_conflicting_columns(spark):
    extra_columns = "_document", "_spans", "removed_spans", "digest", "start", "ordinal"
    docs_df = with_extra_columns(
        create_documents_df(spark, EDGE_CASE_ROWS), *extra_columns
    )
    expected_rows = [
        (doc_id, text and next(deduplicate_sequentially([text])))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    periodic_ids = {doc_id for doc_id, _ in set(EDGE_CASE_ROWS) - set(expected_rows)}
    assert {EDGE_CASE_TEXTS[doc_id][0] for doc_id in periodic_ids} == {
        "漢",
        "🙂",
        "a",
        "h",
    }
    expected_df = with_extra_columns(
        create_documents_df(spark, expected_rows), *extra_columns
    )
    assert_same_rows(drop_repeated_passages(docs_df), expected_df)
    span_counts_df = remove_repeated_passages(docs_df).select(
        "doc_id", "text", F.size("removed_spans")
    )
    assert_same_rows(
        span_counts_df,
        [(doc_id, text, int(doc_id in periodic_ids)) for doc_id, text in expected_rows],
    )


def test_null_ids_sort_last_and_duplicate_rows_get_identical_results(spark):
    extended_text = f"{PASSAGE} {generate_text(40, seed=6)}"
    rows = [
        (None, PASSAGE),
        (7, PASSAGE),
        (7, PASSAGE),
        (8, extended_text),
        (8, extended_text),
    ]
    docs_df = create_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    first, first_duplicate, trimmed, trimmed_duplicate = sorted(
        to_tuples(drop_repeated_passages(docs_df))
    )
    assert first == first_duplicate == (7, PASSAGE, len(PASSAGE))
    assert (
        trimmed == trimmed_duplicate
        and extended_text.endswith(trimmed[1])
        and trimmed[2] == len(trimmed[1]) < len(extended_text)
    )


def test_empty_input_returns_no_rows(spark):
    assert to_tuples(remove_repeated_passages(create_documents_df(spark, []))) == []
