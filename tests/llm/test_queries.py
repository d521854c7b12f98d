"""Test corpus queries against SQL and Python references on sample, edge-case and empty tables."""

import hashlib
import math
import zlib
from collections import Counter, defaultdict

import pytest
import tokenizers

from lendsift.llm import queries, queries_sql
from tests.llm.corpus import tokenizer_path
from tests.llm.test_chunking import deduplicate_sequentially
from tests.llm.test_simhash import expected_groups
from tests.llm.test_tokenizing import reference_token_ids, pack_token_ids
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_rows,
    run_queries_concurrently,
    to_tuples,
)

QUERIES = [
    queries.near_duplicate_groups,
    queries.toxicity_scores,
    queries.packed_pieces,
    queries.archived_pages,
    queries.texts_without_repeats,
    queries.document_shards,
    queries.token_round_trip,
    queries.quality_verdicts,
]
SAMPLE_TABLES_ONLY = pytest.mark.parametrize("tables", ["sample_tables"], indirect=True)


@pytest.fixture(scope="module", params=["sample_tables", "odd_corpus", "empty_corpus"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def result_of(spark, tables):
    futures = run_queries_concurrently(spark, QUERIES, tables)
    return lambda query: futures[query].result()


@pytest.fixture(scope="module")
def texts(tables):
    rows = read_rows(tables, "documents")
    return dict(sorted((row["doc_id"], row["text"] or "") for row in rows))


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(tokenizer_path(queries.TOKENIZER_FILE))


@pytest.fixture(scope="module")
def ids_of(texts, library):
    return {
        doc_id: reference_token_ids(library, text) for doc_id, text in texts.items()
    }


def find_documents_by_repeated_ngram(texts, n_words):
    """Return the set of document IDs for each word n-gram that occurs more than once."""
    doc_ids_by_ngram = defaultdict(list)
    for doc_id, words in ((doc_id, text.split()) for doc_id, text in texts.items()):
        for ngram in zip(*(words[offset:] for offset in range(n_words))):
            doc_ids_by_ngram[hash(ngram)].append(doc_id)
    return [set(doc_ids) for doc_ids in doc_ids_by_ngram.values() if len(doc_ids) > 1]


def test_archived_pages_match_sql_reference(result_of, tables):
    assert_matches_sql(
        result_of(queries.archived_pages), queries_sql.ARCHIVED_PAGES, tables
    )


def test_quality_verdicts_match_sql_reference(result_of, tables):
    assert_matches_sql(
        result_of(queries.quality_verdicts), queries_sql.QUALITY_VERDICTS, tables
    )


def test_near_duplicate_groups_match_all_pairs_comparison(result_of, texts):
    groups = expected_groups(list(texts.items()))
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in groups
    ]
    assert_same_rows(result_of(queries.near_duplicate_groups), expected)


def test_passage_deduplication_matches_sequential_reference(result_of, texts):
    actual = result_of(queries.texts_without_repeats).sort_by("doc_id").to_pylist()
    assert [row["text"] or "" for row in actual] == list(
        deduplicate_sequentially(texts.values())
    )
    for row, text in zip(actual, texts.values()):
        assert row["n_removed_bytes"] == len(text.encode()) - len(
            (row["text"] or "").encode()
        )


@SAMPLE_TABLES_ONLY
def test_deduplicates_long_shared_passages_and_preserves_unique_texts(result_of, texts):
    deduplicated = dict(
        to_tuples(result_of(queries.texts_without_repeats).select(["doc_id", "text"]))
    )
    assert any(
        len(doc_ids) > 1 for doc_ids in find_documents_by_repeated_ngram(texts, 51)
    )
    assert all(
        len(doc_ids) == 1
        for doc_ids in find_documents_by_repeated_ngram(deduplicated, 51)
    )
    changed_ids = {
        doc_id for doc_id, text in texts.items() if deduplicated[doc_id] != text
    }
    assert changed_ids <= set().union(*find_documents_by_repeated_ngram(texts, 12))


def test_tokens_match_reference_tokenizer(result_of, ids_of, library):
    def compute_digests(token_ids):
        decoded = library.decode(token_ids, skip_special_tokens=False).encode()
        return (
            hashlib.sha256(data).hexdigest()
            for data in (pack_token_ids(token_ids), decoded)
        )

    expected = [
        (doc_id, len(token_ids), *compute_digests(token_ids))
        for doc_id, token_ids in ids_of.items()
    ]
    assert_same_rows(result_of(queries.token_round_trip), expected)


def test_packs_all_pieces_within_one_sequence_of_optimal(result_of, ids_of):
    expected = []
    for doc_id, token_ids in ids_of.items():
        for piece_index, start in enumerate(range(0, len(token_ids) + 1, 4096)):
            piece = [*token_ids, 1][start : start + 4096]
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece),
                    zlib.crc32(pack_token_ids(piece)),
                )
            )
    actual = result_of(queries.packed_pieces)
    assert_same_rows(actual.drop_columns(["sequence_id", "offset"]), expected)
    sequence_lengths = Counter()
    for row in actual.sort_by("offset").to_pylist():
        assert (
            row["offset"]
            == sequence_lengths[row["sequence_id"]]
            <= 4096 - row["length"]
        )
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert len(sequence_lengths) <= math.ceil(sequence_lengths.total() / 4096) + 1


def test_each_document_is_assigned_one_shard_slot(result_of, texts):
    actual = result_of(queries.document_shards)
    encoded = ((doc_id, text.encode()) for doc_id, text in texts.items())
    expected = [
        (doc_id, len(data) + 16, zlib.crc32(data), "bytes", None)
        for doc_id, data in encoded
    ]
    assert_same_rows(actual.drop_columns(["shard", "slot"]), expected)
    rows_per_shard = Counter(actual["shard"].to_pylist())
    assert sorted(rows_per_shard) == list(range(min(40, len(texts))))
    expected_slots = [
        (shard, slot)
        for shard in rows_per_shard
        for slot in range(rows_per_shard[shard])
    ]
    assert_same_rows(actual.select(["shard", "slot"]), expected_slots)


def test_every_document_is_scored(result_of, texts):
    actual = result_of(queries.toxicity_scores)
    expected = [(doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in texts]
    assert_same_rows(actual.select(["doc_id", "held_out"]), expected)
    for _, _, score, predicted in to_tuples(actual):
        assert 0 <= score <= 1 and predicted == (score >= 0.3)


@SAMPLE_TABLES_ONLY
def test_held_out_predictions_meet_recall_and_false_positive_bounds(result_of, tables):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(tables, "labels")}
    confusion_matrix = Counter(
        (labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in to_tuples(
            result_of(queries.toxicity_scores)
        )
        if held_out and doc_id in labels
    )
    assert (
        confusion_matrix[1, 1] >= confusion_matrix[1, 0]
        and confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
    )
