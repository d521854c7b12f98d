"""Corpus pipeline tests. All documents, including the insults, are synthetic."""

import numpy as np
import pytest
import tokenizers

import corpus_pipeline
from lendsift.llm.queries import TOKENIZER_FILE
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    tokenizer_path,
    with_extra_columns,
)
from tests.llm.test_chunking import deduplicate_sequentially
from tests.support import assert_same_rows, to_tuples, write_table

STAGES = dict(corpus_pipeline.STAGES)
PASSAGE = generate_text(120, seed=900)
ORIGINAL = generate_text(1500, seed=901)
INJECTED_DOCUMENTS = {
    1000: f"{generate_text(80, seed=902)} dimwit",
    1001: " | ".join(generate_text(80, seed=903).split()),
    1002: ORIGINAL,
    1003: ORIGINAL,
    1004: f"{ORIGINAL} postscript",
    1005: f"{generate_text(60, seed=904)} {PASSAGE}",
    1006: f"{PASSAGE} {generate_text(60, seed=905)}",
    1007: None,
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Write 40 labelled documents (every fifth one toxic) plus the injected documents."""
    folder = tmp_path_factory.mktemp("pipeline")
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(40)]
    texts = {
        doc_id: generate_text(60, doc_id) + " dimwit" * toxic
        for doc_id, toxic in labels
    } | INJECTED_DOCUMENTS
    rows = [
        (doc_id, text, None, "test", text and len(text))
        for doc_id, text in texts.items()
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    write_table(folder / "documents.parquet", rows, schema)
    write_table(folder / "labels.parquet", labels, "doc_id bigint, toxic int")
    return str(folder)


def test_packed_tokens_reflect_all_stages(spark, tables):
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE))
    tokens_by_doc = {}
    for piece in corpus_pipeline.run_pipeline(spark, tables).orderBy("piece").collect():
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4")
        )
    assert tokens_by_doc.keys() == {doc_id for doc_id in range(40) if doc_id % 5} | {
        1002,
        1005,
        1006,
    }
    original_tokens = {
        doc_id: [*tokenizer.encode(INJECTED_DOCUMENTS[doc_id]).ids, 1]
        for doc_id in (1002, 1005, 1006)
    }
    assert (tokens_by_doc[1002], tokens_by_doc[1005]) == (
        original_tokens[1002],
        original_tokens[1005],
    )
    _, deduplicated_text = deduplicate_sequentially(
        [INJECTED_DOCUMENTS[1005], INJECTED_DOCUMENTS[1006]]
    )
    assert tokens_by_doc[1006] == [*tokenizer.encode(deduplicated_text).ids, 1]
    assert len(tokens_by_doc[1006]) < 0.5 * len(original_tokens[1006])


@pytest.mark.parametrize(
    ("stage", "kept_ids"),
    [
        ("toxicity", [doc_id for doc_id, _ in EDGE_CASE_ROWS]),
        ("quality_rules", [10, None, 100, 100, 101, 101]),
        ("simhash_near_dedup", [0, *range(3, 11), None, 100, 100, 101]),
        ("substring_dedup", [doc_id for doc_id, _ in EDGE_CASE_ROWS]),
    ],
)
def test_filter_stage_handles_edge_case_rows_and_preserves_schema(
    spark, tables, stage, kept_ids
):
    extra_columns = (
        "score",
        "measures",
        "fingerprint",
        "removed_spans",
        "toxic",
        "_document",
    )
    docs_df = with_extra_columns(
        create_documents_df(spark, EDGE_CASE_ROWS), *extra_columns
    )
    filtered_df = STAGES[stage](spark, docs_df, tables)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows(
        filtered_df.select("doc_id", *extra_columns),
        [(doc_id, *extra_columns) for doc_id in kept_ids],
    )


def test_packing_stage_includes_all_edge_case_rows(spark, tables):
    docs_df = with_extra_columns(
        create_documents_df(spark, EDGE_CASE_ROWS), "ids", "length", "offset"
    )
    first_pieces_df = STAGES["best_fit_packing"](spark, docs_df, tables).filter(
        "piece = 0"
    )
    assert_same_rows(first_pieces_df.select("doc_id"), docs_df.select("doc_id"))


def test_empty_input_returns_no_rows(spark, empty_corpus):
    assert to_tuples(corpus_pipeline.run_pipeline(spark, empty_corpus)) == []
