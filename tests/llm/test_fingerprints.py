from itertools import accumulate, pairwise

import pytest
from hypothesis import given, strategies
from pyspark.sql import functions as F

from lendsift.llm.fingerprints import (
    add_fingerprints,
    as_hex,
    jaccard_similarity,
    phrase_lengths,
    signature,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.support import assert_same_rows, executed_plan, create_dataframe, to_tuples


def extract_phrases(text):
    bounds = accumulate(phrase_lengths(text), initial=0)
    return {text[start:end] for start, end in pairwise(bounds)}


def reference_phrases(text):
    dictionary, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in dictionary:
            dictionary.add(phrase)
            phrase = ""
    return dictionary


def exact_jaccard_similarity(first, second):
    return len(extract_phrases(first) & extract_phrases(second)) / len(
        extract_phrases(first) | extract_phrases(second)
    )


def estimate_similarities(spark, pairs):
    fingerprints_df = add_fingerprints(
        create_dataframe(spark, pairs, "a string, b string"), {"x": "a", "y": "b"}
    )
    return [
        value
        for (value,) in to_tuples(fingerprints_df.select(jaccard_similarity("x", "y")))
    ]


def test_each_phrase_extends_earlier_phrase_by_one_character():
    assert extract_phrases("abbababbbaab") == {"a", "b", "ba", "bab", "bb", "aa"}


@given(strategies.text("ab é😀\0", max_size=200))
def test_trie_phrases_match_reference_without_hash_collisions(text):
    assert extract_phrases(text) == reference_phrases(text)
    assert len(signature(text, 256)) == len(reference_phrases(text))


def test_similarity_is_exact_for_short_texts(spark):
    pairs = [
        (generate_text(40, seed), generate_text(25, seed) + generate_text(15, seed + 1))
        for seed in range(10)
    ]
    assert estimate_similarities(spark, pairs) == pytest.approx(
        [exact_jaccard_similarity(*pair) for pair in pairs]
    )


def test_similarity_is_within_sampling_error_for_long_texts(spark):
    original = generate_text(3000, seed=1)
    pairs = [
        (original, generate_text(n_shared, 1) + generate_text(3000 - n_shared, 2))
        for n_shared in range(0, 3001, 500)
    ]
    estimates = estimate_similarities(spark, pairs)
    assert estimates == pytest.approx(
        [exact_jaccard_similarity(*pair) for pair in pairs], abs=0.1
    )
    assert estimates == sorted(estimates) and estimates[-1] == 1


def test_null_text_matches_only_empty_text(spark):
    assert estimate_similarities(
        spark, [(None, ""), (None, "text"), ("abc", "xyz")]
    ) == [1, 0, 0]


def test_signature_does_not_truncate_long_text():
    assert list(signature(LONG_TEXT, 256)) != list(signature(LONG_TEXT[:-200_000], 256))


def test_preserves_edge_case_rows_and_conflicting_columns(spark):
    docs_df = with_extra_columns(
        create_documents_df(spark, EDGE_CASE_ROWS), "fingerprint", "_signatures"
    )
    fingerprints_df = add_fingerprints(docs_df)
    assert fingerprints_df.columns == docs_df.columns
    expected = [
        (
            doc_id,
            "".join(f"{value:08x}" for value in signature(text or "", 256)),
            "_signatures",
        )
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        fingerprints_df.select("doc_id", as_hex("fingerprint"), "_signatures"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert to_tuples(add_fingerprints(create_documents_df(spark, []))) == []


def test_plan_has_one_python_eval_and_no_shuffle(spark):
    texts_df = spark.range(5).select(F.col("id").cast("string").alias("text"))
    fingerprints_df = add_fingerprints(texts_df, {"x": "text", "y": "text"})
    plan = executed_plan(
        fingerprints_df.select(jaccard_similarity("x", "y"), as_hex("x"))
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
