import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lendsift.llm.quality import Rule, apply_rules, drop_low_quality
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.support import assert_same_rows, executed_plan, to_tuples

WORDS = generate_text(100, seed=1).split()
# Synthetic low-quality texts, keyed by the rule each one violates.
LOW_QUALITY_TEXTS = {
    "too_short": " ".join(WORDS[:9]),
    "repeated_words": " ".join(WORDS + WORDS[:20]),
    "word_length": " ".join(word if len(word) < 4 else word * 4 for word in WORDS),
    "symbols": " | ".join(WORDS),
    "capitals": " ".join(WORDS).upper(),
    "echoes": " ".join(f"{word} {word} {word}" for word in dict.fromkeys(WORDS)),
    "stop_words": " ".join(word for word in WORDS if len(word) > 3),
    "duplicate_lines": "".join(
        f"{' '.join(WORDS[n::4])}\nhome\nnews\nshop\n" for n in range(4)
    )
    + "home",
    "bullet_lines": "\n".join(f"- {' '.join(WORDS[n::10])}" for n in range(10)),
    "ellipsis_lines": "\n".join(f"{' '.join(WORDS[n::10])}..." for n in range(10)),
}


def reference_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def failed_rules(spark, texts, **options):
    result_df = apply_rules(create_documents_df(spark, enumerate(texts)), **options)
    return [
        failed
        for _, failed in sorted(to_tuples(result_df.select("doc_id", "failed_rules")))
    ]


def test_metrics_match_reference_for_random_and_edge_case_texts(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "b ", "a\n", "\n", "\r\n", "é#", " ", "\t"]
    rows = [
        (n, "".join(rng.choices(fragments, k=n % 90))) for n in range(200, 500)
    ] + EDGE_CASE_ROWS
    metric_names = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    actual_df = apply_rules(create_documents_df(spark, rows)).select(
        "doc_id", *(f"measures.{n}" for n in metric_names)
    )
    assert_same_rows(
        actual_df, [(doc_id, *reference_metrics(text or "")) for doc_id, text in rows]
    )


def test_low_quality_texts_fail_only_expected_rule_and_clean_texts_pass(spark):
    clean_texts = [
        generate_text(n_words, seed=n_words) for n_words in (10, 50, 300, 5000)
    ]
    actual = failed_rules(spark, [*LOW_QUALITY_TEXTS.values(), None, "", *clean_texts])
    assert actual == [[name] for name in LOW_QUALITY_TEXTS] + [["too_short"]] * 2 + [
        []
    ] * len(clean_texts)


def test_consecutive_duplicate_words_fail_echoes_rule(spark):
    doubled_text = " ".join(f"{word} {word}" for word in list(dict.fromkeys(WORDS))[:8])
    assert failed_rules(spark, [doubled_text]) == [["echoes"]]


def test_rule_threshold_is_inclusive(spark):
    rules = [Rule("dense", "n_symbols", per="n_words", at_most=0.2)]
    assert failed_rules(spark, ["a b c d #", "a b c #", ""], rules=rules) == [
        [],
        ["dense"],
        [],
    ]


def test_filter_preserves_conflicting_columns_and_duplicate_rows(spark):
    docs_df = with_extra_columns(
        create_documents_df(spark, EDGE_CASE_ROWS), "measures", "failed_rules", "_row"
    )
    assert_same_rows(
        drop_low_quality(docs_df), docs_df.filter(F.col("text").contains(" the "))
    )


def test_empty_input_returns_no_rows(spark):
    assert to_tuples(drop_low_quality(create_documents_df(spark, []))) == []


@pytest.mark.parametrize("operator", [apply_rules, drop_low_quality])
def test_plan_splits_words_once_without_python_udf_or_shuffle(spark, operator):
    plan = executed_plan(operator(spark.range(3).selectExpr("string(id) AS text")))
    assert plan.count("Generate") == 1 and not re.search("Python|Arrow|Exchange", plan)
