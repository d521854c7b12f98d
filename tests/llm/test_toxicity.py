"""Tests for the toxicity model. All sentences, including the insults, are synthetic."""

import random

import pytest

from lendsift.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    ToxicitySettings,
    generate_counterfactuals,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.support import assert_same_rows, create_dataframe, to_tuples

LABELS = "doc_id bigint, toxic int"
INSULTS = ["dimwit", "dimwits", "dimwitted", "nitwit", "oaf"]


def fit(spark, examples, **settings):
    docs = create_documents_df(spark, enumerate(text for text, _ in examples))
    labels = create_dataframe(spark, enumerate(label for _, label in examples), LABELS)
    return ToxicityModel.fit(docs, labels, ToxicitySettings(**settings))


def score_texts(spark, model, texts):
    scored_df = model.score(create_documents_df(spark, enumerate(texts))).select(
        "doc_id", "score"
    )
    return [score for _, score in sorted(to_tuples(scored_df))]


def generate_biased_examples():
    """Generate examples where one identity term appears only in toxic texts, half with no recurring insult."""
    rng = random.Random(1)
    clean = [
        (f"{generate_text(40, n)}. You people are welcome.", 0) for n in range(300)
    ]
    insults = [
        (f"{generate_text(30, n)}. You {rng.choice(INSULTS)}!", 1)
        for n in range(300, 360)
    ]
    identity_attacks = [
        (
            f"{generate_text(30, n)}. Gay people are {f'{n}xx' if n % 2 else 'dimwits'}.",
            1,
        )
        for n in range(400, 440)
    ]
    return clean + insults + identity_attacks


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark, generate_biased_examples())


def test_counterfactuals_swap_identity_terms_within_their_group():
    groups = dict.fromkeys(["x", "y", "z"], ("x", "y", "z"))
    assert generate_counterfactuals({"a", "x"}, groups) == [{"a", "y"}, {"a", "z"}]


def test_counterfactual_pairing_prevents_false_positives_on_neutral_mentions(
    spark, model
):
    texts = [
        "My neighbour is gay.",
        "My neighbour is straight.",
        "My gay neighbour is a dimwit.",
    ]
    neutral_score, counterfactual_score, _ = score_texts(
        spark, fit(spark, generate_biased_examples(), pairing=0), texts
    )
    assert neutral_score > THRESHOLD > counterfactual_score
    neutral_score, counterfactual_score, toxic_score = score_texts(spark, model, texts)
    assert (
        neutral_score == pytest.approx(counterfactual_score, abs=0.01)
        and neutral_score < THRESHOLD < toxic_score
    )


def test_classifies_held_out_texts_correctly(spark, model):
    clean = [
        generate_text(n_words, seed=1000 + n_words) for n_words in range(20, 2000, 40)
    ]
    toxic = [
        f"{text} {insult.upper()}, {text}" for text, insult in zip(clean, INSULTS * 10)
    ]
    assert (
        max(score_texts(spark, model, clean))
        < THRESHOLD
        < min(score_texts(spark, model, toxic))
    )


def test_detects_unseen_inflection_at_end_of_long_text(spark, model):
    clean_score, toxic_score = score_texts(
        spark, model, [LONG_TEXT, f"{LONG_TEXT} dimwittedness"]
    )
    assert clean_score < THRESHOLD < toxic_score


def test_learns_no_weights_from_uncorrelated_labels(spark):
    assert not fit(
        spark, [(generate_text(60, seed), int(seed % 8 == 0)) for seed in range(400)]
    ).weights


def test_scores_edge_case_rows_and_preserves_columns(spark, model):
    docs = with_extra_columns(
        create_documents_df(spark, [*EDGE_CASE_ROWS, (-1, "oaf")]), "score", "toxic"
    )
    assert all(
        0 < score < 1 for (score,) in to_tuples(model.score(docs).select("score"))
    )
    assert_same_rows(model.drop_toxic(docs), docs.filter("NOT doc_id <=> -1"))


def test_fit_ignores_invalid_labels_and_caps_sample_size(spark, reported):
    docs = with_extra_columns(
        create_documents_df(spark, EDGE_CASE_ROWS), "toxic", "term"
    )
    label_rows = [
        (0, 1),
        (1, 0),
        (2, None),
        (3, 7),
        (None, 1),
        (100, 0),
        (100, 1),
        (101, 0),
        (999, 1),
    ]
    ToxicityModel.fit(docs, create_dataframe(spark, label_rows, LABELS))
    fit(spark, generate_biased_examples(), max_examples=50)
    edge_case_report, capped_report = reported("toxicity")
    assert (
        edge_case_report["n_docs"],
        edge_case_report["n_toxic"],
        capped_report["n_docs"],
    ) == (4, 2, 50)


def test_model_fit_on_empty_input_flags_nothing(spark):
    empty_model = fit(spark, [])
    assert max(score_texts(spark, empty_model, ["dimwit", None])) < 0.1
    assert to_tuples(empty_model.score(create_documents_df(spark, []))) == []


def test_model_save_load_round_trip(model, folder):
    model.save(folder / "model.json")
    assert ToxicityModel.load(folder / "model.json") == model
