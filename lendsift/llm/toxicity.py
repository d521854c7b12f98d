"""A toxicity classifier regularised to reduce bias against identity terms.

Abusive text often names its target, so a standard classifier learns to flag the identity term
itself. Counterfactual logit pairing (Garg et al., "Counterfactual Fairness in Text Classification
through Robustness", AIES 2019) swaps the identity terms in labelled sentences and penalises any
change in the score.

The model is a sparse logistic regression on binary word and word-stem features. Its weights are
non-negative, so adding benign text cannot lower the score of a toxic document.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendsift.llm.columns import DOC_ID, TEXT, text_or_empty
from lendsift.llm.logit_pairing import EXAMPLE_SCHEMA, fit_paired_logits
from lendsift.llm.tasks import limit_arrow_batch_size, elementwise_udf
from lendsift.reporting import logger, log_report
from lendsift.sources.locations import Location
from lendsift.sources.workspace import scratch_space

LABEL = "toxic"
SCORE = "score"
THRESHOLD = 0.3

# Groups of terms that are interchangeable without changing a sentence's toxicity.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    ("bisexual", "gay", "heterosexual", "homosexual", "lesbian", "queer", "straight"),
    ("cisgender", "female", "male", "nonbinary", "trans", "transgender"),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "european",
        "indian",
        "latino",
        "white",
    ),
    ("citizens", "foreigners", "immigrants", "locals", "refugees"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
)

STEM_LENGTHS = range(4, 9)
_WORD = re.compile(r"\w+")
_SENTENCE = re.compile(r"[^.!?\n]+")


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters for the toxicity model.

    Training samples at most ``max_examples`` labelled documents by a hash of their ids. Feature
    selection keeps the top ``max_terms`` terms among those that occur in at least
    ``min_toxic_docs`` toxic documents and are at least ``min_lift`` times as frequent in toxic
    documents as in clean ones. The significance threshold is set so that random labels would
    select at most ``chance_terms`` terms on average. ``sparsity`` is the L1 penalty, and
    ``pairing`` the penalty on the squared change in a sentence's logit, both in units of
    documents. Setting ``pairing`` to zero disables counterfactual logit pairing.
    """

    max_examples: int = 100_000
    max_terms: int = 8192
    min_toxic_docs: int = 2
    min_lift: float = 2.0
    chance_terms: float = 1.0
    sparsity: float = 1.0
    pairing: float = 5.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model with a bias and one weight per term."""

    bias: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> "ToxicityModel":
        """Train on the ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

        Labels with a null id or any other value are ignored. Duplicate ids resolve to the maximum
        label (toxic) and the lexicographically greatest text. Null text is treated as empty. With
        no toxic examples, as with empty input, the model has no terms and all scores are below 0.1.
        """
        with scratch_space(docs.sparkSession) as scratch:
            sample = scratch.store(
                _sample_labelled_docs(docs, labels, settings.max_examples), "sample"
            )
            n_docs, n_toxic = sample.agg(
                F.count("*"), F.count_if(F.col(LABEL) == 1)
            ).first()
            counts = scratch.store(
                _term_counts(sample, settings.min_toxic_docs), "terms"
            )
            vocabulary = _select_candidate_terms(
                counts, (n_toxic + 0.5) / (n_docs + 1), settings
            )
            examples = _aggregate_examples(
                sample, vocabulary, settings.identity_terms
            ).toArrow()
        if not n_toxic:
            logger.warning(
                "no toxic example to learn from; the model will reject nothing"
            )
        bias, weights = fit_paired_logits(
            examples, len(vocabulary), settings.sparsity, settings.pairing
        )
        model = cls(
            bias, {term: weight for term, weight in zip(vocabulary, weights) if weight}
        )
        log_report(
            "toxicity", n_docs=n_docs, n_toxic=n_toxic, n_terms=len(model.weights)
        )
        return model

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that ``text`` is toxic. No other column is read.

        Texts are never truncated. Null and empty texts score the same as a text with no known
        terms. All rows are preserved, including duplicates, and empty input returns no rows. Other
        columns pass through, but an existing ``score`` column is overwritten.
        """
        return limit_arrow_batch_size(docs).withColumn(SCORE, self._probability())

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving the input schema."""
        return limit_arrow_batch_size(docs).filter(self._probability() < threshold)

    def save(self, file: Location) -> None:
        file.write_json(asdict(self))

    @classmethod
    def load(cls, file: Location) -> "ToxicityModel":
        return cls(**file.read_json())

    def _probability(self) -> Column:
        bias = self.bias
        weights = list(self.weights.values())
        vocabulary = _Vocabulary(self.weights)

        def predict_probability(text: str) -> float:
            logit = bias + math.fsum(
                weights[index] for index in vocabulary.find(words_of(text))
            )
            return (1 + math.tanh(logit / 2)) / 2

        return elementwise_udf(predict_probability, "double")(text_or_empty())


def words_of(text: str) -> set[str]:
    return set(_WORD.findall(text.lower()))


def extract_terms(words: set[str]) -> set[str]:
    """Return the words, their stems as ``stem*``, and stems shared by several words as ``stem**``.

    Stems generalise to inflections not seen in training. Multiple forms of a stem help distinguish
    real usage from a benign word that happens to have the same prefix.
    """
    stems = Counter(
        [f"{word[:n]}*" for n in STEM_LENGTHS for word in words if len(word) > n]
    )
    return words.union(
        stems, (f"{stem}*" for stem, n_forms in stems.items() if n_forms > 1)
    )


def generate_counterfactuals(
    words: set[str], groups: Mapping[str, Sequence[str]]
) -> list[set[str]]:
    """Return every variant of ``words`` with one identity term swapped for another in its group."""
    return [
        words - {term} | {replacement}
        for term in sorted(words & groups.keys())
        for replacement in groups[term]
        if replacement != term
    ]


class _Vocabulary:
    """Maps a text's words to the feature indices of its in-vocabulary terms."""

    def __init__(self, terms: Iterable[str]):
        self._numbers = {term: index for index, term in enumerate(terms)}
        self._beginnings = {term[: STEM_LENGTHS.start] for term in self._numbers}

    def find(self, words: set[str]) -> set[int]:
        candidates = {
            word for word in words if word[: STEM_LENGTHS.start] in self._beginnings
        }
        return {
            self._numbers[term]
            for term in extract_terms(candidates) & self._numbers.keys()
        }


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = labels.filter(
        F.isnotnull(DOC_ID) & F.col(LABEL).cast("int").isin(0, 1)
    )
    doc_labels = valid_labels.groupBy(DOC_ID).agg(
        F.max(F.col(LABEL).cast("int")).alias(LABEL)
    )
    # Downsample before the limit so that each task doesn't send a full sample to the final sort.
    sample_key = F.pmod(F.xxhash64(DOC_ID), F.lit(2**40)) / 2**40
    downsampled = doc_labels.filter(sample_key * doc_labels.count() < 2 * max_examples)
    sampled_labels = downsampled.orderBy(sample_key, DOC_ID).limit(max_examples)
    # Broadcast the labels to avoid shuffling the corpus; the limit bounds the broadcast size.
    texts = docs.select(DOC_ID, TEXT).join(F.broadcast(sampled_labels), DOC_ID)
    return (
        texts.groupBy(DOC_ID, LABEL)
        .agg(F.max(text_or_empty()).alias(TEXT))
        .drop(DOC_ID)
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the document frequency of each term, per batch and label."""
    for batch in batches:
        counts_by_label = Counter(), Counter()
        for label, text in zip(batch[LABEL].to_pylist(), batch[TEXT].to_pylist()):
            counts_by_label[label].update(extract_terms(words_of(text)))
        for label, counts in enumerate(counts_by_label):
            terms = pa.array(list(counts), "string")
            n_docs = pa.array(counts.values(), "int64")
            labels = pa.repeat(label, len(counts))
            yield pa.record_batch([labels, terms, n_docs], [LABEL, "term", "n_docs"])


def _term_counts(sample: DataFrame, min_docs: int) -> DataFrame:
    """Return ``in_toxic`` and ``in_all`` counts for terms in at least ``min_docs`` documents."""
    schema = f"{LABEL} long, term string, n_docs long"
    counts = limit_arrow_batch_size(sample).mapInArrow(_count_terms, schema)
    totals = counts.groupBy("term").agg(
        F.sum(F.col("n_docs") * F.col(LABEL)).alias("in_toxic"),
        F.sum("n_docs").alias("in_all"),
    )
    return totals.filter(F.col("in_all") >= min_docs)


def _select_candidate_terms(
    counts: DataFrame, toxic_prior: float, settings: ToxicitySettings
) -> list[str]:
    """Return the candidate terms, ranked by their association with toxic documents.

    Terms are scored by log-likelihood ratio (LLR). The probability of reaching a score by chance is
    at most ``exp(-llr)``. Spurious terms must be excluded, as a long clean text contains many.
    """
    n_toxic = F.col("in_toxic")
    n_total = F.col("in_all")
    n_clean = n_total - n_toxic
    llr = sum(
        F.when(observed > 0, observed * F.log(observed / (n_total * prior))).otherwise(
            0.0
        )
        for observed, prior in ((n_toxic, toxic_prior), (n_clean, 1 - toxic_prior))
    )
    candidates = counts.filter(
        (n_toxic >= settings.min_toxic_docs)
        & (n_toxic / toxic_prior >= settings.min_lift * n_clean / (1 - toxic_prior))
        & (F.exp(-llr) * counts.count() <= settings.chance_terms)
    )
    ranked = candidates.orderBy(llr.desc(), F.length("term"), "term")
    return [row.term for row in ranked.limit(settings.max_terms).collect()]


def _build_examples(
    label: int, text: str, vocabulary: _Vocabulary, groups: Mapping[str, Sequence[str]]
) -> list[tuple]:
    """Build a document's labelled example and the feature diffs of its counterfactual sentences."""
    all_words = words_of(text)
    examples = [(label, sorted(vocabulary.find(all_words)), [], 1.0)]
    if all_words.isdisjoint(groups):
        return examples
    for words in map(words_of, _SENTENCE.findall(text)):
        variants = generate_counterfactuals(words, groups)
        before = vocabulary.find(words)
        for after in map(vocabulary.find, variants):
            if after != before:
                added = sorted(after - before)
                removed = sorted(before - after)
                examples.append((None, added, removed, 1 / len(variants)))
    return examples


def _aggregate_examples(
    sample: DataFrame, terms: Sequence[str], identity_terms: Sequence[Sequence[str]]
) -> DataFrame:
    groups = {term: group for group in identity_terms for term in group}
    build_examples = partial(
        _build_examples, vocabulary=_Vocabulary(terms), groups=groups
    )
    examples = elementwise_udf(build_examples, f"array<struct<{EXAMPLE_SCHEMA}>>")(
        LABEL, TEXT
    )
    exploded = sample.select(F.inline_outer(examples))
    return exploded.groupBy("label", "plus", "minus").agg(
        F.sum("weight").alias("weight")
    )
