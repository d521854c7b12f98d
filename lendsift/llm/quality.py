"""Threshold-based quality rules, compiled into a single projection of built-in functions.

The metrics follow the document filters of Rae et al., "Scaling Language Models" (2021). They are
computed in the scan task, with no Python UDFs and no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendsift.llm.columns import let, text_or_empty, unique_column_name

METRICS = "measures"
FAILED_RULES = "failed_rules"

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
BULLET_LINE = r"^\s*[-*•‣◦]\s"
ELLIPSIS_LINE = r"(\.\.\.|…)\s*$"
REPEAT_WINDOW = 5

# The most common function words in each supported language.
STOP_WORDS = {
    "en": "a and are as at be by for from have in is it of on that the this to was with",
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "es": "al con de del el en es la las lo los no para por que se su un una y",
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une",
}
ALL_STOP_WORDS = tuple(
    sorted({word for words in STOP_WORDS.values() for word in words.split()})
)


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on a metric, or on its ratio to the metric named by ``per``.

    A text always passes if it has fewer than ``min_words`` words or its ``per`` metric is zero.
    """

    name: str
    measure: str
    per: str | None = None
    at_least: float = 0
    at_most: float = float("inf")
    min_words: int = 0

    def fails(self, metrics: Column) -> Column:
        value = F.try_divide(
            metrics[self.measure], metrics[self.per] if self.per else F.lit(1)
        )
        is_out_of_bounds = F.coalesce(
            ~value.between(self.at_least, self.at_most), F.lit(False)
        )
        return is_out_of_bounds & (metrics["n_words"] >= self.min_words)


BASE_RULES = (
    Rule("too_short", "n_words", at_least=10),
    Rule("repeated_words", "n_repeat_words", per="n_words", at_most=0.2),
)
RULES = (
    *BASE_RULES,
    Rule(
        "word_length", "word_chars", per="n_words", at_least=3, at_most=10, min_words=50
    ),
    Rule("symbols", "n_symbols", per="n_words", at_most=0.1),
    Rule("capitals", "n_capitals", per="word_chars", at_most=0.5),
    Rule("echoes", "n_echo_words", per="n_words", at_most=0.45),
    Rule("stop_words", "n_stop_words", per="n_words", at_least=0.02, min_words=50),
    Rule("duplicate_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = ALL_STOP_WORDS,
) -> DataFrame:
    """Add a ``measures`` struct of metrics on ``text`` and a ``failed_rules`` array of rule names.

    Null or empty text has no words, so it fails as too short. Texts are never truncated, and the
    cost is at most O(n log n) in the number of words. Bounds are inclusive. All rows are kept,
    including duplicates, and empty input returns no rows. Existing ``measures`` and
    ``failed_rules`` columns are replaced, and other columns pass through.
    """
    failed = F.array(*(F.when(rule.fails(F.col(METRICS)), rule.name) for rule in rules))
    # Wrapping in explode computes the metrics only once, even if a filter references all of them.
    with_metrics = docs.withColumn(
        METRICS, F.explode(F.array(compute_text_metrics(text_or_empty(), stop_words)))
    )
    return with_metrics.withColumn(
        FAILED_RULES, F.array_compact(failed.cast("array<string>"))
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = ALL_STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass every rule in ``apply_rules``, with only their original columns."""
    row_col = unique_column_name(docs, "_row")
    evaluated = apply_rules(docs.withColumn(row_col, F.struct("*")), rules, stop_words)
    return evaluated.filter(F.size(FAILED_RULES) == 0).select(f"{row_col}.*")


def compute_text_metrics(
    text: Column, stop_words: Sequence[str] = ALL_STOP_WORDS
) -> Column:
    """Return a struct of the counts that rules can check.

    Blank lines are ignored. ``n_echo_words`` counts words that are identical to the previous word.
    """

    def build_metrics(parts: Column) -> Column:
        full_text = parts["text"]
        words = parts["words"]
        lines = parts["lines"]
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(full_text, F.lit(SYMBOL)),
            "n_capitals": F.regexp_count(full_text, F.lit(r"\p{Lu}")),
            "n_echo_words": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
            "n_stop_words": F.size(
                F.filter(words, lambda word: F.lower(word).isin(*stop_words))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(BULLET_LINE))
            ),
            "n_ellipsis_lines": F.size(
                F.filter(lines, lambda line: line.rlike(ELLIPSIS_LINE))
            ),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in metrics.items())
        )

    def split_text(full_text: Column) -> Column:
        words = F.regexp_extract_all(full_text, F.lit(WORD), 0)
        lines = F.filter(F.split(full_text, "\n"), lambda line: line.rlike(WORD))
        return F.struct(
            full_text.alias("text"), words.alias("words"), lines.alias("lines")
        )

    return let(let(text, split_text), build_metrics)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in the text."""
    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0))
    )
    ngrams = F.transform(
        first_words,
        lambda word, i: F.concat_ws(
            " ", word, *(words[i + k] for k in range(1, REPEAT_WINDOW))
        ),
    )

    def count_covered(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams, lambda text, i: F.struct(text.alias("text"), i.alias("at"))
        )
        has_duplicates = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
        starts = let(F.sort_array(indexed), _repeated_window_starts)
        return F.when(has_duplicates, let(starts, _count_covered_words)).otherwise(0)

    return let(ngrams, count_covered)


def _repeated_window_starts(ordered: Column) -> Column:
    """Return the ascending start positions of duplicate n-grams, given n-grams sorted by text."""

    def is_duplicate(ngram: Column, i: Column) -> Column:
        return ngram["text"].isin(
            *(F.get(ordered, i + offset)["text"] for offset in (-1, 1))
        )

    return F.sort_array(F.filter(ordered, is_duplicate)["at"])


def _count_covered_words(starts: Column) -> Column:
    span_lengths = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(span_lengths, F.lit(0), lambda acc, n_words: acc + n_words)
