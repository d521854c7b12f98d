"""Lempel-Ziv phrase fingerprints, based on Raff and Nicholas, "An Alternative to NCD" (KDD 2017).

Texts that compress well together have similar phrase dictionaries. A fingerprint is a bottom-k
sketch of a text's dictionary, used to estimate the Jaccard similarity of two dictionaries.
Neither computing nor comparing fingerprints requires a shuffle.
"""

from collections.abc import Mapping
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendsift.llm.columns import TEXT, text_or_empty, unique_column_name
from lendsift.llm.tasks import limit_arrow_batch_size

FINGERPRINT = "fingerprint"
# Gives similarity estimates with a standard error of at most 0.032.
SIGNATURE_SIZE = 256

# The shifts and multipliers of the SplitMix64 finaliser.
_MIXING_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


def add_fingerprints(
    df: DataFrame,
    text_cols: Mapping[str, str] | None = None,
    size: int = SIGNATURE_SIZE,
) -> DataFrame:
    """Add fingerprint columns, each an ascending array of at most ``size`` phrase hashes.

    ``text_cols`` maps each output column to its source text column; by default ``fingerprint`` is
    computed from ``text``. Texts are never truncated, and duplicates within a batch are parsed only
    once. Null and empty texts get an empty fingerprint. All rows are kept, including duplicates,
    and empty input produces empty output. Other columns pass through unless overwritten by an
    output column.
    """
    text_cols = text_cols or {FINGERPRINT: TEXT}

    def compute_signatures(*columns: pa.Array) -> pa.Array:
        cached_signature = cache(partial(signature, size=size))
        text_rows = zip(*(column.to_pylist() for column in columns))
        signatures = [list(map(cached_signature, row)) for row in text_rows]
        return pa.array(signatures, pa.list_(pa.list_(pa.int32())))

    temp_col = unique_column_name(df, "_signatures")
    signatures = F.arrow_udf(compute_signatures, "array<array<int>>")(
        *map(text_or_empty, text_cols.values())
    )
    output_cols = {name: F.col(temp_col)[index] for index, name in enumerate(text_cols)}
    return (
        limit_arrow_batch_size(df)
        .withColumn(temp_col, signatures)
        .withColumns(output_cols)
        .drop(temp_col)
    )


def jaccard_similarity(
    left: Column | str, right: Column | str, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrase sets; two empty texts give 1.

    The smallest hashes of the union are a uniform sample of it, and each fingerprint shows
    exactly which of the sampled hashes occur in its text.
    """
    # Avoid lambdas so Spark can compile these set operations for unboxed integers.
    sample = F.slice(F.sort_array(F.array_union(left, right)), 1, size)
    n_unshared = F.size(F.array_except(sample, F.array_intersect(left, right)))
    return 1 - n_unshared / F.greatest(F.size(sample), F.lit(1))


def as_hex(fingerprint: Column | str) -> Column:
    """Encode a fingerprint as a string with eight lowercase hex digits per hash."""
    hex_hashes = F.transform(fingerprint, lambda value: F.lpad(F.hex(value), 8, "0"))
    return F.lower(F.array_join(hex_hashes, ""))


def phrase_lengths(text: str) -> list[int]:
    """Return the LZ78 phrase lengths.

    Each phrase is the shortest prefix of the remaining text that is not yet in the dictionary.
    """
    trie = node = {}
    lengths, length = [], 1
    for character in text:
        if character in node:
            node = node[character]
            length += 1
        else:
            node[character] = {}
            lengths.append(length)
            node, length = trie, 1
    return lengths


def signature(text: str, size: int) -> np.ndarray:
    """Return the ``size`` smallest distinct phrase hashes in ascending order."""
    sorted_hashes = np.sort(_phrase_hashes(text))
    is_first_occurrence = np.ones(len(sorted_hashes), bool)
    is_first_occurrence[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    return sorted_hashes[is_first_occurrence][:size].copy()


def _phrase_hashes(text: str) -> np.ndarray:
    """Compute 31-bit hashes of all phrases using vectorised operations.

    Each code point is mixed with its position in the phrase, then summed per phrase.
    """
    lengths = np.fromiter(phrase_lengths(text), np.int64)
    starts = lengths.cumsum() - lengths
    starts_per_char = starts.repeat(lengths)
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")[: len(starts_per_char)]
    positions = np.arange(1, len(code_points) + 1) - starts_per_char
    mixed = (positions << 32 | code_points).view(np.uint64)
    for shift, multiplier in _MIXING_STEPS:
        mixed ^= mixed >> shift
        mixed *= multiplier
    return (np.add.reduceat(mixed, starts) >> 33).astype(np.int32)
