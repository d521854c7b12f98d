"""Deduplicate passages using content-defined chunking with a gear rolling hash.

Chunk boundaries are placed at sliding-window minima of the gear hash (Xia et al., "FastCDC",
USENIX ATC 2016). Boundaries depend only on nearby bytes, so an insertion affects only adjacent
boundaries, and a shared passage produces the same chunks at any offset. Unlike a bit-mask test,
the minimum guarantees a boundary in every window, which limits how much of a duplicate passage
is missed at its edges.

Duplicate detection shuffles only digests. Texts are shuffled once, for the join with their spans.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendsift.llm.columns import (
    DOCUMENT_KEY,
    N_CHARS,
    TEXT,
    document_key,
    let,
    unique_column_name,
    utf8_bytes,
)
from lendsift.llm.tasks import limit_arrow_batch_size
from lendsift.sources.workspace import materialize

REMOVED_SPANS = "removed_spans"

# A duplicate of MIN_RUN + 2 * WINDOW + HASH_SPAN = 272 bytes (about 45 words) is always detected.
WINDOW = 48
MIN_RUN = 160
# Number of trailing bytes that affect a 16-bit gear hash; older bytes are shifted out.
HASH_SPAN = 16

_GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) for byte in range(256)]
).astype(np.uint16)
# Prefer boundaries after whitespace; boundaries inside a UTF-8 character have the highest cost.
_COST_AFTER = np.array(
    [(not bytes([byte]).isspace()) << 16 for byte in range(256)], np.uint32
)
_COST_BEFORE = np.array([(byte >> 6 == 0b10) << 17 for byte in range(256)], np.uint32)

_CHUNK_SCHEMA = (
    "digest long, ordinal long, text_hash long, start int, size int, seen boolean"
)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW,
    min_run: int = MIN_RUN,
    spans_col: str = REMOVED_SPANS,
) -> DataFrame:
    """Remove runs of duplicate chunks at least ``min_run`` bytes long from each ``text``.

    A chunk's first occurrence, in the document with the smallest ``doc_id``, is kept. Null ids
    sort last, and a hash of the text breaks ties. Shorter duplicates, such as common phrases and
    single lines, are always kept. Duplicates within a document also count, even a single word
    repeated many times. ``spans_col`` lists the ``start`` and ``end`` of each removed span as UTF-8
    byte offsets into the original text. If present, ``n_chars`` is updated for shortened texts.

    No rows are dropped, and empty input produces empty output. Null and empty texts are unchanged,
    and long texts are chunked without truncation. Rows with the same id and text count as one
    document and get the same result. Other columns pass through, but an existing ``spans_col`` is
    overwritten.
    """
    if window < 4:
        raise ValueError(
            f"a window must hold the longest character, 4 bytes, not {window}"
        )
    join_key = unique_column_name(docs, "_document")
    duplicate_spans_df = _find_duplicate_spans(
        _find_duplicate_chunks(docs, window), min_run
    )
    spans_df = duplicate_spans_df.select(F.struct(*DOCUMENT_KEY), REMOVED_SPANS).toDF(
        join_key, spans_col
    )
    keyed_df = docs.drop(spans_col).withColumn(join_key, F.struct(*document_key()))
    joined_df = keyed_df.join(materialize(spans_df, "spans"), join_key, "left").drop(
        join_key
    )

    has_spans = F.isnotnull(spans_col)
    deduped_text = let(
        utf8_bytes(), lambda text_bytes: _remove_spans(F.col(spans_col), text_bytes)
    )
    result_df = joined_df.withColumn(
        TEXT, F.when(has_spans, deduped_text).otherwise(F.col(TEXT))
    )
    if N_CHARS in docs.columns:
        n_chars = F.length(TEXT).cast(docs.schema[N_CHARS].dataType)
        result_df = result_df.withColumn(
            N_CHARS, F.when(has_spans, n_chars).otherwise(F.col(N_CHARS))
        )
    return result_df.withColumn(spans_col, F.coalesce(spans_col, F.array()))


def drop_repeated_passages(
    docs: DataFrame, window: int = WINDOW, min_run: int = MIN_RUN
) -> DataFrame:
    """Apply ``remove_repeated_passages``, then drop the spans column and any rows it left blank."""
    spans_col = unique_column_name(docs, "_spans")
    deduped_df = remove_repeated_passages(docs, window, min_run, spans_col)
    return deduped_df.filter((F.size(spans_col) == 0) | F.col(TEXT).rlike(r"\S")).drop(
        spans_col
    )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + gear[byte]`` at each byte, doubling the span on each pass."""
    hashes, span = _GEAR_TABLE[data], 1
    while span < HASH_SPAN:
        hashes[span:] += hashes[:-span] << span
        span *= 2
    return hashes


def chunk_bounds(text: bytes, window: int = WINDOW) -> list[int]:
    """Return the start offset of each chunk, followed by the end offset of the text."""
    if len(text) <= window:
        return [0, len(text)]
    data = np.frombuffer(text, np.uint8)
    costs = gear_hashes(data[:-1]) + _COST_AFTER[data[:-1]] + _COST_BEFORE[data[1:]]
    padding = np.zeros(window - 1, costs.dtype)
    window_minima = np.concatenate(
        [padding, _sliding_reduce(np.minimum, costs, window), padding]
    )
    cut_points = np.flatnonzero(
        _sliding_reduce(np.maximum, window_minima, window) == costs
    )
    return [
        0,
        *(_prune_tied_cuts(cut_points, costs[cut_points]) + 1).tolist(),
        len(text),
    ]


def _prune_tied_cuts(cut_points: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Prune runs of equal-cost cut points to the first, the last and one per ``HASH_SPAN`` bytes.

    Periodic text such as "-----" or "ha ha ha" ties once per period. Pruning splits it into
    identical chunks of whole periods, which are detected as duplicates, without producing more
    chunks than ordinary prose.
    """
    is_run_start = np.diff(costs, prepend=-1, append=-1) != 0
    indices = np.arange(len(cut_points))
    n_periods = indices - np.maximum.accumulate(indices * is_run_start[:-1])
    periods_per_chunk = -(-HASH_SPAN // np.diff(cut_points, prepend=-1))
    return cut_points[(n_periods % periods_per_chunk == 0) | is_run_start[1:]]


def _sliding_reduce(reducer: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum or maximum over each sliding window of ``width`` values."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = reducer(values[:-step], values[step:])
        span += step
    return values


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per chunk, where ``seen`` flags duplicates within the batch."""
    for batch in map(_deduplicate_documents, batches):
        digests, starts, ends, counts = [], [], [], []
        for text in batch.column(TEXT).to_pylist():
            bounds = chunk_bounds(text, window)
            # Also hash the bytes that set the start boundary, so tiny chunks rarely match by chance.
            digests += [
                xxhash.xxh3_64_intdigest(
                    text[max(start - HASH_SPAN, 0) : end], end - start
                )
                for start, end in zip(bounds, bounds[1:])
            ]
            starts += bounds[:-1]
            ends += bounds[1:]
            counts.append(len(bounds) - 1)
        digest, start = np.array(digests, np.uint64).view(np.int64), np.array(
            starts, np.int32
        )
        ordinal, text_hash = (
            np.repeat(batch[name].to_numpy(), counts) for name in DOCUMENT_KEY
        )
        size = np.array(ends, np.int32) - start
        seen = _is_duplicate_chunk(digest, ordinal, text_hash, start)
        column_names = ["digest", *DOCUMENT_KEY, "start", "size", "seen"]
        yield pa.record_batch(
            [digest, ordinal, text_hash, start, size, seen], column_names
        )


def _deduplicate_documents(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Keep one row per document key, since chunks of duplicate rows would all go to one task."""
    keys = zip(*(batch[name].to_pylist() for name in DOCUMENT_KEY))
    index_by_key = {key: index for index, key in enumerate(keys)}
    return batch.take(pa.array(index_by_key.values(), pa.int64()))


def _is_duplicate_chunk(digests: np.ndarray, *sort_keys: np.ndarray) -> np.ndarray:
    """Return a mask of chunks whose digest also occurs strictly earlier in ``sort_keys`` order."""
    order = np.lexsort(sort_keys[::-1])
    _, first_indices, group_ids = np.unique(
        digests[order], return_index=True, return_inverse=True
    )
    first_occurrence = np.empty_like(order)
    first_occurrence[order] = order[first_indices[group_ids]]
    return np.any([key != key[first_occurrence] for key in sort_keys], axis=0)


def _find_duplicate_chunks(docs: DataFrame, window: int) -> DataFrame:
    """Return all chunks except the first occurrence of each digest."""
    texts_df = limit_arrow_batch_size(docs).select(
        *document_key(), utf8_bytes().alias(TEXT)
    )
    chunks_df = texts_df.mapInArrow(
        partial(_chunk_batches, window=window), _CHUNK_SCHEMA
    )
    # Partition known duplicates by position to avoid skew. Even if a digest occurs in a third of
    # all documents, its task receives only one row for it per batch.
    position_cols = [*DOCUMENT_KEY, "start"]
    partition_key = F.when(F.col("seen"), F.xxhash64(*position_cols)).otherwise(
        F.col("digest")
    )
    rank = F.rank().over(Window.partitionBy(partition_key).orderBy(*position_cols))
    return (
        chunks_df.withColumn("rank", rank)
        .filter("seen OR rank > 1")
        .select(*position_cols, "size")
    )


def _find_duplicate_spans(duplicates_df: DataFrame, min_run: int) -> DataFrame:
    """Merge adjacent duplicate chunks into sorted spans of at least ``min_run`` bytes per document.

    A span requires several chunks, so a single 64-bit digest collision cannot trigger a removal.
    """
    chunks_df = duplicates_df.repartition(*DOCUMENT_KEY).distinct()
    end = F.col("start") + F.col("size")
    n_bytes_kept = end - F.sum("size").over(
        Window.partitionBy(*DOCUMENT_KEY).orderBy("start")
    )
    return (
        chunks_df.withColumn("run", n_bytes_kept)
        .groupBy(*DOCUMENT_KEY, "run")
        .agg(F.min("start").alias("start"), F.max(end).alias("end"))
        .filter(F.col("end") - F.col("start") >= min_run)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias(REMOVED_SPANS)
        )
    )


def _remove_spans(spans: Column, text_bytes: Column) -> Column:
    """Remove the byte spans from ``text_bytes`` and return the remaining text."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(text_bytes))
    parts = F.zip_with(
        starts, ends, lambda start, end: text_bytes.substr(start + 1, end - start)
    )
    return F.array_join(parts.cast("array<string>"), "")
