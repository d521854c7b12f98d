"""Pack documents into training sequences with best-two-fit, splitting only oversized documents.

Best-two-fit (Friesen and Langston, "Analysis of a Compound Bin Packing Algorithm", 1991) fills a
bin with the largest pieces that fit, then swaps its smallest piece for the two unpacked pieces
that best fill the resulting space. Pieces are hash-partitioned into groups of bounded size, which
are packed in parallel using only the piece lengths. Each group has the same length distribution
as the corpus, so partitioning costs about one partially filled sequence per group.
"""

import math
from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendsift.llm.columns import DOC_ID, let, unique_column_name
from lendsift.llm.merges import ID_BYTES, pack_id
from lendsift.llm.tokenizing import IDS, n_tokens
from lendsift.sources.workspace import materialize

PIECE, START, LENGTH = "piece", "start", "length"
SEQUENCE_ID, OFFSET = "sequence_id", "offset"

GROUP_SIZE = 20_000


def split_into_pieces(encoded: DataFrame, capacity: int, end_id: int) -> DataFrame:
    """Append ``end_id`` to each document's ``ids`` and split those longer than ``capacity``.

    Each piece has ``doc_id``, a zero-based ``piece`` index, its ``start`` in the document,
    ``length`` and ``ids``. Only a document's last piece can be shorter than the capacity. Null
    ``ids`` are treated as empty, so every row yields at least one piece, including duplicates and
    rows with a null ``doc_id``. No other column is read.
    """

    def build_pieces(ids: Column) -> Column:
        def build_piece(start: Column, index: Column) -> Column:
            piece_ids = ids.substr(
                (start * ID_BYTES + 1).cast("int"), F.lit(capacity * ID_BYTES)
            )
            return F.struct(
                index.alias(PIECE), start.alias(START), piece_ids.alias(IDS)
            )

        return F.transform(
            F.sequence(F.lit(0), n_tokens(ids) - 1, F.lit(capacity)), build_piece
        )

    terminated_ids = F.concat(F.coalesce(IDS, F.lit(b"")), F.lit(pack_id(end_id)))
    pieces = encoded.select(DOC_ID, F.inline_outer(let(terminated_ids, build_pieces)))
    return pieces.select(DOC_ID, PIECE, START, n_tokens().alias(LENGTH), IDS)


def pack(pieces: DataFrame, capacity: int, group_size: int = GROUP_SIZE) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, packing contiguously from 0.

    The total ``length`` of a sequence never exceeds ``capacity``. A length that is null, below 1
    or above the capacity raises ``ValueError``. Ties in length are broken by input order. Every
    row, including duplicates, is assigned exactly once, so empty input returns no rows. Existing
    ``sequence_id`` and ``offset`` columns are replaced, and other columns pass through. Pieces and
    assignments are materialised, so the result is stable across repeated reads.
    """
    row_id = unique_column_name(pieces, "_row")
    indexed = pieces.drop(SEQUENCE_ID, OFFSET).withColumn(
        row_id, F.monotonically_increasing_id()
    )
    materialized = materialize(indexed, "pieces")
    has_valid_length = F.col(LENGTH).between(1, capacity)
    n_pieces, n_valid = materialized.agg(
        F.count("*"), F.count_if(has_valid_length)
    ).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces have no length from 1 to {capacity}"
        )

    def pack_group(group: pa.Table) -> pa.Table:
        sorted_group = group.sort_by(row_id)
        row_ids = sorted_group[row_id].to_pylist()
        lengths = sorted_group[LENGTH].to_pylist()
        # Use the first piece's row id as the sequence id, so groups need no coordination.
        assignments = [
            (row_ids[item], row_ids[items[0]], offset)
            for items in best_two_fit(lengths, capacity)
            for item, offset in zip(
                items, accumulate((lengths[i] for i in items), initial=0)
            )
        ]
        return pa.table(
            list(map(pa.array, zip(*assignments))), [row_id, SEQUENCE_ID, OFFSET]
        )

    group_id = F.pmod(
        F.xxhash64(row_id), F.lit(max(math.ceil(n_pieces / group_size), 1))
    )
    groups = materialized.select(row_id, LENGTH, group_id.alias("group")).groupBy(
        "group"
    )
    assignments = groups.applyInArrow(
        pack_group, f"{row_id} long, {SEQUENCE_ID} long, {OFFSET} long"
    )
    return materialized.join(materialize(assignments, "places"), row_id).drop(row_id)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct(OFFSET, DOC_ID, IDS))).alias(
        "pieces"
    )
    ids = F.aggregate(
        f"pieces.{IDS}", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    sequences = packed.groupBy(SEQUENCE_ID).agg(sorted_pieces)
    assembled = sequences.select(
        SEQUENCE_ID, ids, f"pieces.{DOC_ID}", f"pieces.{OFFSET}"
    )
    return assembled.toDF(SEQUENCE_ID, IDS, "doc_ids", "offsets")


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield each packed bin as a list of indices into ``lengths``."""
    unpacked = _LengthIndex(lengths)
    while unpacked.lengths:
        items, free_space = [], capacity
        while length := unpacked.longest_within(free_space):
            items.append(unpacked.take(length))
            free_space -= length
        if free_space and len(items) > 1:
            min_length = lengths[items[-1]]
            pair = unpacked.fullest_pair_within(min_length + free_space)
            if sum(pair) > min_length:
                evicted = items.pop()
                items += map(unpacked.take, pair)
                unpacked.put(evicted, min_length)
        yield items


class _LengthIndex:
    """Index of unpacked pieces by length. ``lengths`` holds the available lengths, ascending."""

    def __init__(self, lengths: Sequence[int]):
        self.lengths: list[int] = []
        self._pieces: dict[int, list[int]] = defaultdict(list)
        for piece in reversed(range(len(lengths))):
            self.put(piece, lengths[piece])

    def put(self, piece: int, length: int) -> None:
        if not self._pieces[length]:
            insort(self.lengths, length)
        self._pieces[length].append(piece)

    def take(self, length: int) -> int:
        if len(self._pieces[length]) == 1:
            del self.lengths[bisect_right(self.lengths, length) - 1]
        return self._pieces[length].pop()

    def longest_within(self, limit: int) -> int | None:
        n_fitting = bisect_right(self.lengths, limit)
        return self.lengths[n_fitting - 1] if n_fitting else None

    def fullest_pair_within(self, limit: int) -> tuple[int, ...]:
        """Return the two piece lengths with the largest sum up to ``limit``, or ``()`` if none."""
        best_pair, best_sum = (), 0
        low = 0
        high = bisect_right(self.lengths, limit) - 1
        while low <= high and best_sum < limit:
            short = self.lengths[low]
            long = self.lengths[high]
            if short + long > limit:
                high = bisect_right(self.lengths, limit - short) - 1
                continue
            if short + long > best_sum and (low < high or len(self._pieces[long]) > 1):
                best_pair, best_sum = (long, short), short + long
            low += 1
        return best_pair
