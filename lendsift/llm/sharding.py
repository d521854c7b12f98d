"""Range-partition documents into size-balanced shards using size-weighted samples of the keys.

A document's key is its text hash followed by its id hash, so each shard is a shuffled sample of
the corpus in which identical texts are adjacent. The key space is split into many more ranges than
shards, and each shard consists of consecutive ranges. Tasks process ranges rather than whole
shards, which would be terabytes each for a 100 TB corpus. Executors run only built-in functions.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate, groupby, pairwise

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from lendsift.llm.columns import DOC_ID, TEXT, literal_array, range_index
from lendsift.sources.locations import Location
from lendsift.sources.workspace import scratch_space

SIZE, SHARD, SLOT = "size", "shard", "slot"

# Bytes per record in addition to its text.
RECORD_OVERHEAD = 16

RANGES_PER_SHARD = 64
RANGE_BYTES = 256 << 20
# These two settings bound the sample size and the range table, regardless of corpus size.
MAX_RANGES = 100_000
SAMPLES_PER_RANGE = 8
# A range is split while it is larger than this multiple of the target range size.
OVERSIZE_FACTOR = 2
# Maximum shift of a shard boundary, as a fraction of shard size, to keep identical texts together.
GROUP_SLACK = 0.05

_HASH_DIGITS = 16


def assign_shards(docs: DataFrame, n_shards: int) -> DataFrame:
    """Add each row's ``size`` in bytes, its ``shard`` and its ``slot`` (position in the shard).

    Shards and slots are zero-based, and slots are contiguous. Identical texts share a shard unless
    that would cause skew, in which case they are split by id. Rows with the same text and id always
    get consecutive slots in one shard. Null text is treated as empty, and null ids as one distinct
    id. Texts are never split, so one that exceeds the target shard size produces a larger shard.
    With too few rows the trailing shards are empty, and empty input returns no rows. The result is
    independent of input order and partitioning. Existing ``size``, ``shard`` and ``slot`` columns
    are replaced, and other columns pass through.
    """
    if not 1 <= n_shards <= MAX_RANGES:
        raise ValueError(
            f"the number of shards must be from 1 to {MAX_RANGES}, not {n_shards}"
        )
    text = F.coalesce(F.col(TEXT).cast("string"), F.lit(""))
    key = F.concat(_hex_hash(text), _hex_hash(F.col(DOC_ID)))
    with_size = docs.withColumn(
        SIZE, F.octet_length(text).cast("bigint") + RECORD_OVERHEAD
    )
    with scratch_space(docs.sparkSession) as scratch:
        totals = F.sum(SIZE).alias(SIZE), F.count("*").alias("n_rows")
        key_stats = scratch.store(
            with_size.groupBy(key.alias("key")).agg(*totals), "keys"
        )
        ranges = _build_balanced_ranges(key_stats, n_shards)

    shards, slot_offsets = [], []
    for shard, (start, end) in enumerate(pairwise(_shard_bounds(ranges, n_shards))):
        shards += [shard] * (end - start)
        slot_offsets += list(
            accumulate((r.n_rows for r in ranges[start:end]), initial=0)
        )[:-1]
    # ``slot`` temporarily holds the row's range index, and then the first slot of that range.
    assigned = with_size.withColumn(SLOT, _range_of(key, ranges)).withColumns(
        {
            SHARD: F.get(literal_array(shards, "int"), SLOT),
            SLOT: F.get(literal_array(slot_offsets, "bigint"), SLOT),
        }
    )
    offset_in_range = (
        F.row_number().over(Window.partitionBy(SHARD, SLOT).orderBy(key)) - 1
    )
    return assigned.withColumn(SLOT, F.col(SLOT) + offset_in_range)


def write_shards(docs: DataFrame, n_shards: int, output_path: str) -> DataFrame:
    """Write the output of ``assign_shards`` as a new table partitioned by shard, and return it.

    Reading a shard's files in filename order yields its rows in slot order.
    """
    sorted_docs = assign_shards(docs, n_shards).orderBy(SHARD, SLOT)
    table = Location(docs.sparkSession, output_path)
    with table.publishing() as staging:
        sorted_docs.write.partitionBy(SHARD).parquet(staging.path)
    return table.read_table(sorted_docs.schema)


def _hex_hash(value: Column) -> Column:
    return F.lpad(F.hex(F.xxhash64(value)), _HASH_DIGITS, "0")


def _range_of(key: Column, ranges: Sequence[Row]) -> Column:
    return range_index(key, [r.low for r in ranges[1:]], "string")


def _collect_range_stats(
    key_stats: DataFrame, split_points: Sequence[str]
) -> list[Row]:
    """Collect the min and max key and exact totals of each non-empty range, in key order."""
    per_range = key_stats.groupBy(
        range_index(F.col("key"), split_points, "string").alias("range")
    )
    bounds = F.min("key").alias("low"), F.max("key").alias("high")
    totals = F.sum(SIZE).alias(SIZE), F.sum("n_rows").alias("n_rows")
    return sorted(per_range.agg(*bounds, *totals).collect())


def _build_balanced_ranges(key_stats: DataFrame, n_shards: int) -> list[Row]:
    """Split the key space into ranges, repeating if huge texts leave too few for the shards."""
    ranges = _collect_range_stats(key_stats, [])
    prev_count = 0
    while prev_count < len(ranges) <= n_shards:
        ranges, prev_count = _split_oversized_ranges(key_stats, ranges, n_shards), len(
            ranges
        )
    return ranges


def _split_oversized_ranges(
    key_stats: DataFrame, ranges: list[Row], n_shards: int
) -> list[Row]:
    """Split multi-key ranges evenly by size until only single-key ranges are oversized."""
    total_size = sum(r.size for r in ranges if r.low != r.high)
    target_size = total_size / min(
        max(RANGES_PER_SHARD * n_shards, total_size // RANGE_BYTES), MAX_RANGES
    )
    while oversized := [
        index
        for index, r in enumerate(ranges)
        if r.size > OVERSIZE_FACTOR * target_size and r.low != r.high
    ]:
        split_points = {r.low for r in ranges[1:]}
        split_points.update(
            _sample_split_points(key_stats, ranges, oversized, target_size)
        )
        # Always split off an oversized range's last key, so the loop terminates for any sample.
        split_points.update(ranges[index].high for index in oversized)
        ranges = _collect_range_stats(key_stats, sorted(split_points))
    return ranges


def _sample_split_points(
    key_stats: DataFrame,
    ranges: Sequence[Row],
    oversized: Sequence[int],
    target_size: float,
) -> Iterator[str]:
    """Yield size-weighted sample quantiles, about ``target_size`` bytes apart, in oversized ranges."""
    bytes_per_sample = target_size / SAMPLES_PER_RANGE
    uniform_hash = F.pmod(F.xxhash64("key", F.lit(len(ranges))), F.lit(2**40)) / 2**40
    sample = key_stats.filter(uniform_hash * bytes_per_sample < F.col(SIZE))
    sample = sample.select(_range_of(F.col("key"), ranges).alias("range"), "key", SIZE)
    sample = sample.filter(
        F.array_contains(literal_array(oversized, "int"), F.col("range"))
    )
    for _, range_rows in groupby(sorted(sample.collect()), lambda row: row.range):
        running_size = 0.0
        for row in range_rows:
            weight = max(row.size, bytes_per_sample)
            if running_size + weight > target_size:
                yield row.key
                running_size = 0.0
            running_size += weight


def _shard_bounds(ranges: Sequence[Row], n_shards: int) -> list[int]:
    """Return the index of each shard's first range, followed by the total number of ranges."""
    byte_offsets = list(accumulate((r.size for r in ranges), initial=0))
    all_bounds = range(len(ranges) + 1)
    text_bounds = [
        bound
        for bound in all_bounds
        if bound in (0, len(ranges))
        or ranges[bound - 1].high[:_HASH_DIGITS] != ranges[bound].low[:_HASH_DIGITS]
    ]

    def find_nearest_bound(bounds: Sequence[int], target_offset: float) -> int:
        index = bisect_left(bounds, target_offset, key=byte_offsets.__getitem__)
        candidates = bounds[max(index - 1, 0) : index + 1]
        return min(
            candidates, key=lambda bound: abs(byte_offsets[bound] - target_offset)
        )

    shard_starts = [0]
    for n_remaining in range(n_shards, 1, -1):
        target_size = (byte_offsets[-1] - byte_offsets[shard_starts[-1]]) / n_remaining
        target_offset = byte_offsets[shard_starts[-1]] + target_size
        bound = find_nearest_bound(text_bounds, target_offset)
        if abs(byte_offsets[bound] - target_offset) > GROUP_SLACK * target_size:
            bound = find_nearest_bound(all_bounds, target_offset)
        # Give this shard and each remaining shard at least one range, if there are enough ranges.
        bound = max(min(bound, len(ranges) - n_remaining + 1), shard_starts[-1] + 1)
        shard_starts.append(min(bound, len(ranges)))
    return [*shard_starts, len(ranges)]
