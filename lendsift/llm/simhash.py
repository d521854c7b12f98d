"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing.

The bitmasks of a covering family (Pagh, "Locality-sensitive Hashing without False Negatives", SODA
2016) are built so that any set of ``radius`` bits is masked out by at least one of them. Two
fingerprints within that Hamming distance always share a bucket, so there are no false negatives.

Documents with identical fingerprints collapse into one node. Oversized buckets are split
recursively on their masked-out bits, which preserves the guarantee and bounds the bucket size.
"""

from functools import partial, reduce
from itertools import cycle, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendsift.llm.columns import DOC_ID, document_key, unique_column_name, utf8_bytes
from lendsift.llm.components import COMPONENT, connected_components
from lendsift.llm.tasks import limit_arrow_batch_size, elementwise_udf
from lendsift.operators.joins import join_on_key
from lendsift.sources.workspace import ScratchSpace, materialize, scratch_space

FINGERPRINT = "fingerprint"
COMPONENT_ID = "component_id"

SHINGLE_WORDS = 3
RADIUS = 3
MAX_BUCKET = 4096
HASH_SEED = 42
N_BITS = 64

_MEMBER, _FIRST = "member", "first"


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    max_bucket_size: int = MAX_BUCKET,
) -> DataFrame:
    """Return the ``doc_id``, 64-bit ``fingerprint`` and group ``component_id`` of each row.

    Fingerprints within Hamming distance ``radius`` are connected, and each connected component is
    identified by its smallest ``doc_id``. ``max_bucket_size`` bounds the work per bucket and does
    not affect the result. Texts are never truncated; null, empty and blank texts get fingerprint
    zero and are grouped as usual. Duplicate rows are preserved, a group with only null ids gets a
    null ``component_id``, and empty input returns no rows. Only ``doc_id`` and ``text`` are read.
    """
    members = materialize(
        _compute_fingerprints(docs, F.col(DOC_ID), shingle_words), "simhashes"
    )
    with scratch_space(docs.sparkSession) as scratch:
        representatives = materialize(
            _find_group_representatives(members, radius, max_bucket_size, scratch),
            "groups",
        )
    grouped = join_on_key(members, representatives, FINGERPRINT, unique_right=True)
    return grouped.select(_MEMBER, FINGERPRINT, _FIRST).toDF(
        DOC_ID, FINGERPRINT, COMPONENT_ID
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    max_bucket_size: int = MAX_BUCKET,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``find_near_duplicate_groups`` group.

    The row with the smallest ``doc_id`` is kept, with nulls ordered last. Ties are broken by a hash
    of the text, then arbitrarily. Empty input returns no rows.
    """
    key_col = unique_column_name(docs, "_document")
    doc_key = F.struct(*document_key())
    with scratch_space(docs.sparkSession) as scratch:
        members = scratch.store(
            _compute_fingerprints(docs, doc_key, shingle_words), "simhashes"
        )
        representatives = _find_group_representatives(
            members, radius, max_bucket_size, scratch
        )
        keys_to_keep = materialize(
            representatives.select(F.col(_FIRST).alias(key_col)).distinct(), "kept"
        )
    row_num_col = unique_column_name(docs, "_copy")
    # Spark also applies this window group limit before the shuffle, which the join then reuses.
    row_num = F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    deduplicated = (
        docs.withColumn(key_col, doc_key)
        .withColumn(row_num_col, row_num)
        .filter(F.col(row_num_col) == 1)
    )
    return deduplicated.join(keys_to_keep, key_col, "left_semi").drop(
        key_col, row_num_col
    )


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    Lowercasing and whitespace splitting are ASCII-only. Every occurrence of a shingle is counted,
    and a text with fewer than ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    digests = b"".join(
        map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
    )
    bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, N_BITS)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
    return int.from_bytes(np.packbits(majority).tobytes(), signed=True)


def covering_masks(radius: int, fixed_bits: int = 0) -> list[int]:
    """Return a covering family of signed bitmasks that all include ``fixed_bits``.

    Any ``radius`` of the remaining bits are all cleared in at least one mask. Each remaining bit is
    assigned a binary vector of length ``radius + 1``, and a hash table's mask sets the bits whose
    vector has an odd dot product with the table id. Since ``radius`` vectors cannot span the
    space, some non-zero table id is orthogonal to all of them.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    bit_values = [1 << bit for bit in range(N_BITS - 1)] + [-(1 << N_BITS - 1)]
    free_bits = list(
        zip((value for value in bit_values if not fixed_bits & value), cycle(vectors))
    )
    table_masks = (
        sum(value for value, vector in free_bits if (vector & table_id).bit_count() % 2)
        for table_id in vectors
    )
    return sorted({fixed_bits | mask for mask in table_masks})


def spanning_links(bucket: list[int], radius: int) -> list[tuple[int, int]]:
    """Return edges connecting the fingerprints within ``radius``, at most one per fingerprint.

    The edges form a forest with the same connected components as the full set of matching pairs.
    """
    unvisited = np.sort(np.array(bucket, np.int64))
    edges = []
    while len(unvisited) > 1:
        root, unvisited = int(unvisited[0]), unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            in_radius = (
                np.bitwise_count((unvisited ^ frontier.pop()).view(np.uint64)) <= radius
            )
            neighbours = unvisited[in_radius].tolist()
            unvisited = unvisited[~in_radius]
            frontier += neighbours
            edges += zip(repeat(root), neighbours)
    return edges


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, max_bucket_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Return edges between distinct ``fingerprint`` values in the same near-duplicate group.

    The edges yield the same connected components as the full set of pairs within ``radius``.
    """
    if max_bucket_size < 2 ** (radius + 1):
        raise ValueError(
            f"buckets can't be split below {2 ** (radius + 1)} fingerprints"
        )
    oversized, masks, bounded_entries = (
        fingerprints.select(FINGERPRINT, F.lit(0).alias("mask")),
        [0],
        [],
    )
    while masks:
        entries = _refine_buckets(oversized, masks, radius)
        counts = (
            entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
        )
        candidates = join_on_key(
            entries, scratch.store(counts, "buckets"), "bucket", unique_right=True
        )
        candidates = scratch.store(candidates, "entries")
        bounded_entries.append(candidates.filter(F.col("size") <= max_bucket_size))
        oversized = candidates.filter(F.col("size") > max_bucket_size)
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]

    edges_udf = elementwise_udf(
        partial(spanning_links, radius=radius), "array<struct<a:long, b:long>>"
    )
    members = F.collect_set(FINGERPRINT).alias("members")
    buckets_by_level = (
        entries.groupBy("bucket").agg(members) for entries in bounded_entries
    )
    buckets = reduce(lambda acc, df: acc.union(df), buckets_by_level)
    return limit_arrow_batch_size(buckets).select(F.inline(edges_udf("members")))


def _refine_buckets(entries: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Assign each fingerprint one ``bucket`` per mask in its current mask's covering family."""
    map_entries = (
        f"{mask}L, array({', '.join(f'{child_mask}L' for child_mask in covering_masks(radius, mask))})"
        for mask in masks
    )
    child_masks = F.expr(f"map({', '.join(map_entries)})[mask]")
    refined = entries.select(FINGERPRINT, F.explode(child_masks).alias("mask"))
    if len(masks) > 1:
        refined = refined.distinct()
    # A hash collision merges two buckets, which only adds comparisons.
    return refined.withColumn("bucket", F.expr(f"xxhash64(mask, {FINGERPRINT} & mask)"))


def _compute_fingerprints(
    docs: DataFrame, member_key: Column, shingle_words: int
) -> DataFrame:
    simhash_udf = elementwise_udf(
        partial(simhash, shingle_words=shingle_words), "bigint"
    )
    members = limit_arrow_batch_size(docs).select(member_key, simhash_udf(utf8_bytes()))
    return members.toDF(_MEMBER, FINGERPRINT)


def _find_group_representatives(
    members: DataFrame, radius: int, max_bucket_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Map each distinct fingerprint to ``first``, the smallest member of its component."""
    nodes = scratch.store(
        members.groupBy(FINGERPRINT).agg(F.min(_MEMBER).alias(_FIRST)), "nodes"
    )
    edges = find_near_duplicate_edges(nodes, radius, max_bucket_size, scratch)
    components = connected_components(edges, scratch).toDF(FINGERPRINT, COMPONENT)
    representatives = (
        nodes.join(components, FINGERPRINT)
        .groupBy(COMPONENT)
        .agg(F.min(_FIRST).alias(_FIRST))
    )
    connected = join_on_key(
        components,
        scratch.store(representatives, "firsts"),
        COMPONENT,
        unique_right=True,
    )
    return nodes.join(components, FINGERPRINT, "left_anti").unionByName(
        connected.drop(COMPONENT)
    )
