import random
import re
from itertools import combinations

import pytest
import xxhash

from lendsift.llm.components import connected_components
from lendsift.llm.simhash import (
    find_near_duplicate_edges,
    covering_masks,
    drop_near_duplicates,
    find_near_duplicate_groups,
    spanning_links,
)
from lendsift.sources.workspace import scratch_space
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.support import assert_same_rows, create_dataframe, to_tuples

UINT64_MASK = 2**64 - 1


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        f"{xxhash.xxh64(' '.join(shingle).encode(), 42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def find_connected_components(edges):
    """Return the connected components by merging node sets one edge at a time."""
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, frozenset([src])) | component_by_node.get(
            dst, frozenset([dst])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def find_pairs_within_radius(fingerprints, radius=3):
    pairs = combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) & UINT64_MASK).bit_count() <= radius]


def expected_groups(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    groups = find_connected_components(
        [*find_pairs_within_radius(set(fingerprints)), *zip(fingerprints, fingerprints)]
    )
    for group in groups:
        members = [
            (row[0], fingerprint)
            for row, fingerprint in zip(rows, fingerprints)
            if fingerprint in group
        ]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        yield from ((*member, min_doc_id) for member in members)


def generate_near_duplicates():
    rng, rows = random.Random(1), []
    for seed in range(10):
        words = generate_text(400, seed).split(" ")
        for _ in range(seed + 1):
            rows.append((1000 - len(rows), " ".join(words)))
            words[rng.randrange(len(words))] = "changed"
    return rows


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_radius(radius):
    for fixed_bits in (0, covering_masks(3)[0]):
        masks = covering_masks(radius, fixed_bits)
        free_bits = [1 << bit for bit in range(64) if not fixed_bits & 1 << bit]
        assert all(mask & fixed_bits == fixed_bits != mask for mask in masks)
        differences = map(sum, combinations(free_bits, radius))
        assert all(any(not mask & bits for mask in masks) for bits in differences)


def test_spanning_links_preserve_components_with_fewer_edges_than_nodes():
    bucket = [*range(-64, 64), 2**60 - 1, 2**60 - 2, 0x5555_5555]
    edges = spanning_links(bucket, 3)
    assert find_connected_components(edges) == find_connected_components(
        find_pairs_within_radius(bucket)
    ) and len(edges) < len(bucket)


@pytest.mark.parametrize("max_bucket", [16, 4096])
def test_bucket_splitting_preserves_connected_components(spark, max_bucket):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) - 2**63 for _ in range(30)]
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(0, 60, 4), rng.randint(0, 5)))
        for centre in centres * 4 + centres[:1] * 300
    }
    fingerprints_df = create_dataframe(spark, zip(fingerprints), "fingerprint bigint")
    with scratch_space(spark) as scratch:
        edges = to_tuples(
            find_near_duplicate_edges(fingerprints_df, 3, max_bucket, scratch)
        )
    assert find_connected_components(set(edges)) == find_connected_components(
        find_pairs_within_radius(fingerprints)
    )


def test_connected_components_handles_long_chains_and_high_degree_nodes(
    shuffling_spark,
):
    edges = [
        *zip(range(40), range(1, 41)),
        *((100, leaf) for leaf in range(101, 400)),
        (-1, -2),
    ]
    ignored_edges = [(None, 5), (-9, -9), (1, 0)]
    edges_df = create_dataframe(
        shuffling_spark, edges + ignored_edges, "a bigint, b bigint"
    )
    with scratch_space(shuffling_spark) as scratch:
        actual = to_tuples(connected_components(edges_df, scratch))
    assert find_connected_components(actual) == find_connected_components(edges)
    assert len(actual) == 343 and len({component for _, component in actual}) == 3


def test_near_duplicate_groups_match_brute_force_reference(spark):
    rows = [*generate_near_duplicates(), *EDGE_CASE_ROWS]
    docs = with_extra_columns(
        create_documents_df(spark, rows), "fingerprint", "component_id", "member"
    )
    actual = to_tuples(find_near_duplicate_groups(docs))
    expected = list(expected_groups(rows))
    assert_same_rows(
        [
            (doc_id, fingerprint & UINT64_MASK, group)
            for doc_id, fingerprint, group in actual
        ],
        expected,
    )
    assert len({group for *_, group in expected}) + 20 < len(
        {fingerprint for _, fingerprint, _ in expected}
    )


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    text_a, text_b, text_c = (generate_text(100, seed) for seed in (1, 2, 3))
    rows = [
        (5, text_a),
        (4, text_a.upper().replace("É", "é").replace("Ü", "ü")),
        (None, text_a),
    ]
    rows += [
        (4, text_b),
        (4, text_b),
        (None, text_c),
        (None, text_c),
        (9, None),
        (8, " "),
    ]
    docs = with_extra_columns(
        create_documents_df(spark, rows), "_document", "_copy", "fingerprint"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(*rows[i], "_document", "_copy") for i in (1, 3, 5, 8)]
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "_document", "_copy"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert to_tuples(find_near_duplicate_groups(create_documents_df(spark, []))) == []
    assert to_tuples(drop_near_duplicates(create_documents_df(spark, []))) == []
