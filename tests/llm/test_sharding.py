import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from lendsift.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, with_extra_columns
from tests.support import assert_same_rows, executed_plan, to_tuples


def generate_skewed_rows(n_rows):
    rng = random.Random(1)
    return [(n, f"{n} " + "x" * int(rng.lognormvariate(4, 1))) for n in range(n_rows)]


def collect_validated_shards(sharded_df):
    """Collect rows by shard, asserting that sizes are correct and slots are contiguous."""
    shards = defaultdict(list)
    for row in sharded_df.select("doc_id", "text", "size", "shard", "slot").collect():
        assert row.size == len((row.text or "").encode()) + 16
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in rows) == [*range(len(rows))]
        for rows in shards.values()
    )
    return shards


def assert_balanced(shards, n_shards, tolerance):
    sizes = [sum(row.size for row in shards[shard]) for shard in range(n_shards)]
    assert len(shards) == n_shards
    assert sizes == pytest.approx([sum(sizes) / n_shards] * n_shards, rel=tolerance)


def test_shards_are_balanced_and_colocate_small_duplicate_groups(spark):
    rows = generate_skewed_rows(4000)
    rows += [(10_000 + n, rows[n % 200][1]) for n in range(1000)]
    shards = collect_validated_shards(
        assign_shards(create_documents_df(spark, rows), 8)
    )
    assert_balanced(shards, 8, 0.04)
    shards_per_text = Counter(
        text for rows in shards.values() for text in {row.text for row in rows}
    )
    assert set(shards_per_text.values()) == {1}


@pytest.mark.parametrize(
    "hot_row", [lambda n: (-n, "x" * 100), lambda n: (None, f"{n:100}")]
)
def test_skewed_text_or_id_is_split_across_shards(spark, hot_row):
    rows = generate_skewed_rows(4000) + [hot_row(n) for n in range(1, 2001)]
    assert_balanced(
        collect_validated_shards(assign_shards(create_documents_df(spark, rows), 10)),
        10,
        0.07,
    )


def test_assignment_is_independent_of_input_order_and_partitioning(spark):
    rows = generate_skewed_rows(500)
    input_dfs = create_documents_df(spark, rows, 1), create_documents_df(
        spark, rows[::-1], 5
    )
    assert_same_rows(*(assign_shards(docs, 4) for docs in input_dfs))


def test_preserves_edge_case_rows_and_handles_column_name_collisions(spark):
    docs = with_extra_columns(
        create_documents_df(spark, EDGE_CASE_ROWS),
        "shard",
        "slot",
        "size",
        "key",
        "range",
    )
    sharded_df = assign_shards(docs, 5)
    assert sorted(collect_validated_shards(sharded_df)) == [*range(5)]
    assert_same_rows(*(df.drop("shard", "slot", "size") for df in (sharded_df, docs)))
    assert not re.search("Python|Arrow|SinglePartition", executed_plan(sharded_df))


def test_fewer_rows_than_shards_leaves_trailing_shards_empty(spark):
    assert sorted(
        collect_validated_shards(
            assign_shards(create_documents_df(spark, generate_skewed_rows(3)), 40)
        )
    ) == [0, 1, 2]
    assert to_tuples(assign_shards(create_documents_df(spark, []), 40)) == []


def test_written_shards_are_sorted_by_slot(wide_spark, tmp_path):
    rows = generate_skewed_rows(300)
    written_df = write_shards(
        create_documents_df(wide_spark, rows), 2, str(tmp_path / "shards")
    )
    assert_same_rows(written_df.select("doc_id", "text"), rows)
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) > 1 and slots == [*range(len(slots))]
