"""Tests for atomic writes, input schema enforcement and shared scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from lendsift import schemas
from lendsift.sources.csv_files import read_exported_csv, read_csv, write_csv
from lendsift.sources.job_folder import open_job_folder
from lendsift.sources.stored_tables import AppendTable, VersionedTable
from lendsift.sources.tables import read_records
from lendsift.sources.workspace import materialize, scratch_space, get_shared_folder
from tests.odd_tables import EDGE_CASE_VALUES
from tests.support import assert_same_rows, create_dataframe, to_tuples


def test_failed_write_leaves_no_partial_output(spark, folder):
    failing_df = spark.range(100).selectExpr(
        "if(id = 99, raise_error('on purpose'), id) AS id"
    )
    with pytest.raises(Exception, match="on purpose"):
        (folder / "table").create_table(failing_df.coalesce(1))
    assert folder.names() == []


def test_concurrent_publish_keeps_first_completed_write(folder):
    with pytest.raises(FileExistsError, match="another writer"):
        with (folder / "value.json").publishing() as staging_file:
            staging_file.write_json("slow")
            (folder / "value.json").publish_json(lambda: "fast")
    assert (folder / "value.json").publish_json(lambda: "late") == "fast"
    assert folder.names() == ["value.json"]


def test_job_folder_rejects_changed_or_missing_input(spark, tmp_path):
    input_path = tmp_path / "input.csv"
    output_path = str(tmp_path / "out")
    with pytest.raises(FileNotFoundError):
        open_job_folder(spark, output_path, [str(input_path)])
    input_path.write_text("ID\n")
    for _ in range(2):
        open_job_folder(spark, output_path, [str(input_path)], sizes=(1, 2))
    input_path.write_text("ID\n1\n")
    with pytest.raises(FileExistsError, match="other inputs"):
        open_job_folder(spark, output_path, [str(input_path)], sizes=(1, 2))


def test_table_writes_are_idempotent_per_batch_id(spark, folder):
    schema = StructType.fromDDL("id bigint")
    append_table = AppendTable(folder / "a", schema)
    versioned_table = VersionedTable(folder / "v", schema)
    assert to_tuples(append_table.read()) == to_tuples(versioned_table.read()) == []
    for batch_id, value in [(9, 1), (10, 2), (10, 3)]:
        append_table.append(batch_id, spark.range(value, value + 1))
        versioned_table.commit(batch_id, spark.range(value, value + 1))
    assert_same_rows(append_table.read(), [(1,), (2,)])
    assert_same_rows(versioned_table.read(), [(2,)])


def test_csv_round_trips_edge_case_strings_in_first_and_last_columns(spark, folder):
    texts = [text for text in EDGE_CASE_VALUES["string"] if text] + [
        "\r",
        "a\rb",
        "\0",
        "first",
        "last",
    ]
    records = [*zip(texts, texts), ("first", "last"), (None, None)]
    df = create_dataframe(spark, records, "first string, last string")
    path = (folder / "csv").path
    write_csv(df, path)
    assert_same_rows(read_exported_csv(spark, path, df.schema), records)


def read_in_blocks(spark, csv_path, content, block_bytes, multiline=False):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    csv_path.write_bytes(f"ID,MONTHS_BALANCE,STATUS\n{content}".encode())
    return read_csv(session, str(csv_path), schemas.CREDIT, multiline)


@pytest.mark.parametrize("block_bytes", [100, 1 << 27])
def test_handles_mixed_line_endings_and_blank_lines_at_any_partition_size(
    spark, tmp_path, block_bytes
):
    content = '1,0,P\r\n\n   \n2,0,"a,""b"\n3,0,P\r' * 20
    actual_df = read_in_blocks(spark, tmp_path / "credit.csv", content, block_bytes)
    assert_same_rows(actual_df, [(1, 0, "P"), (2, 0, 'a,"b'), (3, 0, "P")] * 20)
    assert (actual_df.rdd.getNumPartitions() > 1) == (block_bytes == 100)


@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize("block_bytes", [100, 1 << 27])
def test_duplicate_header_raises_at_any_partition_size(
    spark, tmp_path, block_bytes, multiline
):
    content = "1,0,P\n" * 50 + "ID,MONTHS_BALANCE,STATUS\n2,0,P\n"
    with pytest.raises(Exception, match="credit.csv"):
        read_in_blocks(
            spark, tmp_path / "credit.csv", content, block_bytes, multiline
        ).collect()


@pytest.mark.parametrize("block_bytes", [100, 1 << 27])
def test_embedded_newlines_require_multiline_option(spark, tmp_path, block_bytes):
    csv_path = tmp_path / "credit.csv"
    content = '1,0,"two\nlines"\n' * 30
    actual_df = read_in_blocks(spark, csv_path, content, block_bytes, multiline=True)
    assert_same_rows(actual_df, [(1, 0, "two\nlines")] * 30)
    with pytest.raises(Exception, match="credit.csv"):
        read_in_blocks(spark, csv_path, content, block_bytes).collect()


# Both inputs are synthetic and intentionally malformed.
@pytest.mark.parametrize(
    "content",
    ["ID,STATUS,MONTHS_BALANCE\n1,0,0\n", "ID,MONTHS_BALANCE,STATUS\n1,n/a,P\n"],
)
def test_csv_schema_mismatch_raises(spark, tmp_path, content):
    (tmp_path / "credit.csv").write_text(content)
    with pytest.raises(Exception, match="credit.csv"):
        read_records(spark, str(tmp_path), schemas.CREDIT, "csv").collect()


def test_materialize_writes_to_shared_folder(spark):
    [file_uri] = materialize(spark.range(0, 3, 1, 1), "numbers").inputFiles()
    assert Path(file_uri.removeprefix("file:")).is_relative_to(
        get_shared_folder(spark).path.removeprefix("file:")
    )


def test_scratch_space_is_cleaned_up_on_exception(spark):
    with pytest.raises(KeyError), scratch_space(spark) as scratch:
        assert scratch.store(spark.range(3), "numbers").count() == 3
        raise KeyError
    assert not scratch.folder.exists()


def test_version_cleanup_preserves_versions_from_other_runs(spark, folder):
    for versions in ([0, 1], [2, 3, 4]):
        table = VersionedTable(folder, StructType.fromDDL("id bigint"))
        for version in versions:
            table.commit(version, spark.range(1))
    assert sorted(folder.names()) == [f"version={number}" for number in (0, 1, 3, 4)]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    mock_session = SimpleNamespace(sparkContext=mock_context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_session)
    mock_session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert get_shared_folder(mock_session).path == "hdfs:///shared"
