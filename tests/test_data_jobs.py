"""Tests for the ingest, split, upsert and cleaning jobs: output, validation and recovery."""

import csv

import pytest

from lendsift import schemas
from lendsift.plans.cleaning import run_sparse_column_removal, run_vector_validation
from lendsift.plans.export import run_export
from lendsift.plans.ingest import run_ingest
from lendsift.plans.upsert import read_events_without_id, run_upsert
from lendsift.queries import history_sql, ingestion_sql
from lendsift.queries.history import split_by_client
from lendsift.sources.tables import table_path
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_modification_times,
    read_rows,
    run_sql,
    stopping_at,
    write_table,
)


@pytest.fixture
def raw_tables(odd_tables):
    return [
        table_path(odd_tables, name) for name in ("application_record", "credit_record")
    ]


def test_ingest_reads_csv_and_quarantines_malformed_lines(spark, tmp_path):
    # The malformed lines are synthetic test data.
    lines = [
        "ID,MONTHS_BALANCE,STATUS",
        '1,0,"open',
        '2,-1,"a,""b"',
        "",
        "3, 7,P",
        "4,,01",
        "5,0",
    ]
    (tmp_path / "march.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    source = str(tmp_path / "*.csv")
    output = str(tmp_path / "out")
    result = run_ingest(spark, source, schemas.CREDIT, output, input_format="csv")
    assert_same_rows(
        result.records, [("march.csv", 2, -1, 'a,"b'), ("march.csv", 4, None, "01")]
    )
    assert_same_rows(
        result.quarantine,
        [
            ("march.csv", '1,0,"open', "quoting", None),
            ("march.csv", "3, 7,P", "number", "months_balance"),
            ("march.csv", "5,0", "field_count", None),
        ],
    )
    assert (result.n_accepted, result.n_rejected) == (2, 3)


def test_ingest_rerun_does_not_duplicate_rows(spark, odd_tables, folder):
    def ingest():
        return run_ingest(
            spark, table_path(odd_tables, "credit_csv"), schemas.CREDIT, folder.path
        )

    with stopping_at("quarantine"):
        ingest()
    mtimes = get_modification_times((folder / "records").path)
    for _ in range(2):
        assert_matches_sql(
            ingest().records, ingestion_sql.ACCEPTED_CREDIT_REPORTS, odd_tables
        )
    assert get_modification_times((folder / "records").path) == mtimes


def test_ingest_rerun_rejects_modified_input_of_same_size(spark, tmp_path):
    source = tmp_path / "march.csv"
    output = str(tmp_path / "out")
    source.write_text("ID,MONTHS_BALANCE,STATUS\n1,0,0\n")
    run_ingest(spark, str(source), schemas.CREDIT, output, "csv")
    source.write_text("ID,MONTHS_BALANCE,STATUS\n1,0,5\n")
    with pytest.raises(FileExistsError, match="other inputs"):
        run_ingest(spark, str(source), schemas.CREDIT, output, "csv")


def test_export_writes_header_in_every_file_and_does_not_overwrite(
    spark, raw_tables, tmp_path
):
    output = tmp_path / "export"
    n_rows = run_export(spark, raw_tables[0], str(output)).count()
    for path in output.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file)
        assert header == schemas.APPLICATION.names
        n_rows -= len(records)
    assert n_rows == 0
    with pytest.raises(FileExistsError):
        run_export(spark, raw_tables[0], str(output))


def test_applicant_split_assignment_is_independent_of_other_rows(
    spark, sample_tables, tmp_path
):
    assignments = split_by_client(spark, sample_tables).toArrow()
    counts_sql = f"SELECT id, count(*) FROM ({history_sql.JOINED_ROWS}) GROUP BY id"
    assert_same_rows(
        assignments.select(["id", "n_rows"]), run_sql(counts_sql, sample_tables)
    )
    splits = assignments.to_pandas().set_index("id").side.sort_index()
    for subset in (
        splits,
        splits.iloc[: len(splits) // 2],
        splits.iloc[len(splits) // 2 :],
    ):
        assert (subset == "train").mean() == pytest.approx(
            0.8, abs=2 / len(subset) ** 0.5
        )

    table_schemas = {
        "application_record": schemas.APPLICATION,
        "credit_record": schemas.CREDIT,
    }
    for name, schema in table_schemas.items():
        write_table(
            tmp_path / f"{name}.parquet", read_rows(sample_tables, name)[::-3], schema
        )
    subset_rows = split_by_client(spark, str(tmp_path)).collect()
    assert subset_rows and all(row.side == splits[row.id] for row in subset_rows)


def test_upsert_is_order_independent_idempotent_and_resumable(
    spark, odd_tables, raw_tables, folder, tmp_path
):
    events = read_rows(odd_tables, "application_feed")
    early_feed, late_feed = (
        write_table(tmp_path / f"{i}.parquet", batch, schemas.APPLICATION_FEED)
        for i, batch in enumerate([events[:40], events[40:]])
    )
    output = folder / "out"
    with stopping_at("originals"):
        run_upsert(spark, raw_tables[0], late_feed, output.path)
    for feed in (late_feed, early_feed, early_feed):
        merged = run_upsert(spark, raw_tables[0], feed, output.path)
    assert_matches_sql(
        merged.drop("submitted_at"), ingestion_sql.MERGED_APPLICATIONS, odd_tables
    )
    null_id_df = read_events_without_id(output)
    expected = {(event["event_id"],) for event in events if event["id"] is None}
    assert_same_rows(null_id_df.select("event_id"), expected)


def test_upsert_writes_only_feed_rows_and_rerun_is_noop(spark, odd_tables, folder):
    inputs = [
        table_path(odd_tables, name)
        for name in ("application_record", "application_feed")
    ]
    run_upsert(spark, *inputs, folder.path)
    mtimes = get_modification_times(folder.path)
    merged = run_upsert(spark, *inputs, folder.path)
    assert get_modification_times(folder.path) == mtimes
    assert (folder / "corrections").read_table().count() == merged.dropna(
        subset="event_id"
    ).count()


def test_column_is_dropped_only_above_forty_percent_missing(spark, folder, tmp_path):
    string_columns = schemas.text_columns(schemas.ANSWERS)
    complete_row = {
        name: "x" if name in string_columns else 1 for name in schemas.ANSWERS.names
    }
    events = [{**complete_row, "event_id": i} for i in range(5)]
    for event in events[:2]:
        event.update(occupation=None, amt_income=None, code_channel="")
    events[2].update(amt_income=float("nan"), code_channel="")
    feed = write_table(
        tmp_path / "feed.parquet", events + events[:1] * 9, schemas.APPLICATION_FEED
    )

    report_df = run_sparse_column_removal(spark, feed, (folder / "out").path)
    assert_same_rows(report_df.where("dropped"), [("amt_income", 5, 3, 0.6, True)])
    output_df = (folder / "out" / "events").read_table()
    expected_columns = [
        name for name in schemas.APPLICATION_FEED.names if name != "amt_income"
    ]
    assert output_df.columns == expected_columns
    assert_same_rows(output_df, [map(event.get, expected_columns) for event in events])


def test_every_vector_is_either_valid_or_quarantined(spark, odd_tables, folder):
    source = table_path(odd_tables, "feature_rows")
    valid, quarantine = run_vector_validation(spark, source, folder.path)
    assert_same_rows(
        valid.union(quarantine.select(valid.columns)), spark.read.parquet(source)
    )
