"""Tests that the CLI dispatches to every job and forwards its options."""

import pytest

from lendsift.cli import JOBS, main
from lendsift.sources.tables import table_path


@pytest.fixture
def run(spark):
    def run_command(command, **options):
        argv = [command]
        for name, value in options.items():
            argv += [f"--{name.replace('_', '-')}", *str(value).split()]
        return main(argv)

    return run_command


@pytest.mark.parametrize("command", JOBS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"lendsift {command}" in capsys.readouterr().out


def test_split_then_train_with_custom_options(run, small_tables, tmp_path, reported):
    inputs = {
        "applications": table_path(small_tables, "application_record"),
        "credit": table_path(small_tables, "credit_record"),
    }
    assert run("split", **inputs, output=tmp_path / "split", train_share=0.5) == 0
    assert run("split", **inputs, output=tmp_path / "split", train_share=0.5) == 1
    [shapes] = reported("ordered split")
    assert shapes["train"]["n_rows"] == pytest.approx(shapes["test"]["n_rows"], abs=1)

    split_paths = {split: tmp_path / "split" / split for split in ("train", "test")}
    model_options = {
        "classifier": "mlp",
        "n_components": 2,
        "hidden_layers": "4 3",
        "max_iterations": 2,
    }
    io_options = {"input_format": "csv-multiline", "output": tmp_path / "model"}
    assert run("approve", **split_paths, **model_options, **io_options) == 0
    assert reported("approval")[0]["layers"] == [2, 4, 3, 2]


def test_batch_and_streaming_ingestion_produce_same_row_count(
    run, spark, small_tables, tmp_path
):
    lines_path = table_path(small_tables, "credit_csv")
    assert (
        run("ingest", source=lines_path, schema="credit", output=tmp_path / "batch")
        == 0
    )
    assert (
        run(
            "stream-lines",
            lines=lines_path,
            files_per_batch=1,
            output=tmp_path / "stream",
        )
        == 0
    )
    counts = {
        spark.read.parquet(str(path)).count() for path in tmp_path.glob("*/records")
    }
    assert len(counts) == 1 and counts != {0}


def test_named_query_result_is_printed_or_saved(
    run, spark, small_tables, tmp_path, capsys
):
    assert run("query", name="table_shapes", data_dir=small_tables) == 0
    assert "credit_record" in capsys.readouterr().out
    assert (
        run(
            "query",
            name="table_shapes",
            data_dir=small_tables,
            save_as=tmp_path / "out",
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 5
