"""Tests for jobs that infer the CSV schema. All data, including malformed lines, is synthetic."""

import csv
import math
import re

import pytest

from lendsift.plans.approval import run_approval
from lendsift.plans.scoring import run_prediction
from lendsift.queries.history import split_from_inferred_csv
from tests.support import FAST_HYPERPARAMETERS, assert_same_rows, read_rows

FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",]*)'


def write_files(folder, **contents):
    for name, content in contents.items():
        (folder / f"{name}.csv").write_bytes(content.encode())
    return [str(folder / f"{name}.csv") for name in contents]


def infer_parser(values):
    """Return the narrowest of int, float and str that can parse all non-empty values."""
    non_empty = list(filter(None, values))
    if not non_empty or not all(
        re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?|NaN", value)
        for value in non_empty
    ):
        return str
    is_int64 = (
        text.lstrip("+-").isdigit() and -(2**63) <= int(text) < 2**63
        for text in non_empty
    )
    return int if all(is_int64) else float


def reference_records(lines):
    """Return records by ``line_id`` and each column's parser, using lowercase column names."""
    header = next((line["line_text"] for line in lines if line["line_no"] == 1), "ID")
    names = header.lower().split(",")
    records = {
        line["line_id"]: dict(zip(names, next(csv.reader([line["line_text"]]))))
        for line in lines
        if line["line_text"] not in ("", header)
        and re.fullmatch(",".join([FIELD_PATTERN] * len(names)), line["line_text"])
    }
    return records, {
        name: infer_parser(row[name] for row in records.values()) for name in names
    }


def cast_record(record, parsers):
    return {
        name: parsers[name](value) if value else None for name, value in record.items()
    }


def reference_split(folder):
    (apps, app_parsers), (reports, report_parsers) = (
        reference_records(read_rows(folder, name))
        for name in ("application_csv", "credit_csv")
    )
    id_parser = max(
        app_parsers["id"], report_parsers["id"], key=[int, float, str].index
    )
    parsers = app_parsers | report_parsers | {"id": id_parser}
    apps_by_id = {}
    for app in (
        cast_record(record, parsers) for record in apps.values() if record["id"]
    ):
        apps_by_id.setdefault(app["id"], []).append(app)
    reports = (cast_record(record, parsers) for record in reports.values())
    joined = [
        app | report for report in reports for app in apps_by_id.get(report["id"], [])
    ]

    def sort_key(value):
        is_nan = isinstance(value, float) and math.isnan(value)
        return (0,) if value is None else (2,) if is_nan else (1, value)

    joined.sort(
        key=lambda row: [
            sort_key(row[name]) for name in ("id", *report_parsers, *parsers)
        ]
    )
    for index, row in enumerate(joined):
        numbers = [row[name] for name in parsers if parsers[name] is not str]
        numbers = [None if number is None else float(number) for number in numbers]
        strings = [row[name] for name in parsers if parsers[name] is str]
        yield "train" if index < round(0.8 * len(joined)) else "test", numbers, strings


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables", "empty_tables"])
def test_split_matches_python_reference(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(split_from_inferred_csv(spark, folder), reference_split(folder))


def test_trains_and_scores_applications_with_different_schema(spark, tmp_path):
    def make_csv_lines(debt):
        return [
            f"{i},{100 * i},{i % 5 == 0},{'NS'[i % 2]},{debt},{i % 2 if i > 10 else 5}"
            for i in range(1, 60)
        ]

    header = "ID,Yearly Income,OWNS_BOAT,NAME.REGION,DEBT"
    *split_paths, pending_path = write_files(
        tmp_path,
        train="\n".join([f"{header},STATUS", *make_csv_lines("900")]),
        test="\n".join([f"{header},STATUS", *make_csv_lines("900.5")]),
        pending=f"{header}\n1,5000,True,N,900\n2,n/a,True,N,900\n3,200,False,N,900\n",
    )
    options = {
        "input_format": "csv-inferred",
        "save_model": True,
        "settings": FAST_HYPERPARAMETERS,
    }
    result = run_approval(spark, *split_paths, str(tmp_path / "job"), **options)
    assert result.facts["n_test"] == 59
    assert result.facts["accuracy"] > 0.95

    model_path = str(tmp_path / "job/result/model")
    output = str(tmp_path / "out")
    decisions = run_prediction(spark, model_path, pending_path, output, "csv-inferred")
    expected = [("1", None, 1), ("2", "yearly_income", None), ("3", None, 0)]
    assert_same_rows(decisions.select("id", "blocked_by", "prediction"), expected)
