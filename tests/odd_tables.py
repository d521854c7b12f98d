"""Small test tables of edge-case values. All data, including the malformed lines, is synthetic."""

import csv
import io
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql.types import StructType

from lendsift import schemas
from tests.support import write_table

HOT_ID = 7
IDS = [None, -3, 0, 1, 2, 3, 4, 5, 2**53 + 1, 2**53 + 2, 2**63 - 1] + [HOT_ID] * 5
EDGE_CASE_VALUES = {
    "string": [
        *(
            None,
            None,
            "",
            " ",
            " a",
            "a ",
            "A",
            "null",
            "NaN",
            "#x",
            "\\",
            '"',
            '""',
            'x,"y"\\',
        ),
        *("line\nfeed", "carriage\r\nreturn", "café", "café", "ｃ", "\U0001f69a"),
        "long " * 900,
    ],
    "int": [None, 0, -(2**31), 2**31 - 1, 99999, 64, -64, -65],
    "double": [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -0.0,
        2.5e7,
        0.1 + 0.2,
        1e-300,
    ],
}
TYPICAL_VALUES = {
    "string": ["a", "a", "b", "c"],
    "int": [0, 1, -2],
    "double": [1.0, 2.5, -4.0],
}
STATUSES = ["P"] * 9 + ["0"] * 9 + ["1"] * 6
EDGE_CASE_STATUSES = [
    None,
    "",
    "p",
    " 0",
    "01",
    "1.0",
    "+7",
    "-",
    "１",
    "\t5\x7f",
    "5\n",
    "2147483648",
]
EDGE_CASE_FIELDS = [
    *(
        "",
        '""',
        '"7"',
        "+7",
        "-0",
        "007",
        " 7",
        "7 ",
        "7.0",
        "7.",
        ".5",
        "1e3",
        "2.5E-7",
        "1E",
    ),
    *(
        "+",
        "NaN",
        "nan",
        "-NaN",
        "Infinity",
        "n/a",
        '"1,200"',
        "７",
        "0x1F",
        "1d",
        "0" * 30 + "5",
    ),
    *("2147483647", "2147483648", "-2147483648", "-2147483649", "9223372036854775807"),
    *("9223372036854775808", "-9223372036854775808", "-9223372036854775809"),
    *(
        '"open',
        'in"side',
        '"a"b',
        '"a""b"',
        '""""',
        '"a\\"',
        ' "a"',
        "a;b",
        '",,"',
        "￿",
    ),
    '"' + 'long "" text, ' * 2000 + '"',
]
START_TIME = datetime(2024, 1, 1, 23, 30)

SCHEMAS = {
    "application_record": schemas.APPLICATION,
    "credit_record": schemas.CREDIT,
    "train_record": schemas.EXTRACT,
    "test_record": schemas.EXTRACT,
    "application_csv": schemas.CSV_LINES,
    "credit_csv": schemas.CSV_LINES,
    "train_csv": schemas.CSV_LINES,
    "test_csv": schemas.CSV_LINES,
    "pending_record": schemas.EXTRACT[:-1],
    "application_feed": schemas.APPLICATION_FEED,
    "prediction_log": schemas.PREDICTION_LOG,
    "feature_rows": "row_id bigint, id bigint, side string, features array<double>, label int",
    "model_runs": "run_id bigint, experiment_id bigint, selector string, classifier string, "
    "trained_at timestamp_ntz",
    "customer": "c_custkey bigint, c_nationkey int, c_acctbal double, c_mktsegment string",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
    "o_orderpriority string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def write_empty_tables(output_dir: Path) -> str:
    for name, schema in SCHEMAS.items():
        write_table(output_dir / f"{name}.parquet", [], schema)
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    """Write each table as a directory of two Parquet files, so it is read as multiple partitions."""
    for name, rows in generate_edge_case_rows(seed).items():
        for part in (0, 1):
            path = output_dir / f"{name}.parquet" / f"{part}.parquet"
            write_table(path, rows[part::2], SCHEMAS[name])
    return str(output_dir)


def generate_edge_case_rows(seed: int = 0) -> dict[str, list]:
    rng = _RandomDataGenerator(seed)
    train = rng.records(schemas.JOINED, 300)
    test = rng.records(schemas.JOINED, 100) + train[:20] + train[:5]
    events = [
        {
            **application,
            "event_id": i,
            "submitted_at": rng.time(none=0.3),
            "received_at": rng.time(),
        }
        for i, application in enumerate(rng.records(schemas.APPLICATION, 60))
    ]
    for event in events[::2]:
        event["occupation"] = None
    return {
        "application_record": rng.records(schemas.APPLICATION, 25, [*IDS, 11, 12, 13]),
        "credit_record": rng.records(schemas.CREDIT, 200, [*IDS, 21, 22]),
        "train_record": [{"row_id": i, **row} for i, row in enumerate(train)],
        "test_record": [{"row_id": i, **row} for i, row in enumerate(test)],
        "application_csv": rng.lines(schemas.APPLICATION),
        "credit_csv": rng.lines(schemas.CREDIT),
        "application_feed": events + events[:7] + events[3:4] * 30,
        "prediction_log": [rng.logged_decision(i) for i in range(400)],
        "feature_rows": [
            rng.feature_row(row_id) for row_id in rng.sample(range(-50, 900), 200)
        ],
        "model_runs": [
            (run_id, run_id // 4, "pca", "rf", START_TIME) for run_id in range(9)
        ],
        "customer": [
            (i, *map(rng.value, ("int", "double", "string"))) for i in range(12)
        ],
        "orders": [
            (i, rng.choice(IDS), *map(rng.value, ("string", "double", "string")))
            for i in range(150)
        ],
        "embeddings": [
            (i, rng.spoil([rng.gauss() for _ in range(64)])) for i in range(40)
        ],
        "pending_record": [{"row_id": i, **row} for i, row in enumerate(test + train)],
        "train_csv": _to_csv_lines(train),
        "test_csv": _to_csv_lines(test),
    }


def _to_csv_lines(rows: list[dict]) -> list[tuple]:
    """Serialize a column subset as the lines of one CSV file. Embedded newlines split a record."""
    columns = ["occupation", "status", "amt_income", "id", "days_birth", "code_channel"]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [map(str.upper, columns), *(map(row.get, columns) for row in rows)]
    )
    return [
        (i, "file.csv", i + 1, line)
        for i, line in enumerate(buffer.getvalue().splitlines())
    ]


class _RandomDataGenerator(random.Random):
    def value(self, type_name: str):
        return self.choice(
            (EDGE_CASE_VALUES if self.random() < 0.15 else TYPICAL_VALUES)[type_name]
        )

    def time(self, none: float = 0.0) -> datetime | None:
        return (
            None
            if self.random() < none
            else START_TIME + timedelta(hours=self.choice([0, 1, 30]))
        )

    def records(self, schema: StructType, n_rows: int, ids: list = IDS) -> list[dict]:
        """Generate rows with edge-case values, missing fields, duplicates and one all-null row."""
        rows = []
        for _ in range(n_rows):
            row = {
                field.name: self.value(field.dataType.simpleString())
                for field in schema[1:]
            }
            row["id"] = self.choice(ids)
            if "status" in row:
                row["status"] = self.choice(STATUSES + EDGE_CASE_STATUSES)
            if self.random() < 0.1:
                row.update(dict.fromkeys(self.sample(schema.names, len(schema) // 4)))
            rows.append(row)
        return (
            rows + rows[:3] + rows[:1] * (n_rows // 5) + [dict.fromkeys(schema.names)]
        )

    def lines(self, schema: StructType) -> list[tuple]:
        """Generate CSV lines with every edge-case field in one column per type, plus malformed lines."""
        n_columns = len(schema)
        column_indices = {
            field.dataType: index for index, field in enumerate(schema)
        }.values()
        csv_lines = [
            ",".join(
                field if index == edge_case_index else "1" for index in range(n_columns)
            )
            for edge_case_index in column_indices
            for field in EDGE_CASE_FIELDS
        ]
        header = ",".join(schema.names).upper()
        csv_lines += [
            "",
            " ",
            header,
            header.lower(),
            "ID",
            "," * (n_columns - 1),
            "," * n_columns,
            "," * (n_columns - 2),
        ]
        csv_lines += [
            ";".join("1" * n_columns),
            ",".join("x" * n_columns),
            ",".join('"' * n_columns),
            *csv_lines[:4],
        ]
        csv_lines = [header] * 40 + csv_lines
        rows = [
            (i, f"file_{i % 40}.csv", i // 40 + 1, line)
            for i, line in enumerate(csv_lines)
        ]
        return [*rows, (len(rows), "header_only.csv", 1, header)]

    def logged_decision(self, row_id: int) -> tuple:
        run_id = self.choice([0, 0, 0, 1, 2, 3, 4, 5, 6, 8, 99])
        label = (
            None
            if run_id == 6
            else self.choice([0, 0, 1, 1, 1, None, 3, 2 if run_id == 2 else 1])
        )
        prediction = self.choice(
            [0.0, 1.0, 1.0, -0.0, 0.5, math.nan, None, 2.0 if run_id else 1.0]
        )
        if run_id in (4, 5) and label is not None:
            prediction = float(label)
        scores = [
            0.0,
            -0.0,
            0.15,
            0.5,
            0.5,
            0.7,
            1.0,
            row_id / 400,
            None,
            math.nan,
            1.5,
        ]
        score = None if run_id == 8 and label == 0 else scores[row_id % len(scores)]
        return (
            row_id,
            run_id,
            self.choice([*IDS, 11, 40]),
            label,
            prediction,
            score,
            self.time(),
        )

    def feature_row(self, row_id: int) -> tuple:
        split = self.choice(["train", "train", "train", "test", "other"])
        label = self.choice([0, 1, 1, 0, 1, None, 2])
        features = [self.gauss(0, 1 + index) for index in range(7)] + [
            0.1,
            self.choice([-1.0, 0.0, -0.0]),
            self.choice([1.0, 2.0] if split == "train" else [0.0, 2.0, 3.0]),
            1000 + self.random(),
            0.3 * (label or 0),
        ]
        return row_id, self.choice(IDS), split, self.spoil(features), label

    def spoil(self, vector: list[float]) -> list | None:
        if self.random() < 0.8:
            return vector
        invalid_suffixes = (
            [None],
            [math.nan],
            [math.inf],
            [-math.inf, None],
            [None, math.nan],
        )
        corrupted_vectors = [
            vector[: -len(suffix)] + suffix for suffix in invalid_suffixes
        ]
        return self.choice(
            [None, [], [0.0, -0.0], vector[1:], [*vector, None], *corrupted_vectors]
        )
