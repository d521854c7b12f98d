"""Small test corpora. All texts, pages and URLs are synthetic."""

import os
import random
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_dataframe, write_table

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
PAGES_SCHEMA = "page_id bigint, url string, html string"

SYLLABLES = "an be ch da en fo gu ha in jo ka le mo ni or pu ré st ti ün".split()
STOP_WORDS = "the of and to in".split()


def generate_text(n_words: int, seed: int) -> str:
    """Generate synthetic text with stop words and newlines, deterministic for a given seed."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(STOP_WORDS)
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))

    return "".join(
        generate_word() + rng.choices(" \n", [30, 1])[0] for _ in range(n_words)
    ).strip()


LONG_TEXT = generate_text(200_000, seed=-1)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "two words",
    "ÀB c d É ΟΔΟΣ İ \x00\x1c\x85 end",
    "漢字かな交じり文" * 60,
    "🙂👩‍👩‍👧 " * 40,
    "a" * 5000,
    "ha " * 3000,
    LONG_TEXT,
]
# Includes null IDs, a duplicate ID with different texts, and an exact duplicate row.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, None),
    (None, generate_text(70, seed=-2)),
    (100, generate_text(70, seed=-3)),
    (100, generate_text(70, seed=-4)),
    (101, generate_text(70, seed=-5)),
    (101, generate_text(70, seed=-5)),
]


def create_documents_df(spark: SparkSession, rows, n_partitions: int = 3) -> DataFrame:
    return create_dataframe(spark, rows, DOCUMENTS_SCHEMA).repartition(n_partitions)


def with_extra_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add literal columns containing their own names, plus a map column with a dotted name."""
    literal_exprs = [f"'{name}' AS `{name}`" for name in column_names]
    return df.selectExpr("*", *literal_exprs, "map('k', 1) AS `odd.name`")


def tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def write_corpus(
    folder: Path, texts: Sequence[str | None] = (*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[:6])
) -> str:
    """Write the ``documents``, ``labels`` and ``pages`` tables for ``texts``, with sparse IDs."""
    ids = [(-7) ** index for index in range(len(texts))]
    urls = [
        f"http://m.site.example.net/de/{id_}.html" if id_ > 1 else None for id_ in ids
    ]
    write_table(folder / "documents.parquet", zip(ids, texts), DOCUMENTS_SCHEMA)
    write_table(
        folder / "labels.parquet", zip(ids, [0, 1, None]), "doc_id bigint, toxic int"
    )
    write_table(folder / "pages.parquet", zip(ids, urls, texts), PAGES_SCHEMA)
    return str(folder)
