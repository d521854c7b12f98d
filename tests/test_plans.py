"""Physical plan checks for performance regressions that would go unnoticed on small tables."""

import re
from dataclasses import replace

import pytest

from lendsift.operators.categories import MEMORY_BUDGET_BYTES
from lendsift.operators.preparation import Preparation
from lendsift.queries import (
    evaluation,
    history,
    ingestion,
    preparation,
    profiling,
    vectors,
)
from lendsift.sources.tables import read_table

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture(scope="module")
def static_spark(spark):
    """Return a session with AQE disabled, so plans and codegen are final before execution."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def get_max_method_size(generated_code):
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))


@pytest.mark.parametrize(
    "query",
    [
        history.cast_status_to_integer,
        history.label_credit_rows,
        ingestion.csv_rejected_lines,
        preparation.assemble_numeric_features,
        preparation.complete_rows_filter,
        vectors.index_vector_categories,
        vectors.normalize_l1,
        vectors.pca_project,
        vectors.select_top_feature,
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(
    spark, small_tables, explain, query
):
    assert not re.search(
        "Exchange|EvalPython|MapIn", explain(query(spark, small_tables))
    )


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (history.join_coverage, {"id"}),
        (profiling.table_shapes, {"id"}),
        (evaluation.confusion_matrix, {"run_id", "label", "prediction"}),
        (
            evaluation.accuracy_by_income_type,
            {"run_id", "id", "label", "prediction", "name_income_type"},
        ),
    ],
)
def test_scans_prune_unused_columns(spark, small_tables, explain, query, columns):
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>", explain(query(spark, small_tables))
    )
    assert set(re.findall(r"(\w+):", ",".join(read_schemas))) == columns


@pytest.mark.parametrize("query", [history.join_coverage, profiling.table_shapes])
def test_join_cardinality_is_computed_without_joining(
    spark, small_tables, explain, query
):
    assert "Join" not in explain(query(spark, small_tables))


@pytest.mark.parametrize("memory_budget", [MEMORY_BUDGET_BYTES, 1000])
def test_preparation_codegen_stays_within_jit_limit(
    static_spark, sample_tables, explain, memory_budget
):
    train = read_table(static_spark, sample_tables, "train_record")
    fitted = Preparation.fit(train)
    fitted = replace(
        fitted, codebook=replace(fitted.codebook, memory_budget=memory_budget)
    )
    assert (
        get_max_method_size(explain(fitted.apply(train), "codegen"))
        <= MAX_JIT_METHOD_BYTES
    )


def test_reduction_codegen_stays_within_jit_limit(static_spark, sample_tables, explain):
    reduced = preparation.reduce_features(static_spark, sample_tables)
    assert get_max_method_size(explain(reduced, "codegen")) <= MAX_JIT_METHOD_BYTES
