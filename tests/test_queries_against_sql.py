"""Compare every query that has a SQL equivalent to DuckDB on sample, edge-case and empty tables."""

import pytest

from lendsift.queries import (
    evaluation,
    evaluation_sql,
    history,
    history_sql,
    ingestion,
    ingestion_sql,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
    streams,
    streams_sql,
    vectors,
    vectors_sql,
)
from tests.support import assert_matches_sql, run_queries_concurrently

SQL_BY_QUERY = {
    ingestion.ingest_applications_csv: ingestion_sql.ACCEPTED_APPLICATIONS,
    ingestion.ingest_credit_csv: ingestion_sql.ACCEPTED_CREDIT_REPORTS,
    ingestion.csv_rejected_lines: ingestion_sql.REJECTED_LINES,
    ingestion.infer_csv_schema: ingestion_sql.INFERRED_TYPES,
    ingestion.export_applications_csv: ingestion_sql.EXPORTED_APPLICATIONS,
    ingestion.upsert_applications: ingestion_sql.MERGED_APPLICATIONS,
    profiling.table_shapes: profiling_sql.TABLE_SHAPES,
    profiling.schema_report: profiling_sql.EXTRACT_COLUMNS,
    profiling.numeric_summary: profiling_sql.NUMERIC_SUMMARY,
    profiling.text_summary: profiling_sql.TEXT_SUMMARY,
    profiling.name_column_values: profiling_sql.NAME_COLUMN_VALUES,
    history.cast_status_to_integer: history_sql.STATUS_NUMBERS,
    history.label_credit_rows: history_sql.LABELLED_REPORTS,
    history.number_credit_rows: history_sql.NUMBERED_REPORTS,
    history.join_coverage: history_sql.JOIN_COVERAGE,
    history.acceptance_by_category: history_sql.ACCEPTANCE_BY_CATEGORY,
    history.client_label_summary: history_sql.HISTORY_PER_APPLICANT,
    history.join_applications_credit: history_sql.JOINED_ROWS,
    history.split_train_test: history_sql.ORDERED_SPLIT,
    preparation.complete_rows_filter: preparation_sql.COMPLETE_ROWS,
    preparation.drop_sparse_columns: preparation_sql.SPARSE_COLUMNS,
    preparation.category_dictionary: preparation_sql.TRAIN_DICTIONARY,
    preparation.factorise_text_columns: preparation_sql.FACTORISED_APPLICATIONS,
    preparation.encode_with_train_codes: preparation_sql.ENCODED_TEST_ROWS,
    preparation.category_code_drift: preparation_sql.CODE_DRIFT,
    preparation.label_balance: preparation_sql.LABEL_BALANCE,
    preparation.assemble_numeric_features: preparation_sql.NUMERIC_FEATURES,
    preparation.prepare_features: preparation_sql.PREPARED_FEATURES,
    preparation.preparation_row_losses: preparation_sql.ROW_LOSSES,
    preparation.prepare_customer_orders: preparation_sql.PREPARED_ORDERS,
    preparation.split_overlap_audit: preparation_sql.SHARED_APPLICANTS,
    preparation.target_leak_audit: preparation_sql.LEAKING_COLUMNS,
    vectors.validate_vectors: vectors_sql.INVALID_VECTORS,
    vectors.normalize_l1: vectors_sql.L1_NORMALIZED_VECTORS,
    vectors.slice_vectors: vectors_sql.SLICED_VECTORS,
    vectors.index_vector_categories: vectors_sql.INDEXED_VECTORS,
    vectors.zip_by_position: vectors_sql.ZIPPED_LISTS,
    vectors.anova_scores: vectors_sql.ANOVA_SCORES,
    vectors.select_top_feature: vectors_sql.TOP_FEATURE,
    vectors.covariance_matrix: vectors_sql.COVARIANCE_MATRIX,
    evaluation.preview_predictions: evaluation_sql.PREDICTION_PREVIEW,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.class_metrics: evaluation_sql.CLASS_METRICS,
    evaluation.run_metrics: evaluation_sql.RUN_METRICS,
    evaluation.best_logged_runs: evaluation_sql.BEST_RUNS,
    evaluation.accuracy_by_income_type: evaluation_sql.ACCURACY_BY_INCOME_TYPE,
    evaluation.run_agreement: evaluation_sql.RUN_AGREEMENT,
    evaluation.run_ranking_quality: evaluation_sql.RANKING_QUALITY,
    evaluation.run_cutoff_table: evaluation_sql.CUTOFF_TABLE,
    streams.stream_ingest_credit_csv: streams_sql.LINES_PER_FILE,
    streams.stream_label_balance: streams_sql.LABEL_BALANCE_PER_CHANNEL,
    streams.stream_prepare_applications: streams_sql.APPLICATION_VECTORS,
    streams.stream_unseen_categories: streams_sql.UNSEEN_CATEGORIES_PER_DAY,
    streams.stream_daily_accuracy: streams_sql.DAILY_ACCURACY,
}

SESSION_FIXTURE_BY_TABLES = {
    "sample_tables": "spark",
    "odd_tables": "shuffling_spark",
    "empty_tables": "spark",
}


@pytest.fixture(scope="module", params=SESSION_FIXTURE_BY_TABLES)
def tables_and_results(request):
    """Return a table directory and the results of running the selected tests' queries on it."""
    tables = request.getfixturevalue(request.param)
    session = request.getfixturevalue(SESSION_FIXTURE_BY_TABLES[request.param])
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    ]
    return tables, run_queries_concurrently(
        session, dict.fromkeys(case["query"] for case in cases), tables
    )


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(tables_and_results, query):
    tables, results = tables_and_results
    assert_matches_sql(results[query].result(), SQL_BY_QUERY[query], tables)
