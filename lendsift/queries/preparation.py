"""Feature preparation queries: individual steps, the end-to-end pipeline and data audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsift.concurrency import map_concurrently, run_concurrently
from lendsift.operators import audits, labels
from lendsift.operators.categories import Codebook, code_column, compare_codebooks
from lendsift.operators.completeness import keep_complete_rows
from lendsift.operators.joins import join_on_key
from lendsift.operators.preparation import Layout, Preparation, factorise
from lendsift.operators.reduction import (
    SELECTORS,
    PrincipalAxes,
    compare_axes,
    component_columns,
    explain_reductions,
    fit_reductions,
)
from lendsift.operators.splitting import union_splits
from lendsift.operators.statistics import Scatter
from lendsift.operators.vectors import FEATURES, assemble_features
from lendsift.plans.cleaning import run_sparse_column_removal
from lendsift.plans.extracts import prepare_extracts
from lendsift.reporting import log_report, create_local_dataframe
from lendsift.schemas import APPLICANT_ID, ROW_ID, text_columns
from lendsift.sources.locations import Location
from lendsift.sources.tables import read_table, table_path
from lendsift.sources.workspace import materialize, resolve_output_path


def complete_rows_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train and test rows with at least 80% of their fields populated."""
    train, test = _read_extracts(spark, data_dir)
    return keep_complete_rows(
        union_splits(train, test), Layout.of(train.schema).delivered
    )


def drop_sparse_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag feed answer columns with over 40% missing values and write the events without them."""
    feed_path = table_path(data_dir, "application_feed")
    return run_sparse_column_removal(
        spark, feed_path, resolve_output_path(spark, "dense_events", output)
    )


def category_dictionary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit frequency-ranked codes on the training set's string columns and save them for reuse."""
    train = read_table(spark, data_dir, "train_record")
    output_dir = Location(spark, resolve_output_path(spark, "codebook", output))
    with output_dir.publishing() as staging_dir:
        Codebook.fit(train, text_columns(train.schema)).save(staging_dir)
    return Codebook.load(output_dir).entries


def factorise_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode application string columns as category codes, dropping rows with a null category."""
    return factorise(read_table(spark, data_dir, "application_record"))


def encode_with_train_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the test set with the training codebook and count unknown categories per row."""
    train, test = _read_extracts(spark, data_dir)
    codebook = Codebook.fit(train, text_columns(train.schema))
    code_cols = [code_column(name) for name in codebook.sizes]
    n_unknown = sum(F.isnull(code_col).cast("int") for code_col in code_cols).alias(
        "n_unknown"
    )
    encoded_df = codebook.encode(test).select(ROW_ID, *code_cols, n_unknown)
    return codebook.as_doubles(codebook.fill_unknown(encoded_df))


def category_code_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which categories refitting on the test set would add, remove or reindex."""
    extracts = _read_extracts(spark, data_dir)
    codebooks = map_concurrently(
        spark, lambda df: Codebook.fit(df, text_columns(df.schema)), extracts
    )
    return compare_codebooks(*codebooks)


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report class balance per split and each label's frequency index in the training set."""
    return labels.label_balance(*_read_extracts(spark, data_dir))


def assemble_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble numeric training columns into unscaled vectors, skipping rows missing a feature."""
    train = read_table(spark, data_dir, "train_record")
    layout = Layout.of(train.schema)
    excluded_cols = [name for name in train.columns if name not in layout.numbers]
    log_report("numeric features", feature_names=layout.numbers, left_out=excluded_cols)
    return assemble_features(train, layout.numbers).select(*layout.keys, FEATURES)


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train and test labels and L1-normalized features used by every model job."""
    train, test = _read_extracts(spark, data_dir)
    extracts = prepare_extracts(train, test)
    n_train, n_test, summary = run_concurrently(
        spark, train.count, test.count, extracts.describe
    )
    log_report("extracts", n_train=n_train, n_test=n_test, n_columns=len(train.columns))
    log_report("prepared extracts", **summary)
    return extracts.rows.drop(APPLICANT_ID)


def preparation_row_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows kept and dropped during preparation, by split, reason and failing column."""
    train, test = _read_extracts(spark, data_dir)
    outcomes = Preparation.fit(train).outcomes(union_splits(train, test))
    return outcomes.groupBy("side", "outcome", "column_name").agg(
        F.count("*").alias("n_rows")
    )


def reduce_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit all three dimensionality reductions on the training set and apply them to both splits."""
    extracts = prepare_extracts(*_read_extracts(spark, data_dir))
    slicer, pca, selector = fit_reductions(
        SELECTORS, extracts.train, extracts.n_features
    )
    return extracts.rows.select(
        "side",
        ROW_ID,
        "label",
        slicer.reduced()[0].alias("sliced"),
        *component_columns(pca.reduced()),
        F.lit(selector.positions[0]).alias("selected_index"),
        selector.reduced()[0].alias("selected"),
    )


def reduction_feature_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the three reductions select or weight each prepared training feature, by name."""
    train = read_table(spark, data_dir, "train_record")
    preparation = Preparation.fit(train)
    names = preparation.layout.feature_names
    return create_local_dataframe(
        spark,
        explain_reductions(
            Scatter.by_label(preparation.apply(train), len(names)), names
        ),
        "feature_index int, feature_name string, variance double, f_value double, f_rank int, "
        "is_sliced boolean, is_selected boolean, loadings array<double>",
    )


def pca_axis_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the train and test principal axes using cosine similarity."""
    extracts = prepare_extracts(*_read_extracts(spark, data_dir))
    splits = [extracts.train, extracts.test]
    scatters = map_concurrently(
        spark, lambda df: Scatter.of(df, extracts.n_features), splits
    )
    return create_local_dataframe(
        spark,
        compare_axes(*map(PrincipalAxes.of, scatters)),
        "component int, train_share double, test_share double, cosine double, "
        "nearest_test_component int",
    )


def prepare_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run feature preparation with customers as applicants and orders as their credit history."""
    customer_cols = ["c_nationkey", "c_acctbal", "c_mktsegment"]
    order_cols = ["o_orderkey", "o_totalprice", "o_orderpriority", "o_orderstatus"]
    customers = read_table(spark, data_dir, "customer").selectExpr(
        "c_custkey AS id", *customer_cols
    )
    orders = read_table(spark, data_dir, "orders").selectExpr(
        "o_custkey AS id", *order_cols
    )
    joined_df = join_on_key(orders, customers, APPLICANT_ID, unique_right=True)
    customer_orders = materialize(
        joined_df.select(*customer_cols, *order_cols), "pairs"
    )
    layout = Layout.of(
        customer_orders.schema, target="o_orderstatus", row_key="o_orderkey"
    )
    return Preparation.fit(customer_orders, layout).apply(customer_orders)


def split_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find applicants in both splits and count their test rows that duplicate training rows."""
    train, test = _read_extracts(spark, data_dir)
    return audits.find_overlapping_keys(
        train.drop(ROW_ID), test.drop(ROW_ID), APPLICANT_ID
    )


def target_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect target leakage by measuring how well each column alone predicts the label.

    Columns that leak the label should not be used as features.
    """
    train, test = _read_extracts(spark, data_dir)
    return audits.detect_target_leakage(train.drop(ROW_ID), test.drop(ROW_ID))


def _read_extracts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "train_record"), read_table(
        spark, data_dir, "test_record"
    )
