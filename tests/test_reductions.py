"""Compare statistics, PCA and vector normalization to NumPy reference implementations."""

import math

import numpy as np
import pytest

from lendsift.hyperparameters import Hyperparameters
from lendsift.operators.reduction import (
    SELECTORS,
    PrincipalAxes,
    Selection,
    fit_reductions,
    load_reduction,
    save_reduction,
)
from lendsift.operators.statistics import Scatter
from lendsift.operators.vectors import assemble_features, normalize_features
from lendsift.queries import preparation, preparation_sql, vectors
from tests.support import create_dataframe, read_rows, run_sql, to_tuples

EXAMPLES_SCHEMA = "label int, features array<double>"
COMPONENTS = ["pc1", "pc2", "pc3"]


@pytest.fixture(scope="module", params=["sample_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def prepared(tables):
    df = run_sql(preparation_sql.PREPARED_FEATURES, tables).to_pandas()
    return df.sort_values(["side", "row_id"], ignore_index=True)


def reference_pca(features, n_components=3):
    """Compute principal axes and variances with SVD, a method the library itself doesn't use."""
    _, singular_values, axes = np.linalg.svd(
        features - features.mean(axis=0), full_matrices=False
    )
    signed_axes = [axis * np.sign(max(axis, key=abs)) for axis in axes[:n_components]]
    return np.array(signed_axes), singular_values**2 / (len(features) - 1)


def reference_f_values(features, labels):
    groups = [features[labels == label] for label in np.unique(labels)]
    ss_within = sum(len(g) * g.var(axis=0) for g in groups)
    ss_between = sum(
        len(g) * (g.mean(axis=0) - features.mean(axis=0)) ** 2 for g in groups
    )
    return ss_between / (len(groups) - 1) / (ss_within / (len(features) - len(groups)))


def filter_valid_rows(rows, column, size):
    arrays = (np.array(row[column] or [], dtype=float) for row in rows)
    return [
        row for row, x in zip(rows, arrays) if len(x) == size and np.isfinite(x).all()
    ]


def result(query, spark, tables, *sort_by):
    return (
        query(spark, tables)
        .toArrow()
        .to_pandas()
        .sort_values(list(sort_by), ignore_index=True)
    )


def test_pca_axes_and_projection_match_numpy(spark, tables):
    rows = filter_valid_rows(read_rows(tables, "feature_rows"), "features", 12)
    rows.sort(key=lambda row: row["row_id"])
    train = np.array([row["features"] for row in rows if row["side"] == "train"])
    axes, variances = reference_pca(train)

    loadings = result(vectors.pca_axes, spark, tables, "component", "feature_index")
    assert np.allclose(loadings.loading, axes.ravel())
    assert np.allclose(loadings.eigenvalue[::12], variances[:3])
    assert np.allclose(loadings.explained_share[::12], variances[:3] / variances.sum())
    assert (loadings.query("feature_index == 7").loading == 0).all()

    projected = result(vectors.pca_project, spark, tables, "row_id")
    assert list(projected.row_id) == [row["row_id"] for row in rows]
    assert np.allclose(
        projected[COMPONENTS], [row["features"] for row in rows] @ axes.T
    )


def test_pca_spectrum_of_embeddings_matches_numpy(spark, tables):
    rows = filter_valid_rows(read_rows(tables, "embeddings"), "embedding", 64)
    _, variances = reference_pca(np.array([row["embedding"] for row in rows]))
    variances = np.pad(variances, (0, 64 - len(variances)))
    spectrum = result(vectors.pca_variance_wide, spark, tables, "component")
    assert np.allclose(spectrum.eigenvalue, variances)
    assert np.allclose(spectrum.cumulative_share, variances.cumsum() / variances.sum())
    assert (spectrum.eigenvalue[len(rows) - 1 :] == 0).all()


def test_slice_pca_and_anova_reductions_match_numpy(spark, tables, prepared):
    features = np.stack(prepared.features)
    is_train = prepared.side == "train"
    axes, _ = reference_pca(features[is_train])
    best_index = np.nanargmax(
        reference_f_values(features[is_train], prepared.label[is_train])
    )
    reduced = result(preparation.reduce_features, spark, tables, "side", "row_id")
    assert reduced[["side", "row_id", "label"]].equals(
        prepared[["side", "row_id", "label"]]
    )
    assert np.allclose(reduced[COMPONENTS], features @ axes.T)
    assert np.allclose(
        reduced[["sliced", "selected"]], features[:, [1, best_index]], atol=0
    )
    assert set(reduced.selected_index) == {best_index}


def test_feature_report_identifies_features_used_by_reductions(spark, tables, prepared):
    train = prepared.query("side == 'train'")
    features = np.stack(train.features)
    scores = reference_f_values(features, train.label)
    report = result(
        preparation.reduction_feature_report, spark, tables, "feature_index"
    )
    assert np.allclose(report.f_value, scores)
    assert np.allclose(report.variance, features.var(axis=0, ddof=1), atol=0)
    assert np.allclose(np.stack(report.loadings), reference_pca(features)[0].T)
    assert list(report.feature_name[report.is_sliced]) == ["amt_income"]
    assert report[report.is_selected][["feature_index", "f_rank"]].values.tolist() == [
        [scores.argmax(), 1]
    ]


def test_pca_axis_drift_between_train_and_test(spark, tables, prepared):
    (test_axes, _), (train_axes, variances) = (
        reference_pca(np.stack(split_df.features))
        for _, split_df in prepared.groupby("side")
    )
    drift = result(preparation.pca_axis_drift, spark, tables, "component")
    assert np.allclose(drift.cosine, (train_axes * test_axes).sum(axis=1))
    assert np.allclose(drift.train_share, variances[:3] / variances.sum())


def test_scatter_is_numerically_stable_across_partitions_and_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 3, 400)
    noise = rng.integers(0, 64, 400) / 64 + labels / 8
    features = np.column_stack([np.full(400, 0.1), noise, noise + 2**20, labels * 0.3])
    df = create_dataframe(
        session, zip(labels.tolist(), features.tolist()), EXAMPLES_SCHEMA
    ).repartition(5)

    scatter = Scatter.by_label(df, 4)
    [expected] = reference_f_values(noise[:, None], labels)
    assert (scatter.n_rows, scatter.n_labels) == (400, 3)
    assert (scatter.f_value(0), scatter.f_value(3)) == (None, math.inf)
    assert (scatter.f_value(1), scatter.f_value(2)) == pytest.approx(
        (expected, expected)
    )
    assert (scatter.covariance(0, 1), scatter.correlation(0, 1)) == (0, None)
    assert scatter.covariance(1, 2) == pytest.approx(noise.var(ddof=1), rel=1e-8)
    assert scatter.ranked_features()[::3] == [3, 0]


def test_feature_ranking_breaks_ties_by_index(spark):
    rows = [
        (i % 2, [5.0, 3 * x, x, x / 7]) for i, x in enumerate([0.1, 0.7, 0.2, 1.3, 0.6])
    ]
    assert Scatter.by_label(
        create_dataframe(spark, rows, EXAMPLES_SCHEMA), 4
    ).ranked_features() == [1, 2, 3, 0]


def test_reductions_use_configured_sizes_and_round_trip(spark, folder):
    features = np.random.default_rng(0).normal(size=(50, 4))
    labels = features[:, 1] + features[:, 3] > 0
    df = create_dataframe(
        spark, zip(map(int, labels), features.tolist()), EXAMPLES_SCHEMA
    )
    settings = Hyperparameters(slice_positions=(2, 0), n_components=2, n_top_features=2)
    slicer, pca, selector = fit_reductions(SELECTORS, df, 4, settings)
    assert (slicer.positions, pca.size, selector.positions) == ([2, 0], 2, [1, 3])
    for name, reduction in zip(SELECTORS, (slicer, pca, selector)):
        save_reduction(reduction, folder / name)
        assert load_reduction(folder / name) == reduction


def test_invalid_reductions_raise_value_error(spark):
    with pytest.raises(ValueError, match="between 0 and 0"):
        Selection.of(1)
    with pytest.raises(ValueError, match="1 to 2 components"):
        PrincipalAxes.of(Scatter(5, 1, np.eye(2), np.zeros((2, 2))))
    with pytest.raises(ValueError, match="lasso"):
        fit_reductions(["lasso"], create_dataframe(spark, [], EXAMPLES_SCHEMA), 2)


@pytest.mark.parametrize("size", [3, 60])
def test_assembly_and_projection_are_consistent_across_vector_sizes(spark, size):
    rng = np.random.default_rng(0)
    names = [f"x{i}" for i in range(size)]
    values = rng.normal(size=size)
    axes = rng.normal(size=(3, size))
    records = [values.tolist(), [0.0] * size, [math.inf] * size, [None] * size]
    df = create_dataframe(spark, records, ", ".join(f"{name} double" for name in names))
    projected = PrincipalAxes(axes.tolist(), [1.0] * 3, 3.0).reduced()
    scaled, zeros = (
        assemble_features(df, names, unit_l1=True)
        .select("features", projected)
        .collect()
    )
    assert np.allclose(scaled[0], values / np.abs(values).sum())
    assert np.allclose(scaled[1], axes @ scaled[0])
    assert tuple(zeros) == ([0.0] * size, [0.0] * 3)


@pytest.mark.parametrize(("p", "norm"), [(1, 7), (2, 5), (math.inf, 4)])
def test_normalization_supports_any_p_norm(spark, p, norm):
    df = create_dataframe(
        spark, [(1, [3.0, -4.0]), (0, [0.0]), (0, [math.nan])], EXAMPLES_SCHEMA
    )
    assert to_tuples(normalize_features(df, p)) == [
        (1, [3 / norm, -4 / norm], norm),
        (0, [0.0], 0),
    ]
