"""Dimensionality reduction by fixed slicing, PCA or univariate feature selection.

Reductions are fitted on training data only and applied as column expressions, so labels and
keys stay aligned with their features.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cache
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame

from lendsift.functions import vectors
from lendsift.hyperparameters import DEFAULT_HYPERPARAMETERS, Hyperparameters
from lendsift.operators.statistics import Scatter
from lendsift.operators.vectors import FEATURES
from lendsift.sources.locations import Location

SELECTORS = ("slice", "pca", "univariate")


@dataclass(frozen=True)
class Selection:
    """Selects the features at fixed positions."""

    positions: list[int]

    @classmethod
    def of(
        cls,
        size: int,
        positions: Sequence[int] = DEFAULT_HYPERPARAMETERS.slice_positions,
    ) -> "Selection":
        if not positions or not all(0 <= position < size for position in positions):
            raise ValueError(
                f"positions must lie between 0 and {size - 1}, not {positions}"
            )
        return cls(list(positions))

    @classmethod
    def best(
        cls, scatter: Scatter, n_features: int = DEFAULT_HYPERPARAMETERS.n_top_features
    ) -> "Selection":
        """Select the features with the highest ANOVA F-value between classes."""
        return cls.of(scatter.size, sorted(scatter.ranked_features()[:n_features]))

    @property
    def size(self) -> int:
        return len(self.positions)

    def reduced(self) -> Column:
        return vectors.slice_vector(FEATURES, self.positions)


@dataclass(frozen=True)
class PrincipalAxes:
    """Projects uncentred features onto the training set's PCA axes, largest eigenvalue first."""

    axes: list[list[float]]
    eigenvalues: list[float]
    total_variance: float

    @classmethod
    def of(
        cls, scatter: Scatter, n_components: int = DEFAULT_HYPERPARAMETERS.n_components
    ) -> "PrincipalAxes":
        """Fit PCA, making each axis's largest-magnitude loading positive for reproducibility."""
        covariance = scatter.covariance_matrix
        eigenvalues, eigenvectors = np.linalg.eigh(covariance)
        axes = eigenvectors.T[::-1]
        largest_loadings = axes[np.arange(scatter.size), np.abs(axes).argmax(axis=1)]
        return cls(
            (axes * np.sign(largest_loadings)[:, None]).tolist(),
            eigenvalues[::-1].clip(min=0).tolist(),
            float(np.trace(covariance)),
        ).leading(n_components)

    def leading(self, n_components: int) -> "PrincipalAxes":
        if not 1 <= n_components <= self.size:
            raise ValueError(
                f"there are 1 to {self.size} components, not {n_components}"
            )
        return PrincipalAxes(
            self.axes[:n_components],
            self.eigenvalues[:n_components],
            self.total_variance,
        )

    def share_of(self, variance: float) -> float | None:
        """Return the explained variance ratio, or ``None`` if the total variance is zero."""
        return variance / self.total_variance if self.total_variance else None

    @property
    def size(self) -> int:
        return len(self.axes)

    def reduced(self) -> Column:
        return vectors.project(FEATURES, self.axes)


Reduction = Selection | PrincipalAxes


def fit_reductions(
    selectors: Sequence[str],
    train: DataFrame,
    size: int,
    params: Hyperparameters = DEFAULT_HYPERPARAMETERS,
) -> list[Reduction]:
    """Fit a subset of ``SELECTORS`` on labelled rows with ``size`` features in at most one pass."""
    get_scatter = cache(lambda: Scatter.by_label(train, size))
    fitters = {
        "slice": lambda: Selection.of(size, params.slice_positions),
        "pca": lambda: PrincipalAxes.of(get_scatter(), params.n_components),
        "univariate": lambda: Selection.best(get_scatter(), params.n_top_features),
    }
    if unknown := set(selectors) - fitters.keys():
        raise ValueError(
            f"a selector must be one of {SELECTORS}, not {sorted(unknown)}"
        )
    return [fitters[selector]() for selector in selectors]


def explain_reductions(
    scatter: Scatter, feature_names: Sequence[str]
) -> list[dict[str, Any]]:
    """Return each feature's training statistics, selection flags and PCA loadings."""
    ranking = scatter.ranked_features()
    axes = PrincipalAxes.of(scatter).axes
    sliced = Selection.of(scatter.size)
    selected = Selection.best(scatter)
    return [
        {
            "feature_index": index,
            "feature_name": name,
            "variance": scatter.covariance(index, index),
            "f_value": scatter.f_value(index),
            "f_rank": ranking.index(index) + 1,
            "is_sliced": index in sliced.positions,
            "is_selected": index in selected.positions,
            "loadings": [axis[index] for axis in axes],
        }
        for index, name in enumerate(feature_names)
    ]


def compare_axes(
    train_pca: PrincipalAxes, test_pca: PrincipalAxes
) -> list[dict[str, Any]]:
    """Compare the components fitted on train and test data by cosine similarity.

    ``cosine`` is negative if the component's sign flips. ``nearest_test_component`` differs from
    ``component`` if two axes have swapped order.
    """
    cosines = np.clip(np.array(train_pca.axes) @ np.array(test_pca.axes).T, -1, 1)
    return [
        {
            "component": index + 1,
            "train_share": train_pca.share_of(train_pca.eigenvalues[index]),
            "test_share": test_pca.share_of(test_pca.eigenvalues[index]),
            "cosine": float(cosines[index, index]),
            "nearest_test_component": int(np.abs(cosines[index]).argmax()) + 1,
        }
        for index in range(train_pca.size)
    ]


def component_columns(
    components: Column, size: int = DEFAULT_HYPERPARAMETERS.n_components
) -> list[Column]:
    """Split a vector of principal components into columns ``pc1``, ``pc2``, ..."""
    return [components[index].alias(f"pc{index + 1}") for index in range(size)]


def save_reduction(reduction: Reduction, path: Location) -> None:
    path.write_json(asdict(reduction))


def load_reduction(path: Location) -> Reduction:
    payload = path.read_json()
    return PrincipalAxes(**payload) if "axes" in payload else Selection(**payload)
