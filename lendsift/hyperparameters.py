"""Hyperparameters for dimensionality reduction and classification, with the job defaults."""

from collections.abc import Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class Hyperparameters:
    """All settings that determine the model trained on a given dataset.

    Gradient-boosted trees treat a feature as categorical if it has at most ``max_categories``
    distinct values in the training data. A value below 2 makes all features numeric.
    """

    slice_positions: Sequence[int] = (1,)
    n_components: int = 3
    n_top_features: int = 1

    max_depth: int = 5
    n_boosted_trees: int = 10
    boosting_step: float = 0.1
    max_categories: int = 2
    n_forest_trees: int = 20
    hidden_layers: Sequence[int] = (5, 5)
    max_iterations: int = 100
    seed: int = 4


DEFAULT_HYPERPARAMETERS = Hyperparameters()
ALL_NUMERIC = Hyperparameters(max_categories=0)
