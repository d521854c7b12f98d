"""Coordinate descent for sparse logistic regression with a counterfactual logit pairing penalty."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Document rows store their terms in ``plus``. Counterfactual pair rows have a null label and store
# the terms added by the swap in ``plus`` and the terms removed in ``minus``.
EXAMPLE_SCHEMA = "label: int, plus: array<int>, minus: array<int>, weight: double"

MAX_SWEEPS = 200
TOLERANCE = 1e-3
# Soft toxicity label of one empty pseudo-document, which keeps the bias finite for any labels.
PRIOR = 0.05


def fit_paired_logits(
    examples: pa.Table, n_terms: int, l1_penalty: float, pair_penalty: float
) -> tuple[float, list[float]]:
    """Fit the model and return the bias and non-negative weights that minimise the sum of

    * the log loss of the documents,
    * ``pair_penalty`` times the squared difference between the two logits of each pair,
    * ``l1_penalty`` times the L1 norm of the weights.
    """
    is_pair = np.append(np.asarray(examples["label"].is_null()), False)
    targets = np.append(np.asarray(examples["label"].fill_null(0)), PRIOR)
    row_weights = np.append(np.asarray(examples["weight"]), 1.0)
    doc_rows = np.flatnonzero(~is_pair)
    columns = _build_sparse_columns(examples, n_terms)

    bias = math.log(PRIOR / (1 - PRIOR))
    weights = [0.0] * n_terms
    # The logit for a document, or the logit difference for a pair.
    margins = np.where(is_pair, 0.0, bias)

    def take_step(
        rows: np.ndarray, signs: np.ndarray, penalty: float, min_step: float
    ) -> float:
        """Apply a Newton step along one coordinate, clipped to [-1, 1], and return the step."""
        pair_mask, margin = is_pair[rows], margins[rows]
        prob = (1 + np.tanh(margin / 2)) / 2
        gradients = np.where(pair_mask, 2 * pair_penalty * margin, prob - targets[rows])
        hessian = row_weights[rows] @ np.where(
            pair_mask, 2 * pair_penalty, prob * (1 - prob)
        )
        newton_step = -(row_weights[rows] @ (signs * gradients) + penalty) / (
            hessian + 1e-12
        )
        step = float(min(max(newton_step, -1.0, min_step), 1.0))
        margins[rows] += signs * step
        return step

    # Zero weights usually stay zero, so revisit them only after the active set has converged.
    active_terms = all_terms = range(n_terms)
    for _ in range(MAX_SWEEPS):
        steps = [take_step(doc_rows, np.ones(len(doc_rows)), 0.0, -math.inf)]
        bias += steps[0]
        for term in active_terms:
            steps.append(take_step(*columns[term], l1_penalty, -weights[term]))
            weights[term] += steps[-1]
        converged = max(map(abs, steps)) < TOLERANCE
        if converged and active_terms is all_terms:
            break
        active_terms = (
            all_terms if converged else [term for term in active_terms if weights[term]]
        )
    return bias, weights


def _build_sparse_columns(
    examples: pa.Table, n_terms: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return, for each term, the indices of the examples that contain it and its sign in each."""
    term_lists = [examples[name].combine_chunks() for name in ("plus", "minus")]
    terms = [np.asarray(pc.list_flatten(column)) for column in term_lists]
    rows = np.concatenate(
        [np.asarray(pc.list_parent_indices(column)) for column in term_lists]
    )
    signs = np.repeat([1.0, -1.0], list(map(len, terms)))
    terms = np.concatenate(terms)
    order = np.argsort(terms, kind="stable")
    offsets = np.searchsorted(terms[order], np.arange(1, n_terms))
    return list(zip(np.split(rows[order], offsets), np.split(signs[order], offsets)))
