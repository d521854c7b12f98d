"""Column expressions for feature vectors stored as ``array<double>``.

Whole-stage codegen compiles a stage into one Java method. The JVM does not JIT-compile methods
larger than 8,000 bytes, and interpreting them is ten times slower. Arithmetic is therefore
unrolled only for short vectors; longer ones use a loop over the array.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendsift.functions.values import any_of, is_finite, quoted

MAX_UNROLLED_DIVISIONS = 20
MAX_UNROLLED_PRODUCTS = 128


def all_finite(vector: str) -> Column:
    """Return true if the vector is non-null and has no null, NaN or infinite elements."""
    # array_contains returns null, not false, if there is no match and the array contains a null.
    has_non_finite = any_of(
        F.array_contains(vector, x) for x in (math.nan, math.inf, -math.inf)
    )
    return has_non_finite.eqNullSafe(False)


def is_valid_vector(vector: str, size: int) -> Column:
    """Return true if the vector has exactly ``size`` elements, all of them finite."""
    return F.array_size(vector).eqNullSafe(size) & all_finite(vector)


def first_validation_error(vector: str, size: int) -> Column:
    """Return a struct of ``reason``, ``vector_size`` and ``bad_index`` for an invalid vector."""

    def build_error(reason: str, is_bad=None) -> Column:
        index = (
            F.array_position(F.transform(vector, is_bad), True) - 1
            if is_bad
            else F.lit(None)
        )
        return F.struct(
            F.lit(reason).alias("reason"),
            F.array_size(vector).alias("vector_size"),
            index.cast("int").alias("bad_index"),
        )

    return (
        F.when(F.isnull(vector), build_error("null_vector"))
        .when(F.array_size(vector) != size, build_error("wrong_size"))
        .when(F.exists(vector, F.isnull), build_error("null_entry", F.isnull))
        .otherwise(build_error("non_finite", lambda x: ~is_finite(x)))
    )


def require_size(vector: Column, size: int) -> Column:
    """Return the vector unchanged, failing the job if any row has the wrong vector size."""
    actual_size = F.array_size(vector)
    message = F.format_string(
        f"the model takes {size} features, but a row has %s", actual_size
    )
    return F.when(actual_size == size, vector).otherwise(F.raise_error(message))


def assemble_vector(columns: Sequence[str]) -> Column:
    """Assemble numeric columns into a vector."""
    return _array_expr([f"double({quoted(name)})" for name in columns])


def literal_vector(values: Iterable[float]) -> Column:
    """Build a vector literal from finite values."""
    return _array_expr([_double_literal(value) for value in values])


def divide_by_norm(vector: Column | str, norm_col: str) -> Column:
    """Divide the vector by its norm, leaving it unchanged if the norm is 0."""
    return F.transform(vector, lambda x: x / F.expr(_safe_divisor(norm_col)))


def assemble_normalised(columns: Sequence[str], norm_col: str) -> Column:
    """Assemble numeric columns into a vector and normalise it as in ``divide_by_norm``."""
    if len(columns) > MAX_UNROLLED_DIVISIONS:
        return divide_by_norm(assemble_vector(columns), norm_col)
    return _array_expr(
        [f"double({quoted(name)}) / {_safe_divisor(norm_col)}" for name in columns]
    )


def l1_norm(columns: Sequence[str]) -> Column:
    """Compute the row-wise L1 norm of the numeric columns."""
    return F.expr(" + ".join(f"abs(double({quoted(name)}))" for name in columns))


def norm(vector: str, p: float = 1.0) -> Column:
    """Compute the p-norm of a vector of any size. An empty vector has norm 0."""
    if p < 1:
        raise ValueError(f"a norm needs p of at least 1, not {p}")
    if p == 1:
        return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + F.abs(x))
    if p == math.inf:
        return F.aggregate(vector, F.lit(0.0), lambda acc, x: F.greatest(acc, F.abs(x)))
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + F.abs(x) ** p) ** (
        1 / p
    )


def slice_vector(vector: str, indices: Sequence[int]) -> Column:
    """Select the elements at the given zero-based indices."""
    return _array_expr([f"{quoted(vector)}[{index:d}]" for index in indices])


def project(vector: str, axes: Sequence[Sequence[float]]) -> Column:
    """Compute the dot product of a finite vector with each axis."""
    if sum(map(len, axes)) > MAX_UNROLLED_PRODUCTS:
        products = (
            F.zip_with(vector, literal_vector(axis), lambda x, w: x * w)
            for axis in axes
        )
        return F.array(
            *(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) for terms in products)
        )
    # Non-nullable elements let the generated code skip a null check on every operation.
    elements = [
        f"coalesce({quoted(vector)}[{i}], double('NaN'))" for i in range(len(axes[0]))
    ]
    return _array_expr(
        [
            " + ".join(f"{x} * {_double_literal(w)}" for x, w in zip(elements, axis))
            for axis in axes
        ]
    )


def _array_expr(elements: Sequence[str]) -> Column:
    return F.expr(f"array({', '.join(elements)})")


def _double_literal(value: float) -> str:
    return f"{float(value)!r}D"


def _safe_divisor(norm_col: str) -> str:
    return f"if({quoted(norm_col)} = 0, 1D, {quoted(norm_col)})"
