"""Tests that approximate quartiles and distinct counts stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right

import pytest

from lendsift.queries.profiling import (
    RAW_TABLES,
    distinct_counts_approx,
    numeric_quartiles_approx,
)
from tests.support import read_rows


@pytest.fixture(scope="module", params=["sample_tables", "odd_tables", "empty_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def values_of(tables):
    """Return a function that lists the non-null, non-NaN values of a profiled column."""
    rows_by_table = {name: read_rows(tables, name) for name in RAW_TABLES}

    def get_non_missing_values(profile):
        values = (row[profile.column_name] for row in rows_by_table[profile.table_name])
        return [value for value in values if value is not None and value == value]

    return get_non_missing_values


def test_quartiles_are_within_rank_tolerance(spark, tables, values_of):
    profiles = numeric_quartiles_approx(spark, tables).collect()
    assert len(profiles) == 12
    for profile in profiles:
        values = sorted(filter(math.isfinite, map(float, values_of(profile))))
        assert profile.n_values == len(values)
        for fraction, quartile in zip(
            (0.25, 0.5, 0.75), (profile.q25, profile.q50, profile.q75)
        ):
            if not values:
                assert quartile is None
                continue
            min_rank = bisect_left(values, quartile) + 1
            max_rank = bisect_right(values, quartile)
            tolerance = 2 + 0.0001 * len(values)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= fraction * len(values) <= max_rank + tolerance
            )


def test_distinct_counts_are_within_five_percent(spark, tables, values_of):
    profiles = distinct_counts_approx(spark, tables).collect()
    assert len(profiles) == 21
    for profile in profiles:
        values = values_of(profile)
        assert profile.n_values == len(values)
        assert profile.n_distinct == pytest.approx(len(set(values)), rel=0.05)
