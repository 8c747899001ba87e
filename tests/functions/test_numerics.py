"""Property-based tests for the numerical routines that tasks apply to a single block of rows."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plumbline.functions.factor import Factor, shrink
from plumbline.functions.polynomials import Series
from plumbline.functions.proximity import find_k_nearest
from tests.support import awkward, brute

seeds = st.integers(0, 2**32)
deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=40
)


def make_series(x, y):
    return Series.of(np.column_stack([x, np.ones(len(x)), y, np.zeros(len(x))]))


@deterministic_settings
@given(seeds, st.integers(1, 40), st.integers(1, 8))
def test_merged_factors_match_direct_errors_and_coefficients(seed, n, n_features):
    rng = np.random.default_rng(seed)
    rows = np.column_stack([np.ones(n), rng.normal(size=(n, n_features + 1))])
    coefs = rng.normal(size=n_features + 1)
    factor = Factor(n // 2, shrink(rows[: n // 2])) + Factor(
        n - n // 2, shrink(rows[n // 2 :])
    )
    residuals = rows[:, -1] - rows[:, :-1] @ coefs
    assert factor.errors(coefs) == pytest.approx(
        (np.mean(residuals**2), residuals.var())
    )
    assert factor.solve() == pytest.approx(
        brute.solve_least_squares(rows[:, :-1], rows[:, -1])
    )


def test_collinear_coefficients_are_accurate_with_large_intercept():
    sales = [awkward.generate_sale(random.Random(i), i) for i in range(5000)]
    sales = [sale | {"price": sale["price"] + 1e7} for sale in sales]
    coefs = Factor(
        len(sales),
        shrink(brute.build_design_matrix(sales, [*brute.ATTRIBUTE_COLUMNS, "price"])),
    ).solve()
    assert coefs[3:6] == pytest.approx(
        brute.fit_price_model(sales, brute.ATTRIBUTE_COLUMNS)[3:6], rel=1e-11
    )


@deterministic_settings
@given(
    seeds,
    st.integers(1, 10),
    st.sampled_from([0.0, 2000.0, 1e6, 1e11]),
    st.sampled_from([None, 30.0, 1e7, -1e11]),
)
def test_condensing_partitions_preserves_polynomial_fits(seed, degree, offset, outlier):
    rng = np.random.default_rng(seed)
    x, y = rng.random(1300), rng.normal(size=1300)
    x[0] = outlier or x[0]
    x += offset
    partitions = [make_series(x[i::2], y[i::2]).condensed(degree) for i in (0, 1)]
    original = make_series(x, y)
    condensed = Series.of(np.vstack(partitions))
    assert (
        len(condensed.x) <= 2 * (2 * degree + 1)
        and set(condensed.x) <= set(x)
        and condensed.n == 1300
    )
    assert condensed.fit(degree)(x) == pytest.approx(original.fit(degree)(x), abs=1e-6)
    assert condensed.mse(original.fit(1)) == pytest.approx(
        original.mse(original.fit(1))
    )


def test_fit_with_extreme_outlier_matches_reference():
    x = np.append(np.linspace(0, 1, 60), 1e9)
    y = np.cos(np.arange(61.0))
    assert make_series(x, y).fit(10)(x) == pytest.approx(
        brute.PolynomialFit(x, y, 10)(x), abs=1e-10
    )


@deterministic_settings
@given(seeds, st.integers(1, 60), st.sampled_from([2, 10, 10_000]))
def test_find_k_nearest_matches_brute_force(seed, k, grid_size):
    rng = np.random.default_rng(seed)
    queries, targets = rng.integers(0, grid_size, (2, 2, 500)) / 10
    for block in find_k_nearest(queries, targets, k):
        squared_distances = np.square(
            queries[:, block.rows, None] - targets[:, None, :]
        ).sum(axis=0)
        assert (
            block.found == np.argsort(squared_distances, axis=1, kind="stable")[:, :k]
        ).all()
