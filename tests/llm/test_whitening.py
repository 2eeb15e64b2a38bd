"""Test whitening and rank-one updates against a dense eigendecomposition of synthetic vectors."""

import math

import numpy as np
import pytest

from hazeline.llm.queries import whitening_report
from hazeline.llm.spectrum import Spectrum, rank_one_update
from hazeline.llm.whitening import fit_whitening, identity_error, whiten
from tests.llm.building import collect_by_id, make_dataframe, with_conflicting_columns

SPECTRA = {
    "spread": lambda rng, size: rng.uniform(0, 1, size),
    "zero": lambda rng, size: np.zeros(size),
    "repeated": lambda rng, size: rng.integers(0, 3, size).astype(float),
    "clustered": lambda rng, size: 1 + rng.integers(0, 50, size) * 1e-15,
    "graded": lambda rng, size: 10.0 ** rng.uniform(-20, 5, size),
}


def vectors(spark, rows, element_type="double"):
    embeddings = (row.tolist() if isinstance(row, np.ndarray) else row for row in rows)
    return make_dataframe(
        spark, f"vec_id long, embedding array<{element_type}>", enumerate(embeddings)
    )


def make_correlated_samples(num_samples, dim, seed=0):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(num_samples, dim)) @ rng.normal(size=(dim, dim))


def dense_whitening(x, components):
    """Return whitened coordinates and explained variance ratios, matching the library's signs."""
    centred = x - x.mean(axis=0)
    eigvals, eigvecs = np.linalg.eigh(centred.T @ centred / len(x))
    top_eigvals = eigvals[::-1][:components]
    eigvecs = eigvecs[:, ::-1][:, :components]
    eigvecs = eigvecs * np.sign(
        eigvecs[np.abs(eigvecs).argmax(axis=0), range(components)]
    )
    return centred @ eigvecs / np.sqrt(top_eigvals), top_eigvals / eigvals.sum()


@pytest.mark.parametrize("kind", SPECTRA)
def test_rank_one_update_returns_valid_eigendecomposition(kind):
    rng = np.random.default_rng(0)
    for dim in rng.integers(1, 24, 150):
        eigvals = np.sort(SPECTRA[kind](rng, dim))
        basis = np.linalg.qr(rng.normal(size=(dim, dim)))[0] if dim % 2 else np.eye(dim)
        scales = 10.0 ** rng.choice([-18, -9, -4, 0, 0, 3], dim) * (
            rng.random(dim) < 0.8
        )
        direction = basis @ (rng.normal(size=dim) * scales)
        matrix = basis * eigvals @ basis.T + np.outer(direction, direction)
        eigvals, eigvecs = rank_one_update(eigvals, basis, direction)
        assert (np.diff(eigvals) >= 0).all()
        np.testing.assert_allclose(eigvecs.T @ eigvecs, np.eye(dim), atol=1e-13)
        np.testing.assert_allclose(
            eigvecs * eigvals @ eigvecs.T, matrix, atol=1e-13 * eigvals[-1]
        )


def test_merged_row_and_batch_spectra_match_dense_result():
    x = make_correlated_samples(90, 6) + 1e6
    incremental = Spectrum.empty(6)
    for row in x[:40]:
        incremental = incremental.with_rows(row[None])
    merged = incremental.merged(Spectrum.empty(6).with_rows(x[40:43]).with_rows(x[43:]))
    np.testing.assert_allclose(merged.mean, x.mean(axis=0), rtol=1e-14)
    np.testing.assert_allclose(
        merged.values / 90, np.linalg.eigvalsh(np.cov(x.T, ddof=0)), 1e-7
    )


@pytest.mark.parametrize("partitions", [1, 20])
def test_whitening_matches_dense_decomposition(spark, partitions):
    x = make_correlated_samples(400, 24) + 1e7
    df = vectors(spark, x).repartition(partitions)
    model = fit_whitening(df, components=5)
    expected, explained = dense_whitening(x, 5)
    actual = collect_by_id(whiten(df, model), "vec_id")
    np.testing.assert_allclose(
        [actual[i].whitened for i in range(400)], expected, atol=1e-7
    )
    np.testing.assert_allclose(model.explained, explained, rtol=1e-10)
    assert identity_error(df, model) < 1e-12
    assert identity_error(vectors(spark, 2 * x - 1e7), model) == pytest.approx(3)


def test_invalid_vectors_are_excluded_from_fit_and_whitened_to_null(spark):
    x = np.repeat(make_correlated_samples(15, 3), 2, axis=0)
    invalid = [
        None,
        [],
        [1.0, None, 2.0],
        [math.nan, 0.0, 0.0],
        [0.0, -math.inf, 0.0],
        [1.0, 2.0],
    ]
    df = with_conflicting_columns(
        vectors(spark, [*x, *invalid]), "whitened", "size", "count", "summary"
    )
    model = fit_whitening(df)
    actual = [
        row for _, row in sorted(collect_by_id(whiten(df, model), "vec_id").items())
    ]
    assert model.count == 30 and actual[0].summary == {"k": "summary"}
    np.testing.assert_allclose(
        [row.whitened for row in actual[:30]], dense_whitening(x, 3)[0]
    )
    assert [row.whitened for row in actual[30:]] == [None] * len(invalid)


def test_whitens_equal_variances_and_drops_zero_variance_components(spark):
    square_df = vectors(spark, [[1, 0, 7], [-1, 0, 7], [0, 1, 7], [0, -1, 7]], "long")
    model = fit_whitening(square_df)
    assert (
        model.explained == pytest.approx([0.5, 0.5])
        and identity_error(square_df, model) < 1e-12
    )
    constant_df = vectors(spark, [[0.1, 0.3]] * 7)
    assert [
        row.whitened
        for row in whiten(constant_df, fit_whitening(constant_df)).collect()
    ] == [[]] * 7
    assert whitening_report(square_df.limit(0)).count() == 0


def test_report_integer_columns_are_exact(spark):
    x = np.rint(100 * make_correlated_samples(60, 10)).astype(int) + 100_000
    report = whitening_report(vectors(spark, [*x, None], "long")).toPandas()
    report = report.sort_values(["vec_id", "component"])
    expected, explained = dense_whitening(x, 8)
    assert report.component.tolist() == list(range(1, 9)) * 60 and set(report.n) == {60}
    assert (
        report.deviation[::8].tolist()
        == ((60 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    )
    np.testing.assert_allclose(report.whitened, expected.ravel(), atol=1e-9)
    np.testing.assert_allclose(report.explained[:8], explained)
    assert report.identity_error.max() < 1e-12
