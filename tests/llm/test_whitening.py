"""Test whitening against the covariance matrix eigendecomposition. All vectors are synthetic."""

import numpy as np
import pytest

from rackrank.llm.lanczos import compute_truncated_svd
from rackrank.llm.whitening import fit_whitening, build_whitening_report
from rackrank.operators.frames import literal_frame
from tests.llm.corpus import add_conflicting_columns


def make_matrix_with_singular_values(values) -> np.ndarray:
    rng = np.random.default_rng(0)
    left, right = (
        np.linalg.qr(rng.normal(size=(n, len(values))))[0] for n in (400, len(values))
    )
    return left * values @ right


def run_bidiagonalization(
    matrix: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, int]:
    passes = []

    def compute_products(coefficients):
        passes.append(left_vectors := coefficients @ matrix.T)
        return np.square(left_vectors).sum(axis=1), left_vectors @ matrix

    result = compute_truncated_svd(
        compute_products, matrix.shape[1], np.square(matrix).sum(), k
    )
    return *result, len(passes)


@pytest.mark.parametrize(
    "singular",
    [
        pytest.param(np.linspace(10, 9, 64), id="clustered"),
        pytest.param([*np.linspace(10, 9, 60), 0, 0, 0, 0], id="short of full rank"),
        pytest.param([5, 4, 3, *[0] * 61], id="low rank"),
        pytest.param([*[7] * 20, *[2] * 44], id="repeated"),
        pytest.param([3] * 64, id="all equal"),
        pytest.param(np.geomspace(1, 1e-6, 64), id="steep"),
        pytest.param([2.0], id="one column"),
    ],
)
def test_svd_recovers_singular_vectors_to_double_precision(singular):
    matrix = make_matrix_with_singular_values(singular)
    values, vectors, _ = run_bidiagonalization(matrix, 32)
    np.testing.assert_allclose(
        values, [sigma**2 for sigma in singular[:32] if sigma], rtol=1e-9
    )
    np.testing.assert_allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-13)
    residuals = vectors @ matrix.T @ matrix - values[:, None] * vectors
    assert np.abs(residuals).max() < 1e-12 * values[0]


def test_svd_converges_in_few_passes_on_decaying_spectrum():
    values, _, num_passes = run_bidiagonalization(
        make_matrix_with_singular_values(1 / np.arange(1, 301)), 8
    )
    np.testing.assert_allclose(values, 1 / np.arange(1, 9) ** 2)
    assert num_passes < 30


@pytest.mark.parametrize("copies", [2, 3, 6])
@pytest.mark.parametrize("place", [1, 4, 7])
def test_svd_finds_repeated_singular_values_despite_early_convergence(copies, place):
    singular = np.sort([*1 / np.arange(1, 121), *[1 / place] * (copies - 1)])[::-1]
    matrix = make_matrix_with_singular_values(singular)
    values, vectors, _ = run_bidiagonalization(matrix, 8)
    np.testing.assert_allclose(values, singular[:8] ** 2, rtol=1e-9)
    residuals = vectors @ matrix.T @ matrix - values[:, None] * vectors
    assert np.abs(residuals).max() < 1e-12 * values[0]


@pytest.mark.side_by_side
def test_whitens_valid_vectors_and_skips_invalid_vectors(crowded):
    valid = np.random.default_rng(1).normal(size=(60, 5)) * [5, 4, 3, 2, 0] + 1e6
    valid[1] = valid[0]
    invalid = [
        None,
        [],
        [1.0] * 4,
        *([1.0] * 4 + [x] for x in (None, np.nan, np.inf, -np.inf)),
    ]
    df = literal_frame(
        crowded, enumerate([*valid.tolist(), *invalid]), "n long, e array<double>"
    )
    df = add_conflicting_columns(df.repartition(3), "vector", "width", "count", "pos")
    model = fit_whitening(df, "e")

    variances, axes = np.linalg.eigh(np.cov(valid.T, bias=True))
    np.testing.assert_allclose(model.variances, variances[:0:-1])
    np.testing.assert_allclose(
        np.abs(model.components @ axes[:, :0:-1]), np.eye(4), atol=1e-9
    )
    whitened = [row[1] for row in sorted(df.select("n", model.apply("e")).collect())]
    assert whitened[60:] == [None] * len(invalid)
    np.testing.assert_allclose(
        np.cov(np.transpose(whitened[:60]), bias=True), np.eye(4), atol=1e-9
    )
    assert model.identity_error(df, "e") < 1e-9
    assert model.identity_error(df.limit(9), "e") > 0.05


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("kind", "reach", "offset"),
    [
        ("tinyint", 128, 0),
        ("int", 129, 10**6),
        ("long", 9, 10**16),
        ("long", 1 << 40, 0),
        ("float", 100, 10**4),
        ("decimal(9, 1)", 100, 0),
    ],
)
def test_narrow_storage_types_preserve_precision(spark, kind, reach, offset):
    matrix = np.random.default_rng(2).integers(-reach, reach, (50, 3))
    matrix[:2, 0] = -reach, reach - 1
    df = literal_frame(
        spark, enumerate((matrix + offset).tolist()), "n long, e array<long>"
    )
    model = fit_whitening(df.select(df["e"].cast(f"array<{kind}>")), "e")
    variances = np.linalg.eigvalsh(np.cov(matrix.T, bias=True))
    np.testing.assert_allclose(model.variances, variances[::-1], rtol=1e-11)


@pytest.mark.side_by_side
def test_report_deviations_are_exact_or_null(spark):
    rows = [
        (1, [7, 0]),
        (1, [9, 0]),
        (None, [8, 3]),
        (4, [8, -3]),
        (5, None),
        (6, [1, None]),
    ]
    vectors_df = literal_frame(spark, rows, "vec_id long, v array<long>")
    report = build_whitening_report(
        add_conflicting_columns(vectors_df, "vector", "n", "values"), "v"
    ).collect()
    assert {(row.vec_id, row.n, row.deviation) for row in report} == {
        (1, 4, 16),
        (None, 4, 144),
        (4, 4, 144),
    }
    assert {row.component: row.explained for row in report} == pytest.approx(
        {1: 0.9, 2: 0.1}
    )
    last_whitened = {row.component: row.whitened for row in report if row.vec_id == 4}
    assert len(report) == 8 and last_whitened == pytest.approx({1: -(2**0.5), 2: 0})

    overflow_df = literal_frame(
        spark, [(1, [0]), (2, [1 << 40])], "vec_id long, v array<long>"
    )
    assert [
        row.deviation for row in build_whitening_report(overflow_df, "v").collect()
    ] == [None, None]


@pytest.mark.side_by_side
@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [3, 4])], [(1, [3, 4])] * 3])
def test_zero_variance_produces_no_components(spark, rows):
    assert build_whitening_report(
        literal_frame(spark, rows, "vec_id long, v array<int>"), "v"
    ).isEmpty()


@pytest.mark.side_by_side
def test_high_dimensional_whitening_keeps_components_with_equal_variance(spark):
    singular = np.sort([*1 / np.arange(1, 121), 1 / 7])[::-1]
    matrix = make_matrix_with_singular_values(singular)
    df = literal_frame(
        spark, zip([*matrix.tolist(), *(-matrix).tolist()]), "e array<double>"
    )
    model = fit_whitening(df, "e", 8)
    np.testing.assert_allclose(
        model.variances, singular[:8] ** 2 / len(matrix), rtol=1e-9
    )
