import numpy as np
import pytest

from hazecast.llm.queries import whitening_report
from hazecast.llm.whitening import (
    Whitening,
    fit_whitening,
    identity_error,
    solve_triangular,
    whiten,
)
from tests.llm.corpus import documents

VECTOR_SCHEMA = "vec_id long, embedding array<double>, whitened string"


def table(spark, vectors, schema: str = VECTOR_SCHEMA):
    return documents(
        spark,
        [
            {"vec_id": vec_id, "embedding": vector}
            for vec_id, vector in enumerate(vectors)
        ],
        schema,
    )


def generate_vectors_with_stddevs(
    stddevs: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-mean vectors and their principal axes, with exactly `stddevs` along those axes."""
    rng = np.random.default_rng(0)
    n_dims = len(stddevs)
    centred = np.linalg.qr(
        np.column_stack([np.ones(count), rng.normal(size=(count, n_dims))])
    )[0][:, 1:]
    principal_axes = np.linalg.qr(rng.normal(size=(n_dims, n_dims)))[0]
    return centred * stddevs * count**0.5 @ principal_axes, principal_axes


def test_solve_triangular_inverts_matrix_product():
    rng = np.random.default_rng(0)
    rows = rng.normal(size=(9, 5))
    factor = np.triu(rng.normal(size=(5, 5))) + 3 * np.eye(5)

    assert solve_triangular(rows @ factor, factor) == pytest.approx(rows)


def test_recovers_ill_conditioned_components_where_covariance_method_fails(spark):
    stddevs = np.logspace(0, -10, 12)
    rows, principal_axes = generate_vectors_with_stddevs(stddevs, 600)
    vectors_df = table(spark, rows.tolist())

    model = fit_whitening(vectors_df)

    np.testing.assert_allclose(model.variances, stddevs**2, rtol=1e-5)
    np.testing.assert_allclose(
        np.abs(model.components @ principal_axes.T), np.eye(12), atol=1e-5
    )
    assert identity_error(vectors_df, model) < 1e-5
    assert (
        abs(np.linalg.eigvalsh(np.cov(rows.T, bias=True))[0] / stddevs[-1] ** 2 - 1) > 1
    )


def test_skips_invalid_vectors_and_counts_duplicate_rows(spark):
    rows = generate_vectors_with_stddevs(np.array([5.0, 3, 1]), 20)[0].tolist()
    rows += [rows[0]] * 10
    invalid_vectors = [
        None,
        [],
        [1.0, None, 2.0],
        [1.0, float("nan"), 2.0],
        [float("-inf"), 0.0, 0.0],
        [1.0, 2.0],
        [0.0] * 5000,
    ]
    vectors_df = documents(
        spark,
        [{"embedding": vector, "whitened": "old"} for vector in rows + invalid_vectors],
        VECTOR_SCHEMA,
    )

    whitened_df = whiten(vectors_df, fit_whitening(vectors_df, components=2))

    whitened = np.array([row.whitened for row in whitened_df.collect()])
    assert whitened_df.columns == vectors_df.columns and whitened.shape == (30, 2)
    np.testing.assert_allclose(whitened.T @ whitened / 30, np.eye(2), atol=1e-12)


@pytest.mark.parametrize(
    ("vectors", "variances"),
    [
        ([], []),
        ([None, []], []),
        ([[1.0, 2.0]] * 3, []),
        (
            [[1e6 + step, 1e6 - step, 7.0, 1e6 + 2 * step] for step in (0, 1, 3)],
            [28 / 3],
        ),
        (
            [[1.0, 0.0, 5.0], [-1.0, 0.0, 5.0], [0.0, 1.0, 5.0], [0.0, -1.0, 5.0]],
            [0.5, 0.5],
        ),
    ],
    ids=["empty", "unusable", "equal", "on a line", "tied"],
)
def test_drops_zero_variance_components(spark, vectors, variances):
    vectors_df = table(spark, vectors)

    model = fit_whitening(vectors_df)

    assert (
        model.variances.tolist() == pytest.approx(variances, rel=1e-9)
        and identity_error(vectors_df, model) < 1e-9
    )
    assert [len(row.whitened) for row in whiten(vectors_df, model).collect()] == [
        len(variances)
    ] * model.count


def test_identity_error_detects_drift_in_new_data(spark):
    rows = generate_vectors_with_stddevs(np.array([4.0, 2, 1]), 50)[0]

    model = fit_whitening(table(spark, rows.tolist()))

    assert identity_error(
        table(spark, (2 * rows + 9).tolist()), model
    ) == pytest.approx(3)


@pytest.mark.parametrize("count", [0, 1, 50])
def test_model_save_and_load_round_trip(spark, tmp_path, count):
    model = fit_whitening(
        table(spark, np.random.default_rng(0).normal(size=(count, 5)).tolist()),
        components=3,
    )

    model.save(spark, f"{tmp_path}/fit")

    for loaded, saved in zip(
        Whitening.load(spark, f"{tmp_path}/fit"), model, strict=True
    ):
        np.testing.assert_array_equal(loaded, saved, strict=True)


@pytest.mark.parametrize("count", [0, 12, 300])
def test_report_matches_exact_arithmetic_with_large_offset(spark, count):
    rows = np.random.default_rng(0).integers(-30, 30, (count, 40)) + 10**12

    report_pdf = whitening_report(
        table(spark, [*rows.tolist(), None], "vec_id long, embedding array<long>")
    ).toPandas()

    n_components = min(max(count - 1, 0), 32)
    assert len(report_pdf) == count * n_components
    if count:
        scaled_deviations = count * rows - rows.sum(axis=0)
        eigenvalues, eigenvectors = np.linalg.eigh(
            scaled_deviations.T @ scaled_deviations / count**3
        )
        expected = (
            scaled_deviations
            / count
            @ eigenvectors[:, : -n_components - 1 : -1]
            / np.sqrt(eigenvalues[: -n_components - 1 : -1])
        )
        whitened = report_pdf.pivot(
            index="vec_id", columns="component", values="whitened"
        ).to_numpy()
        np.testing.assert_allclose(
            whitened * np.sign(whitened[0] * expected[0]), expected, atol=1e-9
        )
        np.testing.assert_allclose(
            report_pdf.explained,
            (eigenvalues / eigenvalues.sum())[-report_pdf.component],
            rtol=1e-10,
        )
        assert (
            report_pdf.deviation.tolist()
            == (scaled_deviations**2).sum(axis=1)[report_pdf.vec_id].tolist()
        )
        assert set(report_pdf.n) == {count} and report_pdf.identity_error.max() < 1e-9
