import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tacholab.llm import queries
from tacholab.llm.kernels.eigen import compute_eigenpairs
from tacholab.llm.whitening import Whitening
from tacholab.sources.tables import table_path

SPECTRA = {
    "apart": np.linspace(5, 1, 40),
    "closer than single precision": 1 + 1e-9 * np.arange(40)[::-1],
    "pairs at every distance": np.sort(
        [n + step * 10.0**-n for n in range(1, 16) for step in (0, 1)]
    )[::-1],
    "repeated and zero": np.repeat([3.0, 1.0, 0.0], 12),
    "over twelve orders": np.logspace(0, -12, 60),
    "beyond the range of single precision": np.linspace(5e80, 1e80, 10),
    "many": np.linspace(2, 1, 400),
}
INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 2.0],
    [1.0, math.nan, 2.0],
    [math.inf, 0.0, 0.0],
    [1e300, 0.0, 0.0],
    [1.0, 2.0],
]


def make_vectors_table(vectors):
    """Build an embeddings table with extra columns whose names collide with intermediate columns."""
    index_columns = dict.fromkeys(
        ["vec_id", "vector", "n", "place", "whitened"], np.arange(len(vectors))
    )
    return pa.table(
        index_columns | {"embedding": pa.array(vectors, pa.list_(pa.float64()))}
    )


@pytest.mark.parametrize("name", SPECTRA)
def test_refinement_reaches_double_precision(name):
    spectrum = SPECTRA[name]
    basis = np.linalg.qr(np.random.default_rng(1).normal(size=(len(spectrum),) * 2)).Q
    matrix = basis * spectrum @ basis.T
    eigenvalues, eigenvectors, errors = compute_eigenpairs((matrix + matrix.T) / 2)
    assert np.abs(eigenvalues - spectrum).max() < 1e-13 * spectrum[0]
    assert (
        np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max()
        < 1e-13 * spectrum[0]
    )
    assert (
        np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max() < 1e-13
    )
    assert errors[0] > 1e-10 and len(errors) <= 5


def test_fit_is_robust_to_large_offset_and_invalid_rows(spark):
    valid_vectors = np.random.default_rng(2).integers(-50, 50, (300, 3)) @ np.array(
        [[1, 2, 0], [0, 1, 0], [3, 0, 1.0]]
    )
    valid_vectors = np.vstack([valid_vectors, *[valid_vectors[:1]] * 150])
    df = spark.createDataFrame(
        make_vectors_table((valid_vectors + 1e12).tolist() + INVALID_VECTORS)
    ).repartition(5)
    whitening = Whitening.fit(df)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(valid_vectors.T, bias=True))
    np.testing.assert_allclose(whitening.variances, eigenvalues[::-1], rtol=1e-12)

    actual = [
        row[0] for row in df.sort("vec_id").select(whitening.whitened()).collect()
    ]
    expected = (
        (valid_vectors - valid_vectors.mean(axis=0))
        @ eigenvectors
        / np.sqrt(eigenvalues)
    )[:, ::-1]
    np.testing.assert_allclose(
        actual[: len(valid_vectors)],
        expected * np.sign(expected[0] * actual[0]),
        atol=1e-10,
    )
    assert actual[len(valid_vectors) :] == [None] * len(INVALID_VECTORS)
    assert (
        whitening.identity_error(df)
        < 1e-12
        < 0.1
        < whitening.identity_error(df.where("vec_id >= 300"))
    )


@pytest.mark.parametrize(
    ("vectors", "n_rows"),
    [
        pytest.param([], 0, id="no rows"),
        pytest.param(INVALID_VECTORS[:-1], 0, id="no usable rows"),
        pytest.param([[0.1, 0.7]] * 3, 0, id="equal rows"),
        pytest.param(
            [[0.0, 0.0, 5.0], [1.0, 2.0, 5.0], [2.0, 4.0, 5.0], *INVALID_VECTORS],
            3,
            id="rows on a line",
        ),
        pytest.param(
            [[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]], 8, id="equal variances"
        ),
        pytest.param([[1e12], [-1e12]], 2, id="distances beyond 64 bits"),
    ],
)
def test_reports_only_components_with_nonzero_variance(
    spark, tmp_path, vectors, n_rows
):
    pq.write_table(make_vectors_table(vectors), table_path(str(tmp_path), "embeddings"))
    rows = queries.embedding_whitening(spark, str(tmp_path)).collect()
    assert len(rows) == n_rows and all(row.identity_error < 1e-12 for row in rows)


def test_report_matches_numpy_svd_on_sample_embeddings(spark, sample_dir):
    embeddings = pq.read_table(table_path(sample_dir, "embeddings")).sort_by("vec_id")
    quantized = (
        np.floor(64 * np.array(embeddings["embedding"].to_pylist())).astype(np.int64)
        + 1_000_000
    )
    n = len(quantized)
    scaled_deviations = len(quantized) * quantized - quantized.sum(axis=0)
    left_vectors, singular_values, _ = np.linalg.svd(
        scaled_deviations / n, full_matrices=False
    )

    result_pdf = (
        queries.embedding_whitening(spark, sample_dir)
        .toPandas()
        .sort_values(["vec_id", "component"])
    )
    actual = {name: result_pdf[name].to_numpy().reshape(n, 32) for name in result_pdf}
    assert (actual["component"] == np.arange(1, 33)).all() and (actual["n"] == n).all()
    assert (
        actual["deviation"].T == (scaled_deviations**2).sum(axis=1)
    ).all() and actual["identity_error"].max() < 1e-12
    expected = left_vectors[:, :32] * math.sqrt(n)
    np.testing.assert_allclose(
        actual["whitened"],
        expected * np.sign(expected[0] * actual["whitened"][0]),
        atol=1e-10,
    )
    np.testing.assert_allclose(
        actual["explained"][0],
        (singular_values**2 / (singular_values**2).sum())[:32],
        rtol=1e-12,
    )
