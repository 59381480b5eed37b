"""Compare the PCA jobs with a singular value decomposition of the full matrix."""

import csv

import numpy as np
import pytest
from rackrank.plans import articles
from tests.support import (
    read_part_file_lines,
    read_report,
    collect_sorted_rows,
    read_table_rows,
    load_valid_vectors,
)


def decompose(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the top 20 sign-normalized components, singular values and explained variance ratios."""
    _, singular_values, components = np.linalg.svd(matrix - matrix.mean(axis=0))
    variance_ratios = singular_values**2 / (singular_values**2).sum()
    is_nonzero = variance_ratios[:20] > 1e-9
    signs = np.sign(components[np.arange(20), abs(components[:20]).argmax(axis=1)])
    return (
        components[:20].T * signs * is_nonzero,
        singular_values[:20] * is_nonzero,
        variance_ratios[:20] * is_nonzero,
    )


@pytest.fixture(scope="module")
def matrices(awkward) -> tuple[list[int], dict[str, np.ndarray]]:
    vectors = {
        modality: load_valid_vectors(awkward, "article_vectors", f"{modality}_vec", 512)
        for modality in ("image", "text")
    }
    catalog_ids = {row["article_id"] for row in read_table_rows(awkward, "articles")}
    ids = sorted(catalog_ids & vectors["image"].keys() & vectors["text"].keys())
    return ids, {
        modality: np.array([by_id[article_id] for article_id in ids])
        for modality, by_id in vectors.items()
    }


def test_prepared_articles(crowded, awkward, tmp_path, matrices):
    ids, matrix_by_modality = matrices
    prepared = (
        articles.prepare_articles(crowded, awkward, tmp_path)
        .toArrow()
        .sort_by("article_id")
    )
    assert prepared["article_id"].to_pylist() == ids
    for modality, matrix in matrix_by_modality.items():
        expected = (matrix - matrix.mean(axis=0)) @ decompose(matrix)[0]
        np.testing.assert_allclose(
            prepared[f"{modality}_pcs"].to_pylist(), expected, atol=1e-9
        )

    assert read_report(tmp_path) == {"left_out": {"missing": 1, "malformed": 14}}
    parts = read_part_file_lines(tmp_path / "prepared_articles.csv")
    records = [record for lines in parts for record in csv.reader(lines[1:])]
    assert [len(record) for record in records] == [48] * len(ids)
    assert parts[0][0].endswith("detail_desc_18,detail_desc_19")


def test_spectrum_is_zero_beyond_matrix_rank(spark, awkward, matrices):
    spectrum = collect_sorted_rows(articles.pca_spectrum(spark, awkward))
    expected = np.hstack([decompose(matrix)[1:] for matrix in matrices[1].values()]).T
    np.testing.assert_allclose([row[2:] for row in spectrum], expected, atol=1e-9)
    assert spectrum[-1] == ("text", 19, 0.0, 0.0)


def test_new_articles_are_projected_onto_saved_components(spark, awkward, tmp_path):
    vectors = load_valid_vectors(awkward, "article_vectors", "image_vec", 512)
    sold_ids = {row["article_id"] for row in read_table_rows(awkward, "purchases")}
    train_matrix = np.array(
        [vector for article_id, vector in vectors.items() if article_id in sold_ids]
    )
    unsold_ids = sorted(vectors.keys() - sold_ids)
    centred = np.array(
        [vectors[article_id] for article_id in unsold_ids]
    ) - train_matrix.mean(axis=0)
    components = decompose(train_matrix)[0]

    ids, projections, residuals = zip(
        *collect_sorted_rows(articles.project_new_articles(spark, awkward, tmp_path))
    )
    assert list(ids) == unsold_ids and (tmp_path / "image_components.json").exists()
    np.testing.assert_allclose(projections, centred @ components, atol=1e-9)
    np.testing.assert_allclose(
        residuals, np.linalg.norm(centred - centred @ components @ components.T, axis=1)
    )


@pytest.mark.parametrize("job", [articles.pca_spectrum, articles.project_new_articles])
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty).isEmpty()
