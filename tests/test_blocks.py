"""Weighted sums of article vectors, computed without duplicating a vector per purchase."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from rackrank.operators.blocks import sum_weighted_vectors
from rackrank.operators.frames import literal_frame
from rackrank.session import BLOCK_BYTES, MODEL_BROADCAST_BYTES
from tests.support import close, collect_sorted_rows, with_settings

pytestmark = pytest.mark.side_by_side


def test_weighted_sums_handle_skewed_customers_and_skip_missing_vectors(crowded):
    session = with_settings(crowded, {BLOCK_BYTES.key: 2000})
    vectors = np.random.default_rng(0).normal(size=(60, 4))
    purchases = {
        "bulk": range(70),
        "none": [65],
        **{f"c{n}": [n, n + 7, 66] for n in range(9)},
    }
    rows = [
        (customer, article, 1.0 + article)
        for customer, articles in purchases.items()
        for article in articles
    ]
    weights_df = literal_frame(
        session, rows, "customer_id string, article_id long, weight double"
    )
    schema = "article_id long, vector array<double>"
    vectors_df = literal_frame(session, enumerate(vectors.tolist()), schema)
    weighted = (
        vectors
        / np.linalg.norm(vectors, axis=1, keepdims=True)
        * np.arange(1, 61)[:, None]
    )
    expected = [
        (customer, (np.isin(range(60), articles) @ weighted).tolist())
        for customer, articles in purchases.items()
    ]
    assert close(
        collect_sorted_rows(
            sum_weighted_vectors(weights_df, vectors_df, 4, of_directions=True)
        ),
        sorted(expected),
    )
