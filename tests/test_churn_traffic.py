"""Shuffle volume tests for week-over-week recommendation list churn."""

import pytest

from rackrank.plans.diagnostics import list_churn
from tests.traffic import measure_shuffle, with_broadcast_disabled, write_purchase_log


@pytest.mark.side_by_side
def test_customer_ids_are_shuffled_once_for_both_weeks(spark, tmp_path):
    data_dir = write_purchase_log(
        spark, tmp_path, 150_000, 5000, "pmod(xxhash64(id), 300)"
    )
    customers_df = (
        spark.read.parquet(f"{data_dir}/purchases.parquet")
        .select("customer_id")
        .distinct()
    )
    customers_df.write.parquet(f"{data_dir}/audience.parquet")
    metrics = measure_shuffle(
        spark, lambda: list_churn(with_broadcast_disabled(spark), data_dir).toArrow()
    )
    assert len(metrics.result)
    assert metrics.shuffled_bytes < 150_000 * 210
