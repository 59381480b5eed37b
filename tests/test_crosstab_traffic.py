"""Shuffle volume tests for the purchase contingency table."""

import pyarrow.parquet as pq
import pytest

from rackrank.plans.profiling import crosstab
from tests.support import to_arrow_table, collect_sorted_rows
from tests.traffic import measure_shuffle, with_broadcast_disabled, write_purchase_log


@pytest.mark.side_by_side
def test_best_seller_purchases_are_not_shuffled_by_article(spark, tmp_path):
    data_dir = write_purchase_log(spark, tmp_path, 5000, 5000, "7")
    pq.write_table(
        to_arrow_table("articles", [{"article_id": 7, "index_name": "Sport"}]),
        tmp_path / "articles.parquet",
    )
    purchases_df = spark.read.parquet(f"{data_dir}/purchases.parquet")
    profiles_df = purchases_df.selectExpr(
        "row_no", "customer_id", "'ACTIVE' AS club_member_status"
    )
    profiles_df.write.parquet(f"{data_dir}/customers.parquet")
    metrics = measure_shuffle(
        spark,
        lambda: collect_sorted_rows(crosstab(with_broadcast_disabled(spark), data_dir)),
    )
    assert metrics.result == [("ACTIVE", "Sport", 5000, 5000.0)]
    # Purchases and profiles are each shuffled once by customer; other shuffles are negligible.
    assert metrics.shuffled_rows < 2.1 * 5000
