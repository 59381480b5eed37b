"""Tests for trained models: gradients, accuracy on held-out purchases, and data leakage."""

from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from rackrank.operators.frames import run_concurrently
from rackrank.sources import filesystem
from rackrank.sources.scratch import IterationCheckpointer, materialize, scratch_scope
from rackrank.sources.tables import TablePaths
from tests.support import (
    to_arrow_table,
    close,
    day,
    collect_sorted_rows,
    read_table_rows,
    load_timelines,
)


def collect_validated_lists(ranked_df, k: int = 12) -> dict[str, list[int]]:
    """Collect each customer's list, asserting ``k`` distinct articles with finite, descending scores."""
    recommendations, last_scores = {}, {}
    for customer, rank, article, score in collect_sorted_rows(ranked_df):
        recommendations.setdefault(customer, []).append(article)
        assert rank == len(
            recommendations[customer]
        ) and -np.inf < score <= last_scores.get(customer, 1e300)
        last_scores[customer] = score
    assert {len(set(articles)) for articles in recommendations.values()} == {k}
    return recommendations


def compute_lift_over_best_sellers(
    recommendations: dict[str, list[int]], data_dir: str
) -> float:
    histories = {
        customer: history
        for customer, history in load_timelines(data_dir).items()
        if len(history) > 2
    }
    counts = Counter(
        article for history in histories.values() for article in history[:-1]
    )
    best_sellers = dict(counts.most_common(12))
    hits = sum(
        history[-1] in recommendations[customer]
        for customer, history in histories.items()
    )
    return hits / sum(history[-1] in best_sellers for history in histories.values())


def replace_purchased_articles(
    data_dir: str, output_dir: Path, row_numbers: set[int]
) -> TablePaths:
    """Return paths to the same tables, with the given purchases changed to an unseen article ID."""
    rows = [
        {**row, "article_id": 424242} if row["row_no"] in row_numbers else row
        for row in read_table_rows(data_dir, "purchases")
    ]
    pq.write_table(to_arrow_table("purchases", rows), output_dir / "changed.parquet")
    return TablePaths(data_dir, {"purchases": output_dir / "changed.parquet"})


def run_on_both_datasets(
    spark, job, data_dir: str, modified_paths: TablePaths, **options
) -> list[list[tuple]]:
    return run_concurrently(
        spark,
        lambda: collect_sorted_rows(job(spark, data_dir, **options)),
        lambda: collect_sorted_rows(job(spark, modified_paths, **options)),
    )


@pytest.mark.side_by_side
def test_iteration_checkpointer_retains_only_latest_checkpoint(spark):
    checkpoint_dirs = []
    with scratch_scope(spark):
        checkpointer, vectors_df = IterationCheckpointer(), spark.range(3).selectExpr(
            "array(double(id)) AS vector"
        )
        for _ in range(3):
            with checkpointer.next_version():
                vectors_df = materialize(
                    vectors_df.selectExpr("array(vector[0] + 1) AS vector")
                )
            checkpoint_dirs.append(
                vectors_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
            )
        with pytest.raises(ZeroDivisionError), checkpointer.next_version():
            raise ZeroDivisionError
        assert [filesystem.exists(spark, path) for path in checkpoint_dirs] == [
            False,
            False,
            True,
        ]
        assert collect_sorted_rows(vectors_df) == [([3],), ([4],), ([5],)]
    assert not filesystem.exists(spark, checkpoint_dirs[-1])
