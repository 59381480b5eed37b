import math

import pytest

from rackrank.operators import association, metrics
from rackrank.operators.frames import literal_frame
from rackrank.plans import profiling, profiling_sql, sketches
from rackrank.plans.common_sql import LOG
from tests.support import (
    close,
    read_report,
    collect_sorted_rows,
    run_sql,
    read_table_rows,
)


@pytest.fixture(params=["awkward", "larger_sample"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def near(count: int):
    return pytest.approx(count, abs=max(2, 0.05 * count))


def test_correlation_skips_incomplete_pairs_and_constant_columns(spark):
    rows = [(1.0, 2.0, 0.1), (2.0, 4.0, 0.1), (3.0, None, 0.1), (4.0, 8.0, 0.1)]
    df = literal_frame(spark, rows, "x double, y double, flat double")
    matrix = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(association.pearson_matrix(df, df.columns))
    }
    assert matrix["x", "y"] == matrix["y", "x"] == (3, pytest.approx(1.0))
    assert matrix["x", "flat"] == (4, None)


def test_chi_square_applies_continuity_correction_to_2x2_tables(spark):
    df = literal_frame(spark, [("a", "x"), ("b", "y")] * 10, "l string, r string")
    chi_square_df = association.chi_square_tests(df, [("l", "r")])
    actual = collect_sorted_rows(
        chi_square_df.select("dof", "chi2", association.bias_corrected_cramers_v())
    )
    assert close(actual, [(1, 16.2, 0.894117)], 1e-6)


def test_ranking_metrics_ignore_duplicates_and_score_missing_lists_as_zero(spark):
    ground_truth_df = literal_frame(
        spark, [("a", 7), ("b", 7)], "customer_id string, article_id bigint"
    )
    schema = "customer_id string, article_ids array<bigint>"
    recommendations_df = literal_frame(spark, [("a", [5, 7, 7])], schema)
    hits_df = metrics.find_hits(ground_truth_df, recommendations_df, 3)
    scores_df = metrics.mean_metrics(
        hits_df, 3, [*metrics.RANKING_METRICS, "map"], by=["customer_id"]
    )
    expected = [
        ("a", 1, 1, 0.5, 1 / math.log2(3), 1, 1 / 3, 0.5),
        ("b", 1, 0, 0, 0, 0, 0, 0),
    ]
    assert close(collect_sorted_rows(scores_df), expected)


def test_profile_report_lists_null_counts_and_first_rows(spark, awkward, tmp_path):
    profiling.profile_tables(spark, awkward, tmp_path)
    report = read_report(tmp_path)
    null_counts = collect_sorted_rows(run_sql(awkward, profiling_sql.NULL_COUNTS))
    assert report["missing_values"] == {
        f"{table}.{column}": n for table, column, n in null_counts
    }
    first_row_numbers = sorted(
        row["row_no"] for row in read_table_rows(awkward, "purchases")
    )[:5]
    assert [
        row["row_no"] for row in report["first_rows"]["purchases"]
    ] == first_row_numbers


def test_approx_cardinality(spark, data):
    exact = collect_sorted_rows(run_sql(data, profiling_sql.PROFILE_TABLES))
    expected = [
        (table, column, nulls, near(count)) for table, column, *_, nulls, count in exact
    ]
    assert collect_sorted_rows(profiling.approx_cardinality(spark, data)) == expected


def test_approx_weekly_buyers(spark, data):
    query = f"""WITH {LOG}
        SELECT w.week_end, count(*) FILTER (log.week_end = w.week_end),
            count(DISTINCT customer_id) FILTER (log.week_end = w.week_end),
            count(DISTINCT customer_id) FILTER (log.week_end >= w.week_end - 21),
            count(DISTINCT customer_id)
        FROM (SELECT DISTINCT week_end FROM log) w JOIN log ON log.week_end <= w.week_end
        GROUP BY 1"""
    exact = collect_sorted_rows(run_sql(data, query))
    expected = [
        (week, units, *map(near, buyer_counts)) for week, units, *buyer_counts in exact
    ]
    assert collect_sorted_rows(sketches.approx_weekly_buyers(spark, data)) == expected


def test_approx_price_quantiles(spark, data):
    query = """SELECT product_group_name, list(price) FROM purchases JOIN articles
        USING (article_id) WHERE isfinite(price) AND product_group_name IS NOT NULL GROUP BY 1"""
    prices_by_group = dict(collect_sorted_rows(run_sql(data, query)))
    estimates = collect_sorted_rows(sketches.approx_price_quantiles(spark, data))
    assert len(estimates) == 5 * len(prices_by_group)
    for group, percentile, count, estimate in estimates:
        prices = prices_by_group[group]
        assert count == len(prices) and estimate in prices
        assert (
            sum(price < estimate for price in prices)
            <= (percentile + 0.5) / 100 * count
        )
        assert (
            sum(price <= estimate for price in prices)
            >= (percentile - 0.5) / 100 * count
        )


def test_approx_bestsellers(spark, data):
    query = f"""WITH {LOG}
        SELECT week_end, article_id, count(*), sum(count(*)) OVER (PARTITION BY week_end)::BIGINT
        FROM log GROUP BY 1, 2"""
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(sketches.approx_bestsellers(spark, data))
    }
    for week, article, units, week_units in collect_sorted_rows(run_sql(data, query)):
        if estimate := estimates.pop((week, article), None):
            assert estimate == (
                week_units,
                pytest.approx(units, abs=0.005 * week_units),
            )
        assert units >= 0.005 * week_units if estimate else units < 0.01 * week_units
    assert not estimates
