"""Check the physical plan properties needed to scale to large, skewed inputs."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, spark_partition_id

from rackrank.operators.partitioning import (
    find_skewed_keys,
    join_vectors,
    join_dimension,
    salted_join,
)
from rackrank.operators.sequences import with_sequence_columns, get_latest_purchases
from rackrank.plans import profiling
from rackrank.plans.workspace import Workspace
from rackrank.session import HEAVY_GROUP_ROWS, MODEL_BROADCAST_BYTES
from rackrank.sources.scratch import materialize
from tests.support import with_settings

ROW_COUNT = 60_000


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_partition_fraction(df) -> float:
    sizes = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed_log(crowded):
    """Return a multi-partition purchase log in which one customer has a third of the rows."""
    settings = {
        HEAVY_GROUP_ROWS.key: 2000,
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    range_df = with_settings(crowded, settings).range(ROW_COUNT, numPartitions=8)
    return range_df.selectExpr(
        "id AS row_no",
        "DATE '2020-09-22' AS t_dat",
        "IF(id % 3 = 0, 'bulk', string(id % 5000)) AS customer_id",
        "xxhash64(id) AS article_id",
    )


def test_skewed_customer_history_is_split_across_partitions(skewed_log):
    assert find_skewed_keys(skewed_log, "customer_id") == ["bulk"]
    assert (
        get_max_partition_fraction(
            with_sequence_columns(skewed_log, 3).filter("step + size(history) >= 0")
        )
        < 0.1
    )


def test_skew_join_applies_when_dimension_is_grouped_by_join_key(skewed_log):
    counts_df = skewed_log.groupBy("customer_id").count()
    joined_df = (
        join_dimension(skewed_log, counts_df, "customer_id")
        .groupBy("customer_id")
        .max("article_id")
    )
    joined_df.collect()
    assert "skew=true" in get_executed_plan(joined_df)


def test_join_vectors_spreads_skewed_key_across_partitions(skewed_log):
    skewed_log.sparkSession.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    customers_df = skewed_log.select("customer_id").distinct()
    vectors_df = materialize(
        customers_df.withColumn("vector", array(F.hash("customer_id")))
    )
    unsalted_df = skewed_log.join(vectors_df, "customer_id")
    salted_df = join_vectors(skewed_log, vectors_df, "customer_id", 1)
    assert (
        get_max_partition_fraction(salted_df)
        < 0.15
        < 0.33
        < get_max_partition_fraction(unsalted_df)
    )
    assert salted_df.columns == unsalted_df.columns and sorted(
        salted_df.collect()
    ) == sorted(unsalted_df.collect())


def test_salted_partitioning_is_unaffected_by_floating_point_error(skewed_log):
    skewed_log.sparkSession.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    customers_df = materialize(skewed_log.select("customer_id").distinct())

    def get_partition_assignments(weight: float) -> list:
        joined_df = salted_join(
            skewed_log.withColumn("weight", lit(weight)), customers_df, "customer_id"
        )
        return sorted(joined_df.select("row_no", spark_partition_id()).collect())

    assert get_partition_assignments(0.1 + 0.2) == get_partition_assignments(0.3)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_for_null_unmatched_and_duplicate_keys(
    crowded, how
):
    key_expr = (
        "CASE id % 5 WHEN 0 THEN NULL WHEN 1 THEN 1 WHEN 2 THEN -1 ELSE id END AS key"
    )
    fact_df = crowded.range(500).selectExpr(key_expr, "id % 7 AS amount")
    dim_df = crowded.range(300).selectExpr("nullif(id % 200, 0) AS key", "id AS detail")
    actual_df = salted_join(fact_df, dim_df, "key", how)
    expected_df = fact_df.join(dim_df, "key", how)
    assert sorted(find_skewed_keys(fact_df, "key")) == [-1, 1]
    assert sorted(actual_df.collect(), key=repr) == sorted(
        expected_df.collect(), key=repr
    )


def test_latest_purchases_limit_is_applied_before_shuffle(skewed_log):
    plan = get_executed_plan(get_latest_purchases(skewed_log, 50))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(("limit", "broadcast"), [(100_000, False), (1_000_000, True)])
def test_vector_broadcast_uses_computed_size_instead_of_planner_estimate(
    spark, limit, broadcast
):
    session = with_settings(spark, {MODEL_BROADCAST_BYTES.key: limit})
    vectors_df = materialize(
        session.range(100).selectExpr("id", "array_repeat(1d, 512) AS vector")
    )
    joined_df = join_vectors(session.range(10), vectors_df, "id", 512, "left")
    assert ("Broadcast" in get_executed_plan(joined_df)) == broadcast


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, sample):
    verbose_session = with_settings(spark, {"spark.sql.maxMetadataStringLength": 500})
    plan = get_executed_plan(Workspace(verbose_session, sample).log())
    assert "ReadSchema: struct<t_dat:date,customer_id:string,article_id:bigint>" in plan
    assert "[IsNotNull(t_dat), IsNotNull(customer_id), IsNotNull(article_id)]" in plan


@pytest.mark.parametrize(
    "job",
    [profiling.crosstab, profiling.cramers_v],
)
def test_relational_jobs_use_equi_joins_and_no_python_udfs(crowded, sample, job):
    plan = get_executed_plan(job(crowded, sample))
    assert not re.search("Cartesian|NestedLoop|Broadcast|Python|InArrow", plan)
