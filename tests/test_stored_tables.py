import json
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import udf

from rackrank.operators.frames import run_concurrently
from rackrank.plans import customers, incremental, incremental_sql
from rackrank.plans.workspace import Workspace
from rackrank.sources import filesystem, scratch
from tests.support import (
    assert_tables_equal,
    day,
    purchases,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

SCHEMA = "key string, value int"


def test_scratch_scope_removes_checkpoints_on_exit(spark):
    with scratch.scratch_scope(spark):
        vectors_df = scratch.materialize(
            spark.range(3).selectExpr("array(1d) AS vector")
        )
        assert vectors_df.count() == 3
    with pytest.raises(Exception, match="FileNotFound"):
        vectors_df.count()


def test_scratch_scope_destroys_only_its_own_broadcasts(spark):
    def read_on_executor(broadcast):
        return spark.range(1).select(udf(lambda: broadcast.value)()).first()[0]

    outer = scratch.broadcast_in_scope(spark, "outer")
    with scratch.scratch_scope(spark):
        inner = scratch.broadcast_in_scope(spark, "inner")
        assert read_on_executor(inner) == "inner"
    assert read_on_executor(outer) == "outer"
    with pytest.raises(Exception, match="destroyed"):
        read_on_executor(inner)


def test_atomic_write_rejects_existing_commit_file(spark, tmp_path):
    filesystem.write_json_atomic(spark, str(tmp_path / "1.json"), {"writer": 1})
    with pytest.raises(FileExistsError):
        filesystem.write_json_atomic(spark, str(tmp_path / "1.json"), {"writer": 2})


@pytest.mark.side_by_side
def test_csv_ingestion_is_idempotent(spark, awkward, tmp_path):
    incremental.ingest_purchase_csv(spark, awkward, tmp_path)
    rejected_df = incremental.purchase_csv_rejects(spark, awkward, tmp_path)
    assert_tables_equal(
        rejected_df, run_sql(awkward, incremental_sql.PURCHASE_CSV_REJECTS)
    )
    ingested_df = incremental.ingest_purchase_csv(spark, awkward, tmp_path)
    assert_tables_equal(
        ingested_df, run_sql(awkward, incremental_sql.INGEST_PURCHASE_CSV)
    )


@pytest.mark.side_by_side
def test_weekly_counts_recover_from_interruption_between_commits(
    spark, awkward, tmp_path
):
    workspace = Workspace(spark, awkward)
    feed_df = workspace.table("purchase_feed")
    interrupted_store = incremental.WeeklySalesStore(spark, str(tmp_path))
    interrupted_store.start_from(workspace.log())
    interrupted_store.lines.load(feed_df.filter("file_name < 'b'"))

    resumed_store = incremental.WeeklySalesStore(spark, str(tmp_path))
    resumed_store.start_from(workspace.log())
    resumed_store.merge(feed_df.filter("file_name > 'a'"))
    resumed_store.merge(feed_df)
    assert_tables_equal(
        resumed_store.counts.read(),
        run_sql(awkward, incremental_sql.MERGE_LATE_WEEKLY_SALES),
    )


@pytest.mark.side_by_side
def test_override_merge_is_idempotent(spark, sample, tmp_path):
    first_run = collect_sorted_rows(incremental.override_merge(spark, sample, tmp_path))
    second_run = collect_sorted_rows(
        incremental.override_merge(spark, sample, tmp_path)
    )
    assert [row[:2] for row in second_run] == [row[:2] for row in first_run]
    assert {row[2] for row in second_run} <= {"unchanged", "kept"}


@pytest.mark.side_by_side
def test_extending_dictionary_preserves_existing_ordinals(spark, tmp_path):
    def extend_dictionary(dir_name: str, profile_ids: str, buyer_ids: str):
        data_dir = write_tables(
            tmp_path / dir_name,
            customers=[{"customer_id": customer_id} for customer_id in profile_ids],
            purchases=purchases(
                *((day(0), customer_id, 1) for customer_id in buyer_ids)
            ),
        )
        return collect_sorted_rows(
            customers.extend_customer_dictionary(spark, data_dir, tmp_path / "out")
        )

    first_run = extend_dictionary("monday", "aba", "zaz")
    assert first_run == [("a", 2, False), ("b", 1, False), ("z", 3, True)]
    assert extend_dictionary("tuesday", "b", "yz") == sorted(
        [*first_run, ("y", 4, True)]
    )


def test_scratch_scope_removes_only_its_own_files(spark):
    def create_file() -> str:
        return scratch.materialize(spark.range(3)).inputFiles()[0]

    existing_file = create_file()
    with scratch.scratch_scope(spark), ThreadPoolExecutor(1) as unrelated_pool:
        files = [
            existing_file,
            unrelated_pool.submit(create_file).result(),
            create_file(),
            *run_concurrently(spark, create_file),
        ]
    assert [filesystem.exists(spark, file) for file in files] == [
        True,
        True,
        False,
        False,
    ]


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
