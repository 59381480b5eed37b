"""Shuffle volume tests for trend model recommendations."""

import pytest
from pyspark.sql.functions import col

from rackrank.functions.ids import pack_id, unpack_id
from rackrank.models.trend import TrendModel
from rackrank.operators.frames import literal_frame
from rackrank.plans.workspace import Workspace
from tests.traffic import measure_shuffle, with_broadcast_disabled, write_purchase_log

pytestmark = pytest.mark.side_by_side

PURCHASE_COUNT = 20_000


def test_scoring_does_not_reshuffle_purchases_after_join(spark, tmp_path):
    data_dir = write_purchase_log(
        spark, tmp_path, PURCHASE_COUNT, 101, "pmod(xxhash64(id), 300)"
    )
    purchases_df = Workspace(with_broadcast_disabled(spark), data_dir).log()
    model = TrendModel.fit(purchases_df)
    metrics = measure_shuffle(spark, lambda: model.own_lists(purchases_df, 2).toArrow())
    assert len(metrics.result) == 101
    assert metrics.shuffled_rows < 1.3 * PURCHASE_COUNT


def test_id_packing_round_trips_and_compacts_hex_ids(spark):
    ids = [
        "0a" * 32,
        "0A",
        "0a",
        "a",
        "",
        " ",
        "x",
        "t",
        "\n",
        "abc\n",
        "é",
        "0x",
        "\0a",
        None,
    ]
    packed_col = pack_id(col("id"))
    df = literal_frame(spark, [[raw_id] for raw_id in ids], "id string")
    packed_ids, unpacked_ids = (
        df.select(packed_col, unpack_id(packed_col)).toArrow().to_pydict().values()
    )
    assert (
        unpacked_ids == ids
        and len(set(packed_ids)) == len(ids)
        and len(packed_ids[0]) == 33
    )
