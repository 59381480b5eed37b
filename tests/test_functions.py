import datetime as dt

import pytest
from pyspark.sql.functions import col

from rackrank.functions import calendar, ids, lists, missing, numbers, text, vectors
from rackrank.models.trend import TimeDecay
from rackrank.operators.frames import literal_frame
from tests.support import TUESDAY, day, collect_sorted_rows

NAN, INF = float("nan"), float("inf")


@pytest.fixture
def apply(crowded):
    def apply(column_fn, data_type, values):
        df = literal_frame(crowded, zip(values), f"x {data_type}")
        return df.select(column_fn(col("x"))).toArrow().column(0).to_pylist()

    return apply


def test_weeks_run_from_wednesday_to_tuesday(apply):
    dates = [day(7), day(6), day(1), day(0), dt.date(1969, 12, 25)]
    expected = [day(7), TUESDAY, TUESDAY, TUESDAY, dt.date(1969, 12, 30)]
    assert apply(calendar.week_ending, "date", dates) == expected


def test_epoch_seconds_ignore_the_time_zone_and_do_not_overflow(apply):
    dates = [TUESDAY, dt.date(2100, 1, 1), None]
    assert apply(calendar.epoch_seconds, "date", dates) == [
        1600732800.0,
        4102444800.0,
        None,
    ]


def test_time_decay_falls_below_threshold_then_reaches_zero(apply):
    weights = apply(TimeDecay().weight, "int", [1, 7, 30, 516, 517, 625])
    expected = [146809.6130, 45438.6564, 3936.1675, 100.5636, 99.4987, 0]
    assert weights == pytest.approx(expected, abs=1e-4)
    assert TimeDecay().horizon() == 624


def test_hex_key_parses_twos_complement(apply):
    cases = {
        "zz000000000000002a": 42,
        "FFFFffffFFFFffff": -1,
        "8000000000000000": -(2**63),
        "2a": 42,
        "": None,
        "2a\n": None,
        "-2a": None,
    }
    assert apply(ids.hex_key, "string", cases) == list(cases.values())


def test_article_ids_are_zero_padded_without_truncation(apply):
    assert apply(ids.image_path, "bigint", [108775015, 12345678901]) == [
        "images/010/0108775015.jpg",
        "images/123/12345678901.jpg",
    ]


def test_article_id_filed_at_requires_canonical_path(apply):
    paths = [
        "images/010/0108775015.jpg",
        "images/011/0108775015.jpg",
        "images/010/108775015.jpg",
    ]
    assert apply(ids.article_id_filed_at, "string", paths) == [108775015, None, None]
    assert apply(ids.article_id_in_name, "string", paths) == [108775015] * 3


@pytest.mark.parametrize(
    ("distinct", "padded"), [(False, [2, 1, 2]), (True, [2, 1, 3])]
)
def test_pad_with_fallback(apply, distinct, padded):
    def pad(items):
        return lists.pad_with_fallback(
            items, lists.long_array([1, 2, 3]), 3, distinct=distinct
        )

    assert apply(pad, "array<bigint>", [[2], None, [9, 8, 7, 6]]) == [
        padded,
        [1, 2, 3],
        [9, 8, 7],
    ]


@pytest.mark.parametrize("k", [3, lists.MAX_RANK_COLUMNS + 1])
def test_ranked_rows_are_collected_in_rank_order(spark, k):
    rows = [("a", 2, 10), ("a", 1, 20), ("b", 1, 30)]
    grouped = literal_frame(spark, rows, "key string, rank int, id bigint").groupBy(
        "key"
    )
    assert collect_sorted_rows(grouped.agg(lists.collect_ranked("id", k))) == [
        ("a", [20, 10]),
        ("b", [30]),
    ]


def test_normalize_missing_can_preserve_nulls(apply):
    def normalize(column):
        return missing.normalize_missing(column, ["", "nan"], fill_nulls=False)

    assert apply(normalize, "string", ["", "nan", "nan ", None]) == [
        "NONE",
        "NONE",
        "nan ",
        None,
    ]


def test_plain_decimal_uses_fixed_point_notation(apply):
    values = [25.0, 1.6e9, -1e-5, 1e20, NAN, INF]
    expected = [
        "25.0",
        "1600000000.0",
        "-0.00001",
        "100000000000000000000.0",
        None,
        None,
    ]
    assert apply(text.plain_decimal, "double", values) == expected


def test_rounding_is_half_up_and_removes_floating_point_error(apply):
    assert apply(lambda x: numbers.at_decimals(x, 0), "double", [0.5, 1.5, 2.4]) == [
        1,
        2,
        2,
    ]
    assert apply(numbers.at_decimals, "double", [0.1 + 0.2, 0.3]) == [0.3, 0.3]


def test_valid_vectors_require_expected_dimension_and_finite_values(apply):
    values = [[0.0, 1.0], None, [1.0], [1.0, None], [1.0, NAN], [INF, 1.0], [-INF, 1.0]]
    is_valid = apply(lambda x: vectors.is_valid_vector(x, 2), "array<float>", values)
    assert is_valid == [True] + [False] * 6
