from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc
from rackrank.operators.dictionaries import translate_ids
from rackrank.operators.frames import literal_frame
from rackrank.operators.numbering import number_rows
from rackrank.operators.sequences import with_sequence_columns, ratio_split
from rackrank.plans.training_data import model_vocabulary
from rackrank.plans.workspace import Workspace
from tests.support import assert_tables_equal, day, collect_sorted_rows

HYPOTHESIS_SETTINGS = settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
PURCHASES_STRATEGY = st.lists(
    st.tuples(
        st.integers(0, 5).map(day), st.sampled_from("aaaabbc"), st.integers(0, 9)
    ),
    min_size=60,
    max_size=120,
)


def make_purchase_log(spark, rows):
    numbered_rows = [(row_no, *row) for row_no, row in enumerate(rows)]
    schema = "row_no bigint, t_dat date, customer_id string, article_id bigint"
    return literal_frame(spark, numbered_rows, schema).repartition(3)


@HYPOTHESIS_SETTINGS
@given(rows=PURCHASES_STRATEGY, max_history=st.sampled_from([2, 11]))
def test_skewed_customer_histories_span_block_boundaries(crowded, rows, max_history):
    lengths = Counter(row[1] for row in rows)
    histories = {}
    expected = []
    for row_no, (_, customer, article) in sorted(
        enumerate(rows), key=lambda row: row[1][0]
    ):
        history = histories.setdefault(customer, [])
        expected.append(
            (row_no, len(history), lengths[customer], history[-max_history:])
        )
        history.append(article)
    sequences_df = with_sequence_columns(make_purchase_log(crowded, rows), max_history)
    assert collect_sorted_rows(
        sequences_df.select("row_no", "step", "length", "history")
    ) == sorted(expected)


def test_row_numbers_are_contiguous_for_sparse_keys(crowded):
    keys = [-(2**62), *range(50), 2**40, 2**62]
    df = literal_frame(crowded, zip(keys), "key bigint").repartition(4)
    numbered_df = number_rows(df, [desc("key")], "place", start=1)
    assert collect_sorted_rows(numbered_df) == list(zip(keys, range(len(keys), 0, -1)))


@pytest.mark.parametrize(
    ("weights", "sizes"),
    [
        ((99, 0, 1), {1: (0, 0), 2: (0, 1), 100: (0, 1), 250: (0, 2)}),
        ((9.9, 0, 0.1), {199: (0, 1), 200: (0, 2)}),
        ((8, 1, 1), {2: (0, 1), 3: (1, 1), 25: (2, 2)}),
    ],
)
def test_ratio_split_sizes(spark, weights, sizes):
    rows = [
        (num_examples + 1, step)
        for num_examples in sizes
        for step in range(1, num_examples + 1)
    ]
    df = literal_frame(spark, rows, "length bigint, step bigint")
    counts = Counter(collect_sorted_rows(df.select("length", ratio_split(weights))))
    assert {n: (counts[n + 1, "valid"], counts[n + 1, "test"]) for n in sizes} == sizes


def test_decoding_the_stored_log_restores_every_id(spark, awkward, tmp_path):
    model_vocabulary(spark, awkward, tmp_path)
    decoded_df = spark.read.parquet(str(tmp_path / "encoded_log"))
    for entity in ("customer", "article"):
        vocabulary_df = spark.read.parquet(str(tmp_path / f"{entity}_id_vocabulary"))
        vocabulary_df = vocabulary_df.withColumnRenamed("ordinal", f"{entity}_ordinal")
        decoded_df = translate_ids(
            decoded_df, vocabulary_df, f"{entity}_ordinal", f"{entity}_id"
        )
    expected_df = Workspace(spark, awkward).ordered_log()
    assert_tables_equal(decoded_df.select(*expected_df.columns), expected_df)


def test_translate_ids_raises_on_unknown_id_by_default(spark):
    df = literal_frame(spark, [("a",), ("b",), (None,)], "id string")
    lookup_df = literal_frame(spark, [("a", 1)], "id string, ordinal int")
    assert collect_sorted_rows(
        translate_ids(df, lookup_df, "id", "ordinal", "drop")
    ) == [("a", 1)]
    with pytest.raises(Exception, match="unknown id: b"):
        translate_ids(df, lookup_df, "id", "ordinal").collect()
