import csv

import pytest

from rackrank.operators.encoding import Codebook
from rackrank.operators.frames import literal_frame
from rackrank.plans import articles
from tests.support import close, collect_sorted_rows, read_table_rows

NAN = float("nan")


@pytest.mark.parametrize("max_inline", [0, 10])
def test_ordinal_and_one_hot_encoding_at_low_and_high_cardinality(spark, max_inline):
    rows = [(0, "b", "x"), (1, "a", None), (2, None, "x"), (3, "B", "x")]
    df = literal_frame(spark, rows, "n int, `shoe.size` string, hue string")
    codebook = Codebook.fit(df, ["shoe.size", "hue"], max_inline)
    assert collect_sorted_rows(codebook.encode(df)) == [
        (0, 2, 0),
        (1, 1, -1),
        (2, -1, 0),
        (3, 0, 0),
    ]
    indicators = [row[-1] for row in collect_sorted_rows(codebook.with_indicators(df))]
    assert indicators == [[0, 0, 1, 1], [0, 1, 0, 0], [0, 0, 0, 1], [1, 0, 0, 1]]
    names = [row[-1] for row in collect_sorted_rows(codebook.indicator_names())]
    assert names == ["shoe.size_B", "shoe.size_a", "shoe.size_b", "hue_x"]


@pytest.fixture(scope="module")
def prepared_articles(spark, awkward):
    return {
        row.article_id: row
        for row in articles.prepare_articles(spark, awkward).collect()
    }
