import hashlib

import numpy as np
import pytest
from pyspark.sql.functions import concat, left, lit, nullif, spark_partition_id

from rackrank.llm.fingerprints import with_signatures
from rackrank.llm.revisions import ROWS_PER_RANGE, compare_revisions
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import with_settings

pytestmark = pytest.mark.side_by_side


def spliced(text, following):
    return concat(left(text, lit(200)), left(following, lit(40)))


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), [(4, "only one")], [(None, None)], []]
)
def test_compares_each_document_with_its_revision_and_next_document(crowded, rows):
    ordered = sorted((n is None, n or 0, text or "", n) for n, text in rows)
    cases = [
        (doc_id, text, text[:200] + next_text[:40], next_text)
        for (*_, text, doc_id), (*_, next_text, _) in zip(
            ordered, ordered[1:] + ordered[:1]
        )
    ]
    texts_df = documents(
        crowded, enumerate({text for case in cases for text in case[1:]})
    )
    signatures = {
        row.text: row.signature for row in with_signatures(texts_df).collect()
    }
    expected = [
        (
            doc_id,
            len(text),
            hashlib.sha256(revised.encode()).hexdigest(),
            signatures[text],
            signatures[revised],
            *(
                float(np.equal(signatures[text], signatures[other]).mean())
                for other in (revised, next_text)
            ),
        )
        for doc_id, text, revised, next_text in cases
    ]
    df = documents(with_settings(crowded, {ROWS_PER_RANGE.key: 2}), rows)
    result_df = compare_revisions(
        add_conflicting_columns(df, "range", "facts", "revised"), spliced
    )
    assert sort_rows(result_df) == sort_rows(expected)
    assert result_df.columns[:3] == ["doc_id", "n_chars", "revised_sha256"]


def test_null_revision_is_treated_as_empty(spark):
    df = documents(spark, [(1, generate_text(1, 30))])
    row = compare_revisions(df, lambda text, _: nullif(text, text), samples=5).first()
    assert (row.revised_signature, row.near_revised, row.near_next) == ([0] * 5, 0, 1)


def test_range_partitioning_balances_skewed_ids_in_one_shuffle(spark):
    ids_df = with_settings(spark, {ROWS_PER_RANGE.key: 10}).range(200)
    df = ids_df.selectExpr("id * id AS doc_id", "string(id) AS text")
    result_df = compare_revisions(df, spliced).withColumn("task", spark_partition_id())
    assert (
        result_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    assert np.bincount([row.task for row in result_df.collect()]).tolist() == [10] * 20
