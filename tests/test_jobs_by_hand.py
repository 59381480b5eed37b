"""Compare jobs with Python reference implementations independent of the jobs and their SQL."""

import inspect

import pytest

from rackrank.cli import discover_jobs
from rackrank.operators.frames import literal_frame
from rackrank.operators.profiling import infer_text_types
from tests import by_hand
from tests.support import close, collect_sorted_rows

pytestmark = pytest.mark.side_by_side

JOBS = discover_jobs()
JOBS_WITH_REFERENCE = [
    name for name, _ in inspect.getmembers(by_hand, inspect.isfunction) if name in JOBS
]


def sort_by_exact_values(rows) -> list[tuple]:
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


@pytest.mark.parametrize("job", JOBS_WITH_REFERENCE)
def test_job_matches_python_reference(spark, awkward, job):
    actual = sort_by_exact_values(collect_sorted_rows(JOBS[job](spark, awkward)))
    expected = sort_by_exact_values(getattr(by_hand, job)(awkward))
    assert len(actual) == len(expected) > 0
    assert not [pair for pair in zip(actual, expected) if not close(*pair)]


def test_infers_narrowest_type_for_each_string_column(spark):
    rows = [("007", "1.5", "1", None), ("-3", "2", "1e3", ""), ("0", None, "", None)]
    df = literal_frame(
        spark, rows, "code string, price string, note string, blank string"
    )
    assert collect_sorted_rows(infer_text_types(df)) == [
        ("blank", "empty", 0, 0),
        ("code", "integer", 3, 1),
        ("note", "text", 2, 0),
        ("price", "decimal", 2, 0),
    ]
