"""Tests for per-image decoding cost and concurrent batch execution."""

import threading
from functools import partial

import pytest

from rackrank.operators.frames import overlapping

pytestmark = pytest.mark.side_by_side

FACTORY_MODE = "spark.sql.codegen.factoryMode"


def test_failed_step_aborts_subsequent_steps(spark):
    results = []

    def step(index: int, wait_for_previous) -> None:
        wait_for_previous()
        results.append(6 // (3 - index))

    with pytest.raises(ZeroDivisionError):
        overlapping(spark, [partial(step, index) for index in range(9)], 3)
    assert results == [2, 3, 6]
