"""Access to a job's input tables and output directory."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from rackrank.operators.sequences import REQUIRED_FIELDS, filter_complete_purchases
from rackrank.session import enable_skew_handling
from rackrank.sources import filesystem
from rackrank.sources.outputs import store
from rackrank.sources.scratch import new_scratch_path
from rackrank.sources.tables import TablePaths, read_table

logger = logging.getLogger("rackrank")

REPORT_FILE = "report.json"


class Workspace:
    """The input and output directories for a single job run."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | TablePaths,
        output_dir: str | None = None,
    ):
        enable_skew_handling(spark)
        self.spark = spark
        self.sources = TablePaths.of(data_dir)
        self.output_dir = str(output_dir or new_scratch_path(spark, "output"))

    def table(self, name: str, *columns: str) -> DataFrame:
        """Read a source table, requiring only the given ``columns`` (all columns by default)."""
        return read_table(self.spark, self.sources, name, columns)

    def log(self, *extra_columns: str) -> DataFrame:
        """Return the purchases that have a date, customer ID and article ID."""
        return filter_complete_purchases(
            self.table("purchases", *extra_columns, *REQUIRED_FIELDS)
        )

    def ordered_log(self) -> DataFrame:
        """Return :meth:`log` with ``row_no``, which orders purchases within a day."""
        return self.log("row_no")

    def audience(self) -> DataFrame:
        """Return the distinct customers to generate recommendations for."""
        return self.table("audience").dropna().distinct()

    def path(self, *parts: str) -> str:
        return filesystem.join(self.output_dir, *parts)

    def save(
        self, df: DataFrame, name: str, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Write ``df`` to the Parquet output ``name`` and read it back."""
        return store(df, self.path(name), options)

    def made_once(self, name: str, write_output: Callable[[], object]) -> str:
        """Return the path of output ``name``, calling ``write_output`` unless it is marked done."""
        marker_path = self.path(f"{name}.done")
        if not filesystem.exists(self.spark, marker_path):
            write_output()
            filesystem.write_json_atomic(self.spark, marker_path, {})
        return self.path(name)

    def report(self, **metrics) -> None:
        """Log the run's metrics and write them to the output directory."""
        logger.info("%s: %s", self.output_dir, metrics)
        filesystem.write_json(self.spark, self.path(REPORT_FILE), metrics)
