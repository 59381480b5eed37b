"""Label encoding and one-hot encoding for categorical columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    get,
    lit,
    posexplode,
    when,
)

from rackrank.functions.numbers import count_rows
from rackrank.functions.text import named
from rackrank.operators.frames import literal_frame
from rackrank.operators.numbering import number_rows
from rackrank.operators.profiling import profile

# Maximum number of levels to inline as literals. Above this, levels are indexed and joined.
MAX_INLINE_LEVELS = 256

LEVEL_SCHEMA = "column_no int, category string, slot int"


@dataclass(frozen=True)
class Codebook:
    """The distinct non-null levels of a set of string columns, sorted by code point.

    ``levels`` has one row per level, with a ``slot`` index that runs consecutively across columns.
    ``sizes`` holds the number of levels in each column.
    """

    columns: tuple[str, ...]
    levels: DataFrame
    sizes: tuple[int, ...]
    inline_levels: tuple[str, ...] | None

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], max_inline: int = MAX_INLINE_LEVELS
    ) -> Codebook:
        values = array(*map(named, columns)).cast("array<string>")
        distinct_df = df.select(posexplode(values).alias("column_no", "category"))
        distinct_df = distinct_df.dropna().distinct()
        head_rows = distinct_df.orderBy("column_no", "category").take(max_inline + 1)
        if len(head_rows) <= max_inline:
            rows = [(*level, slot) for slot, level in enumerate(head_rows)]
            levels_df = literal_frame(df.sparkSession, rows, LEVEL_SCHEMA)
            sizes = [
                sum(level.column_no == i for level in head_rows)
                for i in range(len(columns))
            ]
            inline_levels = tuple(level.category for level in head_rows)
            return cls(tuple(columns), levels_df, tuple(sizes), inline_levels)
        levels_df = number_rows(distinct_df, ["column_no", "category"], "slot")
        counts = dict(levels_df.groupBy("column_no").agg(count_rows()).collect())
        sizes = [counts.get(i, 0) for i in range(len(columns))]
        levels_df = levels_df.withColumn("slot", col("slot").cast("int"))
        return cls(tuple(columns), levels_df, tuple(sizes), None)

    @property
    def width(self) -> int:
        return sum(self.sizes)

    def encode(
        self, df: DataFrame, output_cols: Sequence[str] | None = None
    ) -> DataFrame:
        """Encode each column as zero-based codes in ``output_cols``, or in place by default.

        Null and unseen values are encoded as -1.
        """
        for i, (column, output_col) in enumerate(
            zip(self.columns, output_cols or self.columns)
        ):
            offset, size = sum(self.sizes[:i]), self.sizes[i]
            if self.inline_levels is not None:
                categories = lit(list(self.inline_levels[offset : offset + size]))
                code = (
                    array_position(categories.cast("array<string>"), named(column)) - 1
                )
            else:
                lookup_df = self.levels.filter(col("column_no") == i).select(
                    col("category").alias("_level"),
                    (col("slot") - offset).alias("_code"),
                )
                df = df.join(lookup_df, named(column) == col("_level"), "left")
                code = col("_code")
            df = df.withColumn(output_col, coalesce(code, lit(-1)).cast("int"))
            df = df.drop("_level", "_code")
        return df

    def with_indicators(
        self, df: DataFrame, output_col: str = "indicators"
    ) -> DataFrame:
        """Add a one-hot array with one entry per slot. No level is dropped; null is all zeros."""
        code_cols = [f"_code_{i}" for i in range(len(self.columns))]
        blocks = [
            _one_hot_array(col(name), size) for name, size in zip(code_cols, self.sizes)
        ]
        indicators = concat(array().cast("array<int>"), *blocks)
        return (
            self.encode(df, code_cols)
            .withColumn(output_col, indicators)
            .drop(*code_cols)
        )

    def hot_names(self) -> Column:
        """Return the names of a row's active indicators. Only valid for rows of the fitted data."""
        names = [concat(lit(f"{column}_"), named(column)) for column in self.columns]
        return array_compact(array(*names).cast("array<string>"))

    def indicator_names(self) -> DataFrame:
        """Return ``slot, column_name, category`` and the ``indicator`` name ``<column>_<value>``."""
        column = get(lit(list(self.columns)).cast("array<string>"), col("column_no"))
        indicator = concat(column, lit("_"), "category")
        return self.levels.select(
            "slot",
            column.alias("column_name"),
            "category",
            indicator.alias("indicator"),
        )


def find_encodable_columns(df: DataFrame, max_levels: int) -> list[str]:
    """Return the string columns with at most ``max_levels`` distinct values, including null."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    if not string_cols:
        return []
    encodable_df = profile(df.select(*map(named, string_cols))).filter(
        col("distinct_count") <= max_levels
    )
    encodable_cols = {row.column_name for row in encodable_df.collect()}
    return [name for name in string_cols if name in encodable_cols]


def _one_hot_array(code: Column, size: int) -> Column:
    def zeros(count: Column | int) -> Column:
        return array_repeat(lit(0), count)

    one_hot = concat(zeros(code), array(lit(1)), zeros(size - 1 - code))
    return when(code >= 0, one_hot).otherwise(zeros(size))
