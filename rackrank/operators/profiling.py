"""Data profiling: shape, missing values, cardinality, numeric ranges and type inference.

Each profile scans its table once, regardless of the number of columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    every,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnan,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from rackrank.functions.missing import finite_or_null
from rackrank.functions.numbers import count_rows, total
from rackrank.functions.text import named
from rackrank.operators.frames import literal_frame
from rackrank.operators.partitioning import coalesce_for_sketches

# 2^14 registers give a standard error of about 0.8%.
SKETCH_PRECISION = 14

INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"
DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"


def shape(table: DataFrame) -> DataFrame:
    """Return a single row with ``row_count`` and ``column_count``."""
    column_count = lit(len(table.columns))
    return table.agg(
        count_rows().alias("row_count"), column_count.alias("column_count")
    )


def missing_counts(table: DataFrame) -> DataFrame:
    """Return ``column_name, null_count`` for every column, treating NaN as null."""
    aggs = {
        name: [count_if(value.isNull()).alias("null_count")]
        for name, value in _nan_as_null(table).items()
    }
    return _aggregate_per_column(table, aggs)


def profile(table: DataFrame) -> DataFrame:
    """Return each column's type, ``null_count`` and exact ``distinct_count``, plus the table shape.

    Null and NaN together count as one distinct value. Grouping by column and value pre-aggregates
    frequent values on the map side and distributes rare ones across all tasks.
    """
    values = _nan_as_null(table)
    dtypes = dict(table.dtypes)
    value_cols = {
        f"_as_{i}": dtype for i, dtype in enumerate(sorted(set(dtypes.values())))
    }

    def to_struct(column_index: int, name: str) -> Column:
        typed_values = [
            (values[name] if dtype == dtypes[name] else lit(None).cast(dtype)).alias(
                value_col
            )
            for value_col, dtype in value_cols.items()
        ]
        return struct(lit(column_index).alias("_column"), *typed_values)

    long_df = table.select(
        inline(array(*(to_struct(i, c) for i, c in enumerate(dtypes))))
    )
    is_null = coalesce(
        *(when(col(c).isNotNull(), False) for c in value_cols), lit(True)
    )
    counts_df = (
        long_df.groupBy("_column", *value_cols)
        .count()
        .groupBy("_column")
        .agg(
            F.sum("count").alias("row_count"),
            total(when(is_null, col("count"))).alias("null_count"),
            count_rows().alias("distinct_count"),
        )
    )
    columns_df = literal_frame(
        table.sparkSession,
        [
            (i, name, dtype, len(dtypes))
            for i, (name, dtype) in enumerate(dtypes.items())
        ],
        "_column int, column_name string, data_type string, column_count int",
    )
    return (
        columns_df.join(counts_df, "_column", "left")
        .fillna(0)
        .select(
            "column_name",
            "data_type",
            "row_count",
            "column_count",
            "null_count",
            "distinct_count",
        )
    )


def estimate_profile(table: DataFrame) -> DataFrame:
    """Return each column's exact ``null_count`` and HyperLogLog ``distinct_estimate``.

    Only sketches are shuffled, not the values themselves.
    """
    aggs = {}
    for name, value in _nan_as_null(table).items():
        null_count = count_if(value.isNull())
        estimate = hll_sketch_estimate(distinct_sketch(value)) + (null_count > 0).cast(
            "bigint"
        )
        aggs[name] = [
            null_count.alias("null_count"),
            estimate.alias("distinct_estimate"),
        ]
    return _aggregate_per_column(coalesce_for_sketches(table), aggs)


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values into a mergeable HyperLogLog sketch.

    Values are hashed first because the sketch supports few types and ignores empty strings.
    """
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_PRECISION)


def value_counts(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name, category, row_count`` for the string ``columns``, including nulls."""
    long_df = table.unpivot(
        [], [named(name) for name in columns], "column_name", "category"
    )
    return long_df.groupBy("column_name", "category").agg(
        count_rows().alias("row_count")
    )


def summarize_numeric(table: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """Compute the count, min, max and mean of the finite values of each named measure."""
    aggs = {}
    for name, measure in measures.items():
        finite_value = finite_or_null(measure.cast("double"))
        aggs[name] = [
            count(finite_value).alias("known_count"),
            count_if(finite_value.isNull()).alias("missing_count"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            avg(finite_value).alias("mean_value"),
        ]
    return _aggregate_per_column(table, aggs)


def infer_text_types(fields: DataFrame) -> DataFrame:
    """Infer each column's narrowest type: ``empty``, ``integer``, ``decimal`` or ``text``.

    ``leading_zero_count`` counts the values that would lose leading zeros if cast to an integer.
    """
    field = col("field")
    long_df = fields.unpivot(
        [], [named(name) for name in fields.columns], "column_name", "field"
    )
    stats_df = (
        long_df.filter(field != "")
        .groupBy("column_name")
        .agg(
            count_rows().alias("filled_count"),
            every(field.rlike(INTEGER_PATTERN)).alias("integers"),
            every(field.rlike(DECIMAL_PATTERN)).alias("decimals"),
            count_if(field.startswith("0") & (field != "0")).alias("padded"),
        )
    )
    columns_df = literal_frame(
        fields.sparkSession, zip(fields.columns), "column_name string"
    )
    inferred_type = (
        when(col("filled_count").isNull(), "empty")
        .when(col("integers"), "integer")
        .when(col("decimals"), "decimal")
        .otherwise("text")
    )
    return columns_df.join(stats_df, "column_name", "left").select(
        "column_name",
        inferred_type.alias("inferred_type"),
        coalesce("filled_count", lit(0)).alias("filled_count"),
        when(col("integers"), col("padded")).otherwise(0).alias("leading_zero_count"),
    )


def summarize_purchase_log(purchases_df: DataFrame) -> DataFrame:
    """Return one row of customer, article, purchase and pair counts, mean activity and sparsity."""
    counts_df = (
        purchases_df.groupBy("customer_id", "article_id")
        .count()
        .agg(
            count_distinct("customer_id").alias("customer_count"),
            count_distinct("article_id").alias("article_count"),
            total("count").alias("purchase_count"),
            count_rows().alias("pair_count"),
        )
    )
    per_customer = try_divide("purchase_count", "customer_count")
    return counts_df.withColumns(
        {
            "per_customer": per_customer,
            "per_article": try_divide("purchase_count", "article_count"),
            "sparsity": 1 - try_divide(per_customer, "article_count"),
        }
    )


def _nan_as_null(table: DataFrame) -> dict[str, Column]:
    return {
        name: (
            when(~isnan(named(name)), named(name))
            if dtype in ("double", "float")
            else named(name)
        )
        for name, dtype in table.dtypes
    }


def _aggregate_per_column(
    table: DataFrame, aggs: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Compute all aggregates in one pass and return one row per column."""
    rows = [
        struct(lit(name).alias("column_name"), *exprs) for name, exprs in aggs.items()
    ]
    return table.agg(array(*rows).alias("rows")).select(inline("rows"))
