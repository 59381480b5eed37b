"""Column association measures: correlation, contingency tests and functional dependencies."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    count_if,
    covar_pop,
    greatest,
    inline,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from rackrank.functions.missing import is_finite
from rackrank.functions.numbers import count_rows
from rackrank.functions.text import named
from rackrank.operators.frames import literal_frame
from rackrank.operators.partitioning import join_dimension
from rackrank.sources.scratch import materialize

PAIR_COLUMNS = ["left_column", "right_column"]

ColumnPairs = Sequence[tuple[str, str]]

# Every task holds the marginal totals of the lower-cardinality column. Above this limit, the
# contingency table would have over 10^12 cells.
MAX_SMALLER_CARDINALITY = 1_000_000


def pearson_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``pair_count`` and ``correlation`` for every ordered pair of numeric ``columns``.

    Each pair uses only rows where both values are finite. The correlation is null if either column
    is constant over those rows.
    """
    pairs = list(combinations_with_replacement(columns, 2))
    x, y = col("left_value"), col("right_value")
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    stddev_product = sqrt(var_pop(x)) * sqrt(var_pop(y))
    correlation = when(has_variance, try_divide(covar_pop(x, y), stddev_product))
    stats_df = (
        _explode_column_pairs(df, pairs, "double")
        .filter(is_finite(x) & is_finite(y))
        .groupBy("pair")
        .agg(count_rows().alias("pair_count"), correlation.alias("correlation"))
    )
    symmetric_pairs = {
        (i, *names) for i, pair in enumerate(pairs) for names in (pair, pair[::-1])
    }
    return _join_pair_names(stats_df, sorted(symmetric_pairs)).fillna({"pair_count": 0})


def contingency_table(
    df: DataFrame, row_key: str, column_key: str, weight: Column
) -> DataFrame:
    """Cross-tabulate ``observed`` and ``expected`` weights over two columns' non-null levels.

    Empty cells are generated by pairing each level of the higher-cardinality column with an array
    of the other column's levels. The array's length is at most the square root of the output row
    count. It is checked up front, raising ``ValueError`` above ``MAX_SMALLER_CARDINALITY``.
    """
    cells_df = materialize(
        df.dropna(subset=[row_key, column_key])
        .groupBy(row_key, column_key)
        .agg(F.sum(weight).alias("observed"))
    )
    row_levels, column_levels, grand_total = cells_df.agg(
        count_distinct(row_key), count_distinct(column_key), F.sum("observed")
    ).first()
    if min(row_levels, column_levels) > MAX_SMALLER_CARDINALITY:
        raise ValueError(
            f"a full table of {row_levels} x {column_levels} levels is too large"
        )
    large_key, small_key = (
        (row_key, column_key) if row_levels >= column_levels else (column_key, row_key)
    )
    small_totals_df = cells_df.groupBy(small_key).agg(
        F.sum("observed").alias("short_total")
    )
    levels_array = small_totals_df.agg(
        collect_list(struct(small_key, "short_total"))
    ).scalar()
    grid_df = cells_df.groupBy(large_key).agg(F.sum("observed").alias("long_total"))
    grid_df = grid_df.withColumn("levels", levels_array).select(
        large_key, "long_total", inline("levels")
    )
    expected = (
        col("long_total").cast("double") * col("short_total") / lit(grand_total or 1)
    )
    return grid_df.join(cells_df, [row_key, column_key], "left").select(
        row_key,
        column_key,
        coalesce("observed", lit(0)).alias("observed"),
        expected.alias("expected"),
    )


def chi_square_tests(df: DataFrame, pairs: ColumnPairs) -> DataFrame:
    """Run Pearson's test of independence for each pair, using rows where both values are non-null.

    Returns ``pair_count``, ``left_levels``, ``right_levels``, ``dof`` and ``chi2``. Yates'
    correction is applied to 2x2 tables. Empty cells are never generated: each contributes its
    expected count, and these sum to the total minus the expected counts of the non-empty cells.
    """
    enriched_df = cells_df = materialize(_count_cells(df, pairs))
    for side in ("left", "right"):
        join_keys = ["pair", f"{side}_value"]
        marginals_df = cells_df.groupBy(*join_keys).agg(
            F.sum("count").alias(f"{side}_total")
        )
        enriched_df = join_dimension(enriched_df, marginals_df, join_keys)
    sizes_df = cells_df.groupBy("pair").agg(
        F.sum("count").alias("pair_count"),
        count_distinct("left_value").alias("left_levels"),
        count_distinct("right_value").alias("right_levels"),
    )

    n = col("pair_count")
    marginal_product = col("left_total").cast("decimal(18, 0)") * col("right_total")
    expected = marginal_product.cast("double") / n
    residual = F.abs(col("count") - expected)
    empty_cell_chi2 = (n.cast("decimal(18, 0)") * n - F.sum(marginal_product)).cast(
        "double"
    ) / n
    stats_df = (
        join_dimension(enriched_df, sizes_df, "pair")
        .groupBy(*sizes_df.columns)
        .agg(
            (F.sum(residual * residual / expected) + empty_cell_chi2).alias("chi2"),
            F.max(residual).alias("gap"),
        )
    )

    # All four cells of a 2x2 table have the same absolute residual.
    dof = (col("left_levels") - 1) * (col("right_levels") - 1)
    yates = when(col("gap") > 0.5, F.pow(1 - 0.5 / col("gap"), 2)).otherwise(0.0)
    correction = when(dof == 0, 0.0).when(dof == 1, yates).otherwise(1.0)
    results_df = stats_df.withColumns(
        {"dof": dof, "chi2": col("chi2") * correction}
    ).drop("gap")
    return _join_pair_names(results_df, _enumerate_pairs(pairs)).fillna(0)


def bias_corrected_cramers_v() -> Column:
    """Compute bias-corrected Cramer's V (Bergsma, 2013) from a :func:`chi_square_tests` row."""
    n = col("pair_count").cast("double")
    r = col("left_levels").cast("double")
    k = col("right_levels").cast("double")
    phi2 = greatest(col("chi2") / n - col("dof") / (n - 1), lit(0.0))
    denominator = least(*((levels - 1) * (n - levels) / (n - 1) for levels in (r, k)))
    return when((least(r, k) >= 2) & (greatest(r, k) < n), sqrt(phi2 / denominator))


def check_functional_dependencies(df: DataFrame, pairs: ColumnPairs) -> DataFrame:
    """Check each pair for functional dependencies, using rows where both values are non-null.

    ``left_conflicts`` counts left values that map to multiple right values, and ``right_conflicts``
    counts the reverse. ``relation`` is the resulting cardinality, such as ``one_to_many``.
    """
    cells_df = _count_cells(df, pairs)
    unpivoted_df = cells_df.unpivot(
        "pair", ["left_value", "right_value"], "side", "value"
    )
    ambiguous_df = (
        unpivoted_df.groupBy("pair", "side", "value").count().filter("count > 1")
    )
    conflicts_df = ambiguous_df.groupBy("pair").agg(
        count_if(col("side") == "left_value").alias("left_conflicts"),
        count_if(col("side") == "right_value").alias("right_conflicts"),
    )
    left_cardinality, right_cardinality = (
        when(col(name) == 0, "one").otherwise("many")
        for name in ("right_conflicts", "left_conflicts")
    )
    results_df = _join_pair_names(conflicts_df, _enumerate_pairs(pairs)).fillna(0)
    return results_df.withColumn(
        "relation", concat_ws("_to_", left_cardinality, right_cardinality)
    )


def _explode_column_pairs(df: DataFrame, pairs: ColumnPairs, dtype: str) -> DataFrame:
    """Explode each row into one row per column pair, so a single aggregation covers all pairs."""
    pair_structs = [
        struct(
            lit(pair_id).alias("pair"),
            named(left).cast(dtype).alias("left_value"),
            named(right).cast(dtype).alias("right_value"),
        )
        for pair_id, left, right in _enumerate_pairs(pairs)
    ]
    return df.select(inline(array(*pair_structs)))


def _count_cells(df: DataFrame, pairs: ColumnPairs) -> DataFrame:
    values_df = _explode_column_pairs(df, pairs, "string").dropna()
    return values_df.groupBy("pair", "left_value", "right_value").count()


def _enumerate_pairs(pairs: ColumnPairs) -> list[tuple[int, str, str]]:
    return [(pair_id, left, right) for pair_id, (left, right) in enumerate(pairs)]


def _join_pair_names(
    stats_df: DataFrame, pair_names: Sequence[tuple[int, str, str]]
) -> DataFrame:
    """Replace pair ids with column names. Pairs missing from ``stats_df`` get null statistics."""
    schema = "pair int, left_column string, right_column string"
    names_df = literal_frame(stats_df.sparkSession, pair_names, schema)
    return names_df.join(stats_df, "pair", "left").drop("pair")
