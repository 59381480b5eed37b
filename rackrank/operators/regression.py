"""Cross-validated regression on categorical features.

Rows with the same combination of feature levels form a *cell*. When all features are categorical,
each cell's row count and label sum are sufficient statistics for fitting. A single aggregation by
fold and cell therefore covers every fold and avoids scanning the table once per fold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count_distinct,
    explode,
    inline,
    lit,
    map_from_arrays,
    sequence,
    struct,
    try_divide,
    when,
)

from rackrank.functions.numbers import count_rows
from rackrank.operators.partitioning import join_dimension
from rackrank.sources.scratch import materialize

# Maximum design matrix size (cells x levels) to solve directly in a single task.
MAX_DESIGN_ENTRIES = 4_000_000

# Conjugate gradient stops once the gradient norm is at most this fraction of the sum of the
# absolute per-cell label totals.
GRADIENT_TOLERANCE = 1e-12
MAX_GRADIENT_STEPS = 1000

COEFFICIENT_SCHEMA = "fold int, feature string, level string, coefficient double"


def assign_contiguous_fold(row_index: Column, num_rows: int, num_folds: int) -> Column:
    """Assign a zero-based row index to a contiguous fold.

    The first ``num_rows % num_folds`` folds get one extra row.
    """
    size, remainder = divmod(num_rows, num_folds)
    large_fold = call_function("div", row_index, lit(size + 1))
    small_fold = call_function("div", row_index - remainder, lit(max(size, 1)))
    return (
        when(row_index < remainder * (size + 1), large_fold)
        .otherwise(small_fold)
        .cast("int")
    )


def aggregate_all_cells(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Return ``fold, features, rows, total`` for training a single model (fold 0) on all rows."""
    return _aggregate_cells(df.withColumn("fold", lit(0)), features, label)


def aggregate_training_cells(
    df: DataFrame, features: Sequence[str], label: str, num_folds: int
) -> DataFrame:
    """Return ``fold, features, rows, total`` for each fold, aggregated over all the other folds."""
    cells_df = _aggregate_cells(df, features, label)
    grid_df = cells_df.select(*features).distinct()
    grid_df = grid_df.withColumn(
        "fold", explode(sequence(lit(0), lit(max(num_folds, 1) - 1)))
    )
    window = Window.partitionBy(*features).orderBy("fold")

    # Sum the other folds directly: subtracting one from the total risks catastrophic cancellation.
    def sum_other_folds(name: str) -> Column:
        preceding = F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1))
        following = F.sum(name).over(window.rowsBetween(1, Window.unboundedFollowing))
        return (coalesce(preceding, lit(0)) + coalesce(following, lit(0))).alias(name)

    joined_df = grid_df.join(cells_df, ["fold", *features], "left")
    return joined_df.select(
        "fold", *features, sum_other_folds("rows"), sum_other_folds("total")
    ).where("rows > 0")


@dataclass(frozen=True)
class TreeModels:
    """One fully grown regression tree per fold.

    Each tree has one leaf per cell. ``nodes`` holds the mean label of each leaf, plus a root row
    with null features. Cells not seen in training fall back to the root mean.
    """

    features: tuple[str, ...]
    nodes: DataFrame

    @classmethod
    def fit(cls, cells_df: DataFrame, features: Sequence[str]) -> TreeModels:
        grouped = cells_df.groupingSets(
            [["fold", *features], ["fold"]], "fold", *features
        )
        mean = F.sum("total") / F.sum("rows")
        nodes_df = grouped.agg(F.sum("rows").alias("rows"), mean.alias("mean"))
        return cls(tuple(features), materialize(nodes_df))

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add predictions from each row's ``fold`` model, or null if it had no training rows."""
        is_root = col(self.features[0]).isNull()
        join_keys = ["fold", *self.features]
        leaves_df = self.nodes.where(~is_root).select(
            *join_keys, col("mean").alias("_leaf")
        )
        roots_df = self.nodes.where(is_root).select("fold", col("mean").alias("_root"))
        joined_df = df.join(leaves_df, join_keys, "left").join(roots_df, "fold", "left")
        return joined_df.select(
            *df.columns, coalesce("_leaf", "_root").alias(output_col)
        )


@dataclass(frozen=True)
class LinearModels:
    """One least-squares model per fold, with an intercept and an indicator for every level.

    Each feature's indicators sum to 1, so the design is rank-deficient and the minimum-norm
    solution is used. In ``coefficients``, the intercept has a null ``feature``.
    """

    features: tuple[str, ...]
    coefficients: DataFrame

    @classmethod
    def fit(
        cls,
        cells_df: DataFrame,
        features: Sequence[str],
        max_entries: int = MAX_DESIGN_ENTRIES,
    ) -> LinearModels:
        """Fit each fold directly in one task if the design matrix is small.

        Larger problems use a distributed conjugate gradient solver that finds the same solution.
        """
        features = tuple(features)
        cells_df = materialize(cells_df)
        distinct_df = cells_df.select(*features).distinct()
        cell_count, *level_counts = distinct_df.agg(
            count_rows(), *map(count_distinct, features)
        ).first()
        if cell_count * sum(level_counts) > max_entries:
            return cls(
                features, materialize(_solve_conjugate_gradient(cells_df, features))
            )
        coefficients_df = cells_df.groupBy("fold").applyInPandas(
            lambda fold_pdf: _solve_directly(fold_pdf, features), COEFFICIENT_SCHEMA
        )
        return cls(features, materialize(coefficients_df))

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add predictions from each row's ``fold`` model. Unseen levels contribute zero."""
        intercepts_df = self.coefficients.where(col("feature").isNull())
        joined_df = df.join(intercepts_df.select("fold", "coefficient"), "fold", "left")
        prediction = col("coefficient")
        for i, feature in enumerate(self.features):
            effects_df = self.coefficients.where(col("feature") == feature).select(
                "fold", col("level").alias(feature), col("coefficient").alias(f"_{i}")
            )
            joined_df = joined_df.join(effects_df, ["fold", feature], "left")
            prediction += coalesce(f"_{i}", lit(0.0))
        return joined_df.select(*df.columns, prediction.alias(output_col))


def _aggregate_cells(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    grouped = df.groupBy("fold", *features)
    return grouped.agg(count_rows().alias("rows"), F.sum(label).alias("total"))


def _solve_directly(cells_pdf: pd.DataFrame, features: Sequence[str]) -> pd.DataFrame:
    """Solve weighted least squares for one fold. Centring excludes the intercept from the norm."""
    blocks, feature_levels = [], []
    for feature in features:
        levels, codes = np.unique(cells_pdf[feature].to_numpy(), return_inverse=True)
        blocks.append(codes[:, None] == np.arange(len(levels)))
        feature_levels += [(feature, level) for level in levels]
    design = np.hstack(blocks).astype(float)
    counts = cells_pdf["rows"].to_numpy(float)
    totals = cells_pdf["total"].to_numpy(float)

    x_mean = counts @ design / counts.sum()
    y_mean = totals.sum() / counts.sum()
    sqrt_weights = np.sqrt(counts)
    x_weighted = (design - x_mean) * sqrt_weights[:, None]
    effects = np.linalg.lstsq(
        x_weighted, (totals / counts - y_mean) * sqrt_weights, rcond=1e-10
    )[0]
    terms_pdf = pd.DataFrame(
        [(None, None), *feature_levels], columns=["feature", "level"]
    )
    intercept = y_mean - x_mean @ effects
    return terms_pdf.assign(
        fold=cells_pdf["fold"].iloc[0], coefficient=[intercept, *effects]
    )


def _solve_conjugate_gradient(
    cells_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Solve the centred normal equations for all folds at once using conjugate gradient.

    Starting from zero keeps the iterates in the row space of the design matrix, so they converge to
    the minimum-norm solution. Only a few aggregates per fold are collected to the driver.
    """
    level_keys = ["fold", "feature", "level"]
    weight = col("rows")
    level_structs = (
        struct(lit(name).alias("feature"), col(name).alias("level"))
        for name in features
    )
    design_df = cells_df.select(
        "fold",
        struct(*features).alias("cell"),
        "rows",
        "total",
        inline(array(*level_structs)),
    )

    def collect_by_fold(df: DataFrame, agg_expr: Column) -> dict[int, float]:
        return dict(df.groupBy("fold").agg(agg_expr.cast("double")).collect())

    def lookup(by_fold: dict[int, float]) -> Column:
        return map_from_arrays(lit(list(by_fold)), lit(list(by_fold.values())))[
            col("fold")
        ]

    y_mean = lookup(collect_by_fold(cells_df, F.sum("total") / F.sum(weight)))
    thresholds = collect_by_fold(
        cells_df, (GRADIENT_TOLERANCE * F.sum(F.abs("total"))) ** 2
    )
    effect, gradient, direction = map(col, ("effect", "gradient", "direction"))
    aggs = F.sum(weight).alias("size"), F.sum(col("total") - weight * y_mean).alias(
        "gradient"
    )
    state_df = materialize(design_df.groupBy(*level_keys).agg(*aggs))
    state_df = state_df.withColumns({"effect": lit(0.0), "direction": gradient})
    x_mean = col("size") / lookup(collect_by_fold(cells_df, F.sum(weight)))
    sq_norms = collect_by_fold(state_df, F.sum(gradient**2))

    for _ in range(MAX_GRADIENT_STEPS):
        sq_norms = {
            fold: sq if sq > thresholds[fold] else 0.0 for fold, sq in sq_norms.items()
        }
        if not any(sq_norms.values()):
            break
        mean_delta = lookup(collect_by_fold(state_df, F.sum(x_mean * direction)))
        delta = F.sum(direction).over(Window.partitionBy("fold", "cell")) - mean_delta
        deltas_df = join_dimension(design_df, state_df, level_keys).withColumn(
            "change", weight * delta
        )
        matvec_df = deltas_df.groupBy(*level_keys).agg(F.sum("change").alias("image"))
        state_df = materialize(state_df.join(matvec_df, level_keys))

        curvature = lookup(collect_by_fold(state_df, F.sum(direction * col("image"))))
        step = coalesce(try_divide(lookup(sq_norms), curvature), lit(0.0))
        updates = {
            "effect": effect + step * direction,
            "gradient": gradient - step * col("image"),
        }
        state_df = state_df.withColumns(updates).drop("image")
        prev_sq_norms, sq_norms = sq_norms, collect_by_fold(
            state_df, F.sum(gradient**2)
        )
        beta = coalesce(try_divide(lookup(sq_norms), lookup(prev_sq_norms)), lit(0.0))
        state_df = state_df.withColumn("direction", gradient + beta * direction)
    else:
        raise ArithmeticError(
            f"the linear model did not converge in {MAX_GRADIENT_STEPS} steps"
        )

    intercepts_df = state_df.groupBy("fold").agg(
        (y_mean - F.sum(x_mean * effect)).alias("coefficient")
    )
    effects_df = state_df.select(*level_keys, effect.alias("coefficient"))
    return effects_df.unionByName(intercepts_df, allowMissingColumns=True)
