"""Age imputation: compare the mean with regression on club status and news frequency."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit

from rackrank.functions.missing import finite_or_null, is_finite
from rackrank.functions.numbers import at_decimals
from rackrank.operators.frames import run_concurrently, union_all
from rackrank.operators.metrics import regression_scores, summarize_folds
from rackrank.operators.numbering import with_row_index
from rackrank.operators.ranking import flag_best_result
from rackrank.operators.regression import (
    LinearModels,
    TreeModels,
    aggregate_all_cells,
    assign_contiguous_fold,
    aggregate_training_cells,
)
from rackrank.plans.customers import MODEL_FIELDS, clean_categories
from rackrank.plans.workspace import Workspace

LINEAR_FOLDS = 10
TREE_FOLDS = 100

Models = TypeVar("Models", LinearModels, TreeModels)


@dataclass(frozen=True)
class KnownAgeProfiles:
    """Cleaned customer profiles with a known age, indexed in file order."""

    rows: DataFrame
    count: int

    @classmethod
    def load(cls, workspace: Workspace) -> KnownAgeProfiles:
        customers = workspace.table("customers", "row_no", *MODEL_FIELDS, "age")
        profiles = with_row_index(
            clean_categories(customers.filter(is_finite(col("age"))))
        )
        return cls(profiles, profiles.count())

    def fold(self, folds: int) -> Column:
        return assign_contiguous_fold(col("row_index"), self.count, folds)

    def cross_validate(
        self, model_cls: type[Models], folds: int
    ) -> tuple[Models, DataFrame]:
        """Run k-fold cross-validation and return the per-fold models and held-out scores."""
        with_folds = self.rows.withColumn("fold", self.fold(folds))
        cells = aggregate_training_cells(
            with_folds, MODEL_FIELDS, "age", min(folds, self.count)
        )
        models = model_cls.fit(cells, MODEL_FIELDS)
        predictions = models.predict(with_folds).filter(col("prediction").isNotNull())
        return models, regression_scores(predictions, "age", by=["fold"])


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers with a known age to contiguous, unshuffled 10-fold and 100-fold splits."""
    profiles = KnownAgeProfiles.load(Workspace(spark, data_dir))
    fold_cols = [
        profiles.fold(k).alias(f"fold_of_{k}") for k in (LINEAR_FOLDS, TREE_FOLDS)
    ]
    return profiles.rows.select("row_no", "row_index", *fold_cols)


def linear_cv(
    spark: SparkSession, data_dir: str, *, folds: int = LINEAR_FOLDS
) -> DataFrame:
    """Score a linear model of age on each held-out fold."""
    _, scores = KnownAgeProfiles.load(Workspace(spark, data_dir)).cross_validate(
        LinearModels, folds
    )
    return scores


def tree_cv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    folds: int = TREE_FOLDS,
) -> DataFrame:
    """Score a regression tree for age on each held-out fold and flag the best fold per metric.

    Writes each fold's tree to ``fold_models``.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    trees, scores = KnownAgeProfiles.load(workspace).cross_validate(TreeModels, folds)
    workspace.save(trees.nodes, "fold_models")
    for metric, sign in (("mse", 1), ("mae", 1), ("r2", -1)):
        order_by = [sign * at_decimals(metric), "fold"]
        scores = flag_best_result(
            scores, f"best_{metric}", order_by, col(metric).isNotNull()
        )
    return scores


def age_imputation_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize both models' held-out errors and write per-fold scores to ``fold_scores``."""
    workspace = Workspace(spark, data_dir, output_dir)
    profiles = KnownAgeProfiles.load(workspace)
    methods = {"linear": (LinearModels, LINEAR_FOLDS), "tree": (TreeModels, TREE_FOLDS)}
    results = run_concurrently(
        spark,
        *(partial(profiles.cross_validate, *cv_args) for cv_args in methods.values()),
    )
    labelled_scores = (
        scores.withColumn("method", lit(method))
        for method, (_, scores) in zip(methods, results)
    )
    fold_scores = workspace.save(union_all(labelled_scores), "fold_scores")
    return union_all(
        summarize_folds(fold_scores.filter(col("method") == method)).select(
            lit(method).alias("method"), "*"
        )
        for method in methods
    )


def regression_impute_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, linear and tree imputations of each missing age for comparison."""
    workspace = Workspace(spark, data_dir)
    customers = clean_categories(
        workspace.table("customers", "row_no", "customer_id", *MODEL_FIELDS, "age")
    )
    age = finite_or_null(col("age"))
    known_ages = customers.filter(age.isNotNull())
    missing_ages = customers.filter(age.isNull())
    cells = aggregate_all_cells(known_ages, MODEL_FIELDS, "age")
    linear_model, tree_model = run_concurrently(
        spark,
        lambda: LinearModels.fit(cells, MODEL_FIELDS),
        lambda: TreeModels.fit(cells, MODEL_FIELDS),
    )
    missing_ages = missing_ages.withColumns(
        {"fold": lit(0), "mean_age": known_ages.agg(avg("age")).scalar()}
    )
    predictions = tree_model.predict(
        linear_model.predict(missing_ages, "linear_age"), "tree_age"
    )
    return predictions.select(
        "row_no", "customer_id", "mean_age", "linear_age", "tree_age"
    )
