"""Customer feature preparation: cleaned categories, imputed ages and compact ids."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from rackrank.functions import ids
from rackrank.functions.missing import finite_or_null, normalize_missing
from rackrank.operators.dictionaries import (
    customer_dictionary,
    vocabulary,
    with_key_counts,
)
from rackrank.operators.encoding import Codebook
from rackrank.operators.frames import run_concurrently, union_all
from rackrank.operators.numbering import with_row_index
from rackrank.operators.scaling import Scale
from rackrank.plans.workspace import Workspace
from rackrank.sources.csv_files import write_csv
from rackrank.sources.versioned_table import AppendTable

# Strings that represent a missing value in each categorical field.
MISSING_TOKENS = {
    "fn": ("",),
    "active": ("",),
    "club_member_status": ("", "nan", "NaN"),
    "fashion_news_frequency": ("", "nan", "NaN", "None"),
}
CATEGORICAL_FIELDS = tuple(MISSING_TOKENS)

# The two flags are highly correlated and the postal code is almost unique per row, so models
# use only these fields and the age.
MODEL_FIELDS = ("club_member_status", "fashion_news_frequency")

CODE_COLUMNS = ("fn_code", "active_code", "status_code", "frequency_code")

PREPARED_CUSTOMERS_FILE = "prepared_customers.csv"
DICTIONARY_TABLE = "customer_dictionary"
DICTIONARY_SCHEMA = "customer_id string, customer_ordinal bigint"


def clean_categories(
    customers: DataFrame,
    missing_tokens: Mapping[str, Sequence[str]] = MISSING_TOKENS,
    *,
    fill_nulls: bool = True,
) -> DataFrame:
    """Normalize missing categorical values to one label, preserving whitespace and case."""
    return customers.withColumns(
        {
            name: normalize_missing(
                col(name), missing_tokens[name], fill_nulls=fill_nulls
            )
            for name in customers.columns
            if name in missing_tokens
        }
    )


def build_prepared_profiles(workspace: Workspace) -> tuple[DataFrame, DataFrame]:
    """Return the prepared profiles and the id dictionary, saving the latter as an output table."""
    customers = workspace.table(
        "customers", "row_no", "customer_id", *MODEL_FIELDS, "age"
    )
    indexed, age_scaler = run_concurrently(
        workspace.spark,
        lambda: with_row_index(customers),
        lambda: Scale.fit(customers, "age"),
    )
    dictionary = workspace.save(customer_dictionary(indexed), DICTIONARY_TABLE)
    scaled_age = age_scaler.min_max(age_scaler.impute(col("age")))
    # Use a null-safe join: an empty id is read from CSV as null, and its row must not be dropped.
    join_condition = indexed["customer_id"].eqNullSafe(dictionary["customer_id"])
    joined = clean_categories(indexed).join(dictionary, join_condition)
    prepared = joined.select(
        "row_index", "customer_ordinal", *MODEL_FIELDS, scaled_age.alias("age")
    )
    return prepared, dictionary


def get_or_create_dictionary(
    workspace: Workspace, path: str | None = None
) -> DataFrame:
    """Load the id dictionary from ``path`` if given, or create one in the output directory."""
    if path:
        return workspace.spark.read.schema(DICTIONARY_SCHEMA).parquet(path)
    return workspace.save(_build_dictionary_from_profiles(workspace), DICTIONARY_TABLE)


def prepare_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build customer features: ordinal ids, cleaned categories, and imputed and scaled ages.

    Writes ``prepared_customers.csv`` in row order, and ``customer_dictionary`` for downstream jobs.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    prepared, _ = build_prepared_profiles(workspace)
    write_csv(prepared.orderBy("row_index"), workspace.path(PREPARED_CUSTOMERS_FILE))
    return prepared


def mean_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile's age in years, with missing values mean-imputed and flagged."""
    customers = Workspace(spark, data_dir).table(
        "customers", "row_no", "customer_id", "age"
    )
    age = col("age")
    imputed_age = Scale.fit(customers, "age").impute(age)
    return customers.withColumns(
        {"age": imputed_age, "imputed": finite_or_null(age).isNull()}
    )


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the categorical fields in sorted value order. Nulls are encoded as -1."""
    raw_customers = Workspace(spark, data_dir).table(
        "customers", "row_no", *CATEGORICAL_FIELDS
    )
    customers = clean_categories(raw_customers, fill_nulls=False)
    encoded = Codebook.fit(customers, CATEGORICAL_FIELDS).encode(
        customers, CODE_COLUMNS
    )
    return encoded.select("row_no", *CODE_COLUMNS)


def one_hot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode club status and news frequency.

    Writes ``indicator_names``, which maps each array index to its feature name.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    customers = clean_categories(workspace.table("customers", "row_no", *MODEL_FIELDS))
    codebook = Codebook.fit(customers, MODEL_FIELDS)
    workspace.save(codebook.indicator_names().orderBy("slot"), "indicator_names")
    encoded = codebook.with_indicators(customers)
    return encoded.select(
        "row_no", "indicators", codebook.hot_names().alias("hot_names")
    )


def hex_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every known customer id to a 64-bit key, exposing invalid ids and key collisions."""
    workspace = Workspace(spark, data_dir)
    sources = (
        workspace.table(name, "customer_id")
        for name in ("customers", "purchases", "audience")
    )
    customer_ids = union_all(sources).dropna().distinct()
    keyed = customer_ids.withColumn("compact_key", ids.hex_key(col("customer_id")))
    return with_key_counts(keyed, "compact_key", "ids_with_key")


def extend_customer_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign ordinals to buyers without a profile, in order of first purchase.

    The ``extended_dictionary`` table is append-only, so an assigned ordinal never changes and a
    rerun adds only buyers that are new since the previous run.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    path = workspace.path("extended_dictionary")
    table = AppendTable(spark, path, f"{DICTIONARY_SCHEMA}, is_new boolean")
    if not table.head().version:
        table.append(
            _build_dictionary_from_profiles(workspace).withColumn("is_new", lit(False))
        )

    dictionary = table.read()
    next_ordinal = dictionary.agg(
        coalesce(F.max("customer_ordinal") + 1, lit(0))
    ).first()[0]
    purchases = workspace.table("purchases", "row_no", "customer_id")
    buyers = purchases.groupBy("customer_id").agg(F.min("row_no").alias("row_no"))
    new_entries = vocabulary(
        buyers.join(dictionary, "customer_id", "left_anti"), "customer_id", next_ordinal
    )
    table.append(
        new_entries.withColumns(
            {"customer_ordinal": col("ordinal"), "is_new": lit(True)}
        )
    )
    return table.read()


def _build_dictionary_from_profiles(workspace: Workspace) -> DataFrame:
    return customer_dictionary(
        with_row_index(workspace.table("customers", "row_no", "customer_id"))
    )
