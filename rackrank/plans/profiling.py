"""Profile the source tables before cleaning them, to decide which columns to keep."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from itertools import combinations, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, unix_date

from rackrank.functions.numbers import count_rows
from rackrank.operators import association, profiling
from rackrank.operators.association import PAIR_COLUMNS
from rackrank.operators.dictionaries import audit_ids, latest_profiles
from rackrank.operators.encoding import Codebook
from rackrank.operators.frames import run_concurrently, union_all
from rackrank.operators.partitioning import salted_join
from rackrank.plans.customers import CATEGORICAL_FIELDS, clean_categories
from rackrank.plans.workspace import Workspace
from rackrank.sources.csv_files import read_csv
from rackrank.sources.schemas import ARTICLE_ATTRIBUTES

SOURCE_TABLES = ("customers", "articles", "purchases")
DIMENSIONS = ("customers", "articles")

CODE_SUFFIXES = ("_code", "_no", "_id")

# Catalogue attributes and the broader ones that they may roll up to.
CANDIDATE_HIERARCHIES = (
    ("product_type_name", "product_group_name"),
    ("index_name", "index_group_name"),
    ("department_name", "garment_group_name"),
    ("product_type_name", "department_name"),
)

# Each entry is (key column, parent table, child tables that reference it).
FOREIGN_KEYS = (
    ("customer_id", "customers", ("purchases", "audience")),
    ("article_id", "articles", ("purchases", "article_vectors", "network_weights")),
)


def profile_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    preview_rows: int = 5,
) -> DataFrame:
    """Profile each source table's shape and each column's type, null count and exact cardinality.

    Saves the profile. The report lists the columns with missing values and each table's first rows.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    tables = {name: workspace.table(name) for name in SOURCE_TABLES}
    profile, *previews = run_concurrently(
        spark,
        lambda: workspace.save(
            _profile_each_table(tables, profiling.profile), "profile"
        ),
        *(
            partial(table.orderBy("row_no").take, preview_rows)
            for table in tables.values()
        ),
    )
    missing_counts = profile.filter("null_count > 0").select(
        "table_name", "column_name", "null_count"
    )
    workspace.report(
        missing_values={
            f"{table}.{column}": n
            for table, column, n in sorted(missing_counts.collect())
        },
        first_rows={
            name: [row.asDict() for row in rows] for name, rows in zip(tables, previews)
        },
    )
    return profile


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of each source table."""
    return _profile_each_table(
        _load_tables(spark, data_dir, SOURCE_TABLES), profiling.shape
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns that have missing values, avoiding the shuffle of a full profile."""
    counts = _profile_each_table(
        _load_tables(spark, data_dir, SOURCE_TABLES), profiling.missing_counts
    )
    return counts.filter("null_count > 0")


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every column's distinct count, for tables too large to count exactly."""
    return _profile_each_table(
        _load_tables(spark, data_dir, SOURCE_TABLES), profiling.estimate_profile
    )


def low_cardinality_columns(
    spark: SparkSession, data_dir: str, *, max_levels: int = 20
) -> DataFrame:
    """Return the customer and article columns with few enough distinct values to one-hot encode."""
    profile = _profile_each_table(
        _load_tables(spark, data_dir, DIMENSIONS), profiling.profile
    )
    low_cardinality = profile.filter(col("distinct_count") <= max_levels)
    return low_cardinality.select("table_name", "column_name", "distinct_count")


def high_cardinality_columns(
    spark: SparkSession, data_dir: str, *, min_ratio: float = 0.25
) -> DataFrame:
    """Return customer and article columns whose high distinct ratio makes them poor features."""
    profile = _profile_each_table(
        _load_tables(spark, data_dir, DIMENSIONS), profiling.profile
    )
    ratio = try_divide("distinct_count", "row_count").alias("distinct_ratio")
    cardinalities = profile.select("table_name", "column_name", "distinct_count", ratio)
    return cardinalities.filter(col("distinct_ratio") >= min_ratio)


def csv_column_types(
    spark: SparkSession, data_dir: str, *, tables: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Infer the column types of CSV ``tables``, and count values that would lose leading zeros."""
    paths = [Workspace(spark, data_dir).sources.locate(spark, name) for name in tables]
    raw_tables = run_concurrently(
        spark, *(partial(read_csv, spark, path) for path in paths)
    )
    return _profile_each_table(
        dict(zip(tables, raw_tables)), profiling.infer_text_types
    )


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct value of the categorical customer fields, with its count and share."""
    customers = Workspace(spark, data_dir).table("customers", *CATEGORICAL_FIELDS)
    share = col("row_count") / customers.agg(count_rows()).scalar()
    return profiling.value_counts(customers, CATEGORICAL_FIELDS).withColumn(
        "row_share", share
    )


def column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range and mean of age, price and purchase date (in days since 1970-01-01)."""
    workspace = Workspace(spark, data_dir)
    measures = {
        "customers": {"age": col("age")},
        "purchases": {"price": col("price"), "t_dat": unix_date("t_dat")},
    }
    return union_all(
        _with_labels(
            profiling.summarize_numeric(workspace.table(name, *columns), columns),
            table_name=name,
        )
        for name, columns in measures.items()
    )


def corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of age and customer category codes (null code: -1)."""
    raw = Workspace(spark, data_dir).table("customers", *CATEGORICAL_FIELDS, "age")
    customers = clean_categories(raw, fill_nulls=False)
    encoded = Codebook.fit(customers, CATEGORICAL_FIELDS).encode(customers)
    return association.pearson_matrix(encoded, [*CATEGORICAL_FIELDS, "age"])


def correlated_columns(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.95
) -> DataFrame:
    """Return highly correlated pairs of customer fields, which are candidates for dropping."""
    unique_pairs = corr_matrix(spark, data_dir).filter("left_column < right_column")
    return unique_pairs.filter(F.abs("correlation") > threshold).select(
        *PAIR_COLUMNS, "correlation"
    )


def crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate purchases by customer club status and article index, including empty cells."""
    workspace = Workspace(spark, data_dir)
    status_col = "club_member_status"
    index_col = "index_name"
    profiles = latest_profiles(
        workspace.table("customers", "row_no", "customer_id", status_col)
    )
    purchases = workspace.table("purchases", "customer_id", "article_id")
    # Pre-aggregate purchases before joining to articles, so best sellers do not skew the join.
    counts = (
        salted_join(purchases, profiles, "customer_id")
        .groupBy("article_id", status_col)
        .count()
    )
    with_index = counts.join(
        workspace.table("articles", "article_id", index_col), "article_id"
    )
    return association.contingency_table(
        with_index, status_col, index_col, col("count")
    )


def chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each pair of categorical customer fields for independence. Blanks form one level."""
    raw = Workspace(spark, data_dir).table("customers", *CATEGORICAL_FIELDS)
    customers = clean_categories(raw, dict.fromkeys(CATEGORICAL_FIELDS, ("",)))
    pairs = list(combinations(sorted(CATEGORICAL_FIELDS), 2))
    tests = association.chi_square_tests(customers, pairs).filter("pair_count > 0")
    return tests.select(
        *PAIR_COLUMNS, col("pair_count").alias("row_count"), "dof", "chi2"
    )


def cramers_v(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bias-corrected Cramér's V (0 to 1) for each pair of descriptive article attributes."""
    names = sorted(name for name in ARTICLE_ATTRIBUTES if name.endswith("_name"))
    names.remove("prod_name")
    articles = Workspace(spark, data_dir).table("articles", *names)
    tests = association.chi_square_tests(articles, list(combinations(names, 2)))
    corrected_v = association.bias_corrected_cramers_v()
    return tests.select(*PAIR_COLUMNS, "pair_count", corrected_v.alias("cramers_v"))


def dependent_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check functional dependencies in article code/name pairs and candidate hierarchies."""
    code_name_pairs = [
        pair for pair in pairwise(ARTICLE_ATTRIBUTES) if pair[0].endswith(CODE_SUFFIXES)
    ]
    articles = Workspace(spark, data_dir).table("articles", *ARTICLE_ATTRIBUTES)
    return association.check_functional_dependencies(
        articles, [*code_name_pairs, *CANDIDATE_HIERARCHIES]
    )


def unknown_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity by counting rows with an unknown customer or article id."""
    workspace = Workspace(spark, data_dir)
    audits = []
    for column, parent, children in FOREIGN_KEYS:
        parent_keys = workspace.table(parent, column)
        for child in children:
            audit = audit_ids(workspace.table(child, column), parent_keys, column)
            audits.append(_with_labels(audit, table_name=child, column_name=column))
    return union_all(audits)


def interaction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the training log: customers, articles, purchases, mean activity and sparsity."""
    return profiling.summarize_purchase_log(Workspace(spark, data_dir).log())


def _load_tables(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    workspace = Workspace(spark, data_dir)
    return {name: workspace.table(name) for name in names}


def _profile_each_table(
    tables: dict[str, DataFrame], profiler: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_all(
        _with_labels(profiler(table), table_name=name) for name, table in tables.items()
    )


def _with_labels(df: DataFrame, **labels: str) -> DataFrame:
    return df.select(*(lit(value).alias(name) for name, value in labels.items()), "*")
