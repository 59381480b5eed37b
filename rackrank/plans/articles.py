"""Article feature preparation: selected catalogue attributes and PCA-reduced embeddings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, first, lit, sort_array, when

from rackrank.functions.ids import format_article_id
from rackrank.functions.numbers import count_rows
from rackrank.functions.vectors import is_valid_vector, l2_norm
from rackrank.operators.encoding import Codebook, find_encodable_columns
from rackrank.operators.frames import run_concurrently, literal_frame
from rackrank.operators.pca import Components, fit_components
from rackrank.plans.workspace import Workspace
from rackrank.sources.csv_files import read_csv, write_csv
from rackrank.sources.schemas import ARTICLE_ATTRIBUTES, EMBEDDING_WIDTH, to_ddl
from rackrank.sources.scratch import materialize
from rackrank.sources.shards import ShardStore
from rackrank.sources.wide_tables import (
    COLUMN_PREFIXES,
    WIDE_PARQUET_OPTIONS,
    columns_to_arrays,
    get_wide_column_types,
    arrays_to_columns,
)

# The other attributes are codes for these names, or broader groupings of them.
SELECTED_ATTRIBUTES = (
    "product_type_name",
    "graphical_appearance_name",
    "colour_group_name",
    "perceived_colour_value_name",
    "perceived_colour_master_name",
    "index_name",
    "section_name",
)

VECTOR_COLUMNS = tuple(f"{modality}_vec" for modality in COLUMN_PREFIXES)
PCA_COMPONENTS = 20

ROUND_TRIP_COLUMNS = (
    "product_code",
    "prod_name",
    "colour_group_code",
    "index_name",
    "garment_group_name",
    "detail_desc",
)


def has_valid_vectors() -> Column:
    image_valid, text_valid = (
        is_valid_vector(column, EMBEDDING_WIDTH) for column in VECTOR_COLUMNS
    )
    return image_valid & text_valid


def deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Deduplicate identical rows from overlapping shards, with the row count in ``copies``."""
    agg_exprs = [
        first(name).alias(name) for name in vectors.columns if name != "article_id"
    ]
    return vectors.groupBy("article_id").agg(count_rows().alias("copies"), *agg_exprs)


def validate_articles(
    workspace: Workspace, shards_path: str | None = None
) -> DataFrame:
    """Join selected article attributes to vectors, setting ``reason`` if missing or malformed."""
    if shards_path:
        shards = ShardStore(workspace.spark, shards_path).read(
            to_ddl(get_wide_column_types(EMBEDDING_WIDTH))
        )
        vectors = shards.select(
            "article_id", *columns_to_arrays("vec", EMBEDDING_WIDTH)
        )
    else:
        vectors = workspace.table("article_vectors")
    articles = workspace.table("articles", "article_id", *SELECTED_ATTRIBUTES)
    reason = when(col("copies").isNull(), "missing").when(
        ~has_valid_vectors(), "malformed"
    )
    # Use a sort-merge join: the vectors are already partitioned by article, and are far larger
    # than the planner estimates.
    joined = articles.join(
        deduplicate_vectors(vectors).hint("merge"), "article_id", "left"
    )
    return materialize(joined.withColumn("reason", reason).drop("copies"))


def get_valid_articles(workspace: Workspace) -> DataFrame:
    return validate_articles(workspace).filter(col("reason").isNull())


def build_article_features(
    valid_articles: DataFrame, components: int = PCA_COMPONENTS
) -> tuple[DataFrame, dict[str, Components]]:
    """Reduce both vectors with PCA and return the features and the fitted models by modality."""
    models_by_column = fit_components(
        valid_articles, VECTOR_COLUMNS, EMBEDDING_WIDTH, components
    )
    pca_models = {
        modality: models_by_column[f"{modality}_vec"] for modality in COLUMN_PREFIXES
    }
    pca_cols = [
        pca.project(f"{modality}_vec").alias(f"{modality}_pcs")
        for modality, pca in pca_models.items()
    ]
    return (
        valid_articles.select("article_id", *SELECTED_ATTRIBUTES, *pca_cols),
        pca_models,
    )


def write_prepared_articles(
    workspace: Workspace,
    features: DataFrame,
    pca_models: dict[str, Components],
    components: int,
) -> DataFrame:
    """Write ``prepared_articles.csv`` and the components, and return ``features`` as stored."""
    for modality, pca in pca_models.items():
        pca.save(workspace.spark, workspace.path(f"{modality}_components.json"))
    features = materialize(features)
    wide_df = features.selectExpr(
        "article_id", *SELECTED_ATTRIBUTES, *arrays_to_columns("pcs", components)
    )
    write_csv(with_padded_ids(wide_df), workspace.path("prepared_articles.csv"))
    return features


def prepare_articles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    shards_path: str | None = None,
    components: int = PCA_COMPONENTS,
) -> DataFrame:
    """Build article features from seven attributes and the embeddings' principal components.

    Writes ``prepared_articles.csv`` and the fitted components. Articles with a missing or malformed
    vector are written to ``left_out`` and counted in the report.

    :param shards_path: path to shards written by ``embed_catalog``, to use instead of the
        ``article_vectors`` table.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    validated = validate_articles(workspace, shards_path)

    def prepare_features() -> DataFrame:
        valid_articles = validated.filter(col("reason").isNull())
        return write_prepared_articles(
            workspace, *build_article_features(valid_articles, components), components
        )

    def report_rejected_articles() -> None:
        rejected = workspace.save(
            validated.select("article_id", "reason").dropna(), "left_out"
        )
        workspace.report(left_out=dict(rejected.groupBy("reason").count().collect()))

    return run_concurrently(spark, prepare_features, report_rejected_articles)[0]


def pca_spectrum(
    spark: SparkSession, data_dir: str, *, components: int = PCA_COMPONENTS
) -> DataFrame:
    """Return singular values and explained variance ratios for each embedding's top components."""
    _, pca_models = build_article_features(
        get_valid_articles(Workspace(spark, data_dir)), components
    )
    return literal_frame(
        spark,
        [
            (modality, *entry)
            for modality, pca in pca_models.items()
            for entry in pca.spectrum()
        ],
        "block string, component int, singular_value double, explained_variance_ratio double",
    )


def project_new_articles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    components_path: str | None = None,
) -> DataFrame:
    """Project unsold articles onto sold articles' image components and add the residual norm.

    :param components_path: components saved by an earlier run. By default they are fitted on the
        sold articles and saved as ``image_components.json``.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    vectors = workspace.table("article_vectors", "article_id", "image_vec")
    vectors = deduplicate_vectors(
        vectors.filter(is_valid_vector("image_vec", EMBEDDING_WIDTH))
    )
    sold_ids = get_sold_article_ids(workspace).withColumn("sold", lit(True))
    flagged = materialize(vectors.join(sold_ids, "article_id", "left"))

    if components_path is None:
        components_path = workspace.path("image_components.json")
        pca_models = fit_components(
            flagged.filter("sold"), ["image_vec"], EMBEDDING_WIDTH, PCA_COMPONENTS
        )
        pca_models["image_vec"].save(spark, components_path)
    pca = Components.load(spark, components_path)
    return flagged.filter(col("sold").isNull() & lit(pca.row_count > 0)).select(
        "article_id",
        pca.project("image_vec").alias("image_pcs"),
        pca.residual("image_vec").alias("residual"),
    )


def merge_vector_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge overlapping embedding shards with the catalogue and return each article's status.

    The ``ok`` articles are written to ``merged_articles`` in wide format. The ``missing`` and
    ``malformed`` ones must be re-encoded; ``unlisted`` ones are not in the catalogue.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    articles = workspace.table("articles", "article_id", *ARTICLE_ATTRIBUTES)
    vectors = deduplicate_vectors(workspace.table("article_vectors"))
    status = (
        when(col("copies").isNull(), "missing")
        .when(col("listed").isNull(), "unlisted")
        .when(has_valid_vectors(), "ok")
        .otherwise("malformed")
    )
    joined = articles.withColumn("listed", lit(True)).join(
        vectors, "article_id", "full"
    )
    merged = materialize(joined.withColumn("status", status).fillna({"copies": 0}))

    is_ok = col("status") == "ok"
    wide_df = merged.filter(is_ok).selectExpr(
        *articles.columns, *arrays_to_columns("vec", EMBEDDING_WIDTH)
    )
    workspace.save(wide_df, "merged_articles", WIDE_PARQUET_OPTIONS)
    norms = [
        when(is_ok, l2_norm(f"{modality}_vec")).alias(f"{modality}_norm")
        for modality in COLUMN_PREFIXES
    ]
    return merged.select("article_id", "copies", "status", *norms)


def one_hot_auto(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_levels: int = 20,
) -> DataFrame:
    """One-hot encode the low-cardinality attributes of sold articles.

    Cardinality is measured over the whole catalogue. Writes ``indicator_names`` and reports the
    selected columns.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    articles = workspace.table("articles")
    encodable_cols, sold_ids = run_concurrently(
        spark,
        lambda: find_encodable_columns(articles, max_levels),
        lambda: materialize(get_sold_article_ids(workspace)),
    )
    sold_articles = articles.join(sold_ids, "article_id", "left_semi")
    codebook = Codebook.fit(sold_articles, encodable_cols)
    workspace.save(codebook.indicator_names().orderBy("slot"), "indicator_names")
    workspace.report(chosen_columns=encodable_cols, width=codebook.width)
    hot_names = sort_array(codebook.hot_names()).alias("hot_names")
    return sold_articles.select(
        "article_id", hot_names, lit(codebook.width).alias("width")
    )


def load_articles_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the catalogue to ``articles.csv``, read it back and return its main columns.

    Preserves padded ids, codes with leading zeros and descriptions with quotes or line breaks.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    path = workspace.path("articles.csv")
    write_csv(with_padded_ids(workspace.table("articles")), path)
    loaded = read_csv(
        spark, path, dict.fromkeys(("article_id", *ROUND_TRIP_COLUMNS), "string")
    )
    padded_id = col("article_id")
    return loaded.select(
        padded_id.cast("bigint"), padded_id.alias("article_code"), *ROUND_TRIP_COLUMNS
    )


def with_padded_ids(df: DataFrame) -> DataFrame:
    """Format ``article_id`` as a zero-padded string for file output."""
    return df.withColumn("article_id", format_article_id(col("article_id")))


def get_sold_article_ids(workspace: Workspace) -> DataFrame:
    """Return the distinct article ids from all purchases, including incomplete records."""
    return workspace.table("purchases", "article_id").dropna().distinct()
