"""Declared columns and types of the source tables."""

from __future__ import annotations

from collections.abc import Mapping

# The catalogue's attribute columns, in file order. Each code is followed by its name.
ARTICLE_ATTRIBUTES = (
    "product_code",
    "prod_name",
    "product_type_no",
    "product_type_name",
    "product_group_name",
    "graphical_appearance_no",
    "graphical_appearance_name",
    "colour_group_code",
    "colour_group_name",
    "perceived_colour_value_id",
    "perceived_colour_value_name",
    "perceived_colour_master_id",
    "perceived_colour_master_name",
    "department_no",
    "department_name",
    "index_code",
    "index_name",
    "index_group_no",
    "index_group_name",
    "section_no",
    "section_name",
    "garment_group_no",
    "garment_group_name",
)

# Dimensions of the image and text embeddings, and of an imported next-item network's item weights.
EMBEDDING_WIDTH = 512
NETWORK_WIDTH = 32

TABLES: dict[str, dict[str, str]] = {
    "purchases": {
        "row_no": "bigint",
        "t_dat": "date",
        "customer_id": "string",
        "article_id": "bigint",
        "price": "double",
        "sales_channel": "string",
    },
    "purchase_feed": {
        "file_name": "string",
        "line_no": "bigint",
        "exported_at": "timestamp",
        "raw_line": "string",
    },
    "customers": {
        "row_no": "bigint",
        "customer_id": "string",
        "fn": "string",
        "active": "string",
        "club_member_status": "string",
        "fashion_news_frequency": "string",
        "age": "double",
        "postal_code": "string",
    },
    "audience": {"customer_id": "string"},
    "articles": {
        "article_id": "bigint",
        "row_no": "bigint",
        **dict.fromkeys(ARTICLE_ATTRIBUTES, "string"),
        "detail_desc": "string",
    },
    "article_images": {
        "image_path": "string",
        "modified_at": "timestamp",
        "image_bytes": "binary",
    },
    "article_vectors": {
        "article_id": "bigint",
        "image_vec": "array<float>",
        "text_vec": "array<float>",
    },
    "network_weights": {"article_id": "bigint", "weights": "array<float>"},
}
TABLES["launch_purchases"] = TABLES["purchases"]


class MissingColumnError(ValueError):
    """Raised when an input is missing a requested column."""

    def __init__(self, path: str, missing: list[str]):
        super().__init__(f"{path} has no column named {', '.join(missing)}")


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())
