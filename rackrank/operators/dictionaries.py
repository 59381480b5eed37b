"""Dictionary encoding between external ids and the compact ordinals used by models."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    format_string,
    lit,
    raise_error,
    when,
)

from rackrank.functions.numbers import count_rows, total
from rackrank.operators.frames import union_all
from rackrank.operators.numbering import number_rows
from rackrank.operators.partitioning import join_dimension
from rackrank.operators.ranking import first_per_group


def latest_profiles(customers_df: DataFrame) -> DataFrame:
    """Deduplicate profiles, keeping each customer's latest record by ``row_no``."""
    return first_per_group(customers_df, ["customer_id"], [desc("row_no")])


def customer_dictionary(indexed_customers_df: DataFrame) -> DataFrame:
    """Map each ``customer_id`` to ``customer_ordinal``, the ``row_index`` of its latest profile."""
    ordinal = F.max("row_index").alias("customer_ordinal")
    return indexed_customers_df.groupBy("customer_id").agg(ordinal)


def vocabulary(df: DataFrame, column: str, start: int = 1) -> DataFrame:
    """Return each distinct non-null value of ``column`` with its ``ordinal`` and ``row_count``.

    Ordinals follow first occurrence by ``row_no``. Starting at 1 reserves 0 for padding.
    """
    grouped = df.dropna(subset=column).groupBy(column)
    stats_df = grouped.agg(
        F.min("row_no").alias("first_row"), count_rows().alias("row_count")
    )
    return number_rows(stats_df, ["first_row"], "ordinal", start).select(
        column, "ordinal", "row_count"
    )


def translate_ids(
    df: DataFrame,
    dictionary_df: DataFrame,
    source: str,
    target: str,
    on_missing: str = "error",
) -> DataFrame:
    """Add the ``target`` column by looking up ``source`` in a materialized ``dictionary_df``.

    Use this to encode ids, or swap the two columns to decode ordinals.

    :param on_missing: how to handle non-null ids missing from the dictionary: ``error`` fails the
        job, ``null`` leaves ``target`` null, and ``drop`` removes the row. ``drop`` also removes
        rows with a null id.
    """
    if on_missing not in ("error", "null", "drop"):
        raise ValueError(
            f"on_missing must be 'error', 'null' or 'drop', not {on_missing!r}"
        )
    join_type = "inner" if on_missing == "drop" else "left"
    joined_df = df.join(dictionary_df.select(source, target), source, join_type)
    if on_missing == "error":
        is_unknown = col(source).isNotNull() & col(target).isNull()
        error = raise_error(format_string(f"unknown {source}: %s", source))
        joined_df = joined_df.withColumn(
            target, when(is_unknown, error).otherwise(col(target))
        )
    return joined_df.select(*df.columns, target)


def audit_ids(df: DataFrame, reference_df: DataFrame, column: str) -> DataFrame:
    """Return a one-row summary counting ``column`` values that are null or not in ``reference_df``."""
    id_counts_df = df.groupBy(column).agg(count_rows().alias("rows"))
    known_ids_df = (
        reference_df.select(column).distinct().withColumn("listed", lit(True))
    )
    is_null = col(column).isNull()
    is_unknown = ~is_null & col("listed").isNull()
    return id_counts_df.join(known_ids_df, column, "left").agg(
        total("rows").alias("row_count"),
        total(when(is_null, col("rows"))).alias("null_rows"),
        total(when(is_unknown, col("rows"))).alias("unknown_rows"),
        count_if(is_unknown).alias("unknown_ids"),
    )


def with_key_counts(df: DataFrame, key: str, count_col: str) -> DataFrame:
    """Add ``count_col`` with the number of rows sharing each row's ``key``, or 0 for null keys."""
    counts_df = df.dropna(subset=key).groupBy(key).agg(count_rows().alias(count_col))
    joined_df = join_dimension(df, counts_df.filter(col(count_col) > 1), key, "left")
    default_count = col(key).isNotNull().cast("bigint")
    return joined_df.select(
        *df.columns, coalesce(count_col, default_count).alias(count_col)
    )


@dataclass(frozen=True)
class CustomerSurrogateKeys:
    """Numeric surrogate keys that replace long customer ids in shuffle-heavy jobs.

    ``table`` is a materialized, order-preserving mapping from ``customer_id`` to ``_number``.
    """

    table: DataFrame

    @classmethod
    def of(cls, *dfs: DataFrame) -> CustomerSurrogateKeys:
        """Assign a surrogate key to each distinct customer across ``dfs``."""
        ids_df = union_all(df.select("customer_id") for df in dfs).dropna().distinct()
        return cls(number_rows(ids_df, ["customer_id"], "_number"))

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace ``customer_id`` with its surrogate key, dropping unmatched rows."""
        return _remap_customer_ids(df, self.table.select("customer_id", "_number"))

    def decode(self, df: DataFrame) -> DataFrame:
        """Restore the original customer ids replaced by :meth:`encode`."""
        return _remap_customer_ids(df, self.table.select("_number", "customer_id"))


def _remap_customer_ids(df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    joined_df = df.join(mapping_df.toDF("customer_id", "_new"), "customer_id")
    return joined_df.withColumn("customer_id", col("_new")).select(*df.columns)
