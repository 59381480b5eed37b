"""Parsing, validation and exactly-once ingestion of raw point-of-sale (POS) exports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    get,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    timestamp_micros,
    unix_micros,
    when,
)

from rackrank.operators.frames import run_concurrently
from rackrank.sources import filesystem
from rackrank.sources.scratch import materialize
from rackrank.sources.versioned_table import AppendTable

LINE_KEY = ["file_name", "line_no"]
FIELDS = ("t_dat", "customer_id", "article_id", "price", "sales_channel")

LINE_SCHEMA = "file_name string, line_no bigint, exported_at timestamp"
PURCHASE_SCHEMA = (
    f"{LINE_SCHEMA}, t_dat date, customer_id string, article_id bigint, price double, "
    "sales_channel string"
)
QUARANTINE_SCHEMA = f"{LINE_SCHEMA}, reason string, raw_line string"

# A field either contains no quotes, or is quoted with inner quotes doubled. Possessive
# quantifiers prevent backtracking on very long lines.
FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+)'
RECORD_PATTERN = r"\A" + ",".join([FIELD_PATTERN] * len(FIELDS)) + r"\z"

# Field validation patterns, in evaluation order.
FIELD_RULES = {
    "t_dat": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    "customer_id": r"(?s)\A.*[0-9a-fA-F]{16}\z",
    "article_id": r"\A[0-9]{1,18}\z",
    "price": r"\A(?:-?[0-9]++(?:\.[0-9]++)?)?\z",
}


def parse_lines(feed_df: DataFrame) -> DataFrame:
    """Parse and validate the non-header lines of a batch or streaming DataFrame.

    Valid lines get typed ``FIELDS`` and a null ``reason``. Invalid lines keep their ``raw_line``,
    and ``reason`` names the first failed check: ``blank``, ``fields`` or a field name. Spark's
    CSV parser is not used because it silently repairs unescaped quotes and trims numbers.
    """
    raw_line = col("raw_line")
    lines_df = feed_df.filter(col("line_no") != 0).withColumn(
        "_fields", _split_record(raw_line)
    )
    raw_fields = {name: get("_fields", index) for index, name in enumerate(FIELDS)}
    purchase_date = raw_fields["t_dat"].try_cast("date")

    reason = when(raw_line.isNull() | (raw_line == ""), "blank")
    reason = reason.when(~array_size("_fields").eqNullSafe(len(FIELDS)), "fields")
    for name, pattern in FIELD_RULES.items():
        is_malformed = ~raw_fields[name].rlike(pattern)
        reason = reason.when(
            is_malformed | purchase_date.isNull() if name == "t_dat" else is_malformed,
            name,
        )

    is_valid = col("reason").isNull()
    typed_fields = {
        "t_dat": purchase_date,
        "customer_id": raw_fields["customer_id"],
        "article_id": raw_fields["article_id"].try_cast("bigint"),
        "price": raw_fields["price"].try_cast("double"),
        "sales_channel": nullif(raw_fields["sales_channel"], lit("")),
    }
    return lines_df.withColumn("reason", reason).select(
        *LINE_KEY,
        "exported_at",
        *(when(is_valid, value).alias(name) for name, value in typed_fields.items()),
        "reason",
        when(~is_valid, raw_line).alias("raw_line"),
    )


def append_new_lines(
    lines_df: DataFrame, *routes: tuple[AppendTable, DataFrame]
) -> None:
    """Append subsets of the materialized ``lines_df`` to their tables, skipping existing lines.

    A redelivered line keeps its export timestamp, so deduplication only needs to check stored rows
    within the batch's ``exported_at`` range, however late a duplicate arrives.
    """
    export_micros = unix_micros("exported_at")
    time_range = tuple(lines_df.agg(F.min(export_micros), F.max(export_micros)).first())
    if None in time_range:
        return
    in_range = col("exported_at").between(
        *(timestamp_micros(lit(bound)) for bound in time_range)
    )

    def append_new_rows(table: AppendTable, incoming_df: DataFrame) -> None:
        existing_df = table.overlapping(time_range).filter(in_range)
        table.append(
            incoming_df.join(existing_df, LINE_KEY, "left_anti"), span=time_range
        )

    run_concurrently(
        lines_df.sparkSession, *(partial(append_new_rows, *route) for route in routes)
    )


class PurchaseStore:
    """Tables for purchases parsed from POS exports and for quarantined invalid lines."""

    def __init__(self, spark: SparkSession, path: str):
        self.purchases = AppendTable(
            spark, filesystem.join(path, "purchases"), PURCHASE_SCHEMA
        )
        self.quarantine = AppendTable(
            spark, filesystem.join(path, "quarantine"), QUARANTINE_SCHEMA
        )

    def load(self, feed_df: DataFrame) -> None:
        """Load ``feed_df`` idempotently: reloading some or all of its lines adds no rows."""
        lines_df = materialize(parse_lines(feed_df.distinct()))
        valid_df = lines_df.filter("reason IS NULL")
        invalid_df = lines_df.filter("reason IS NOT NULL")
        append_new_lines(
            lines_df, (self.purchases, valid_df), (self.quarantine, invalid_df)
        )


def _split_record(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if it has quotes and is malformed."""

    def extract_field(index: int) -> Column:
        field = regexp_replace(
            regexp_extract(line, RECORD_PATTERN, index + 1), r'\A"|"\z', ""
        )
        return replace(field, lit('""'), lit('"'))

    extracted_fields = array(*map(extract_field, range(len(FIELDS))))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(RECORD_PATTERN), extracted_fields
    )
