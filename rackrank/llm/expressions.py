"""Column expressions over whole texts. All are built-in functions that run in the JVM."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    call_function,
    coalesce,
    col,
    exp,
    explode,
    get,
    greatest,
    lit,
    log2,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

# In the JVM, \s matches ASCII whitespace: the space and U+0009 to U+000D.
WORD_PATTERN = r"\S+"


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def words(text: Column) -> Column:
    """Return the ``WORD_PATTERN`` matches. A single-character split is 3x as fast as matching."""
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def extract_matches(text: Column, pattern: str, group: int = 0) -> Column:
    return regexp_extract_all(text, lit(pattern), group)


def count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")


def row_key() -> Column:
    """Return a non-null row key built from the hashes of ``doc_id`` and ``text``.

    Unlike a generated row number, the key is deterministic across task retries.
    """
    return struct(
        xxhash64("doc_id").alias("id_hash"), xxhash64("text").alias("text_hash")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it at each reference, and for each element inside a lambda.
    """
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array using an associative ``combine``.

    Doubling the stride is O(n log n), whereas appending to an array in a fold is O(n^2).
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(get(acc, i - stride), x)).otherwise(
                x
            ),
        )

    def scan(array: Column) -> Column:
        max_level = log2(greatest(size(array), lit(1))).cast("int")
        return aggregate(sequence(lit(0), max_level), array, scan_step)

    return let(values, scan)


def logistic(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing = {name.lower() for name in df.columns}
    return next(
        name for name in map("_spare{}".format, count()) if name not in existing
    )


def with_struct_fields(df: DataFrame, record: Column) -> DataFrame:
    """Compute a struct once per row and add its fields, replacing columns of the same names.

    The struct passes through a generator, so the optimiser cannot inline it into later filters.
    """
    temp_col = unused_column_name(df)
    with_struct = df.withColumn(temp_col, explode(F.array(record)))
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def join_results(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join ``results``, whose ``key`` column must hold unique :func:`row_key` values.

    Result columns replace columns of the same names and are null for unmatched documents.
    """
    join_key = unused_column_name(documents)
    keyed = documents.withColumn(join_key, row_key())
    result_cols = [name for name in results.columns if name != "key"]
    return (
        keyed.drop(*result_cols)
        .join(results.withColumnRenamed("key", join_key), join_key, "left")
        .drop(join_key)
    )
