"""String expressions and number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    lit,
    rint,
    substring,
    when,
)

# Enough optional decimal places to represent the smallest double.
PLAIN_DECIMAL_PATTERN = "0.0" + "#" * 339


def named(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots, spaces or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def prepare_encoder_text(
    description: Column, max_chars: int | None = None, fill_value: str = "nan"
) -> Column:
    """Prepare a description for a text encoder by filling nulls and optionally truncating.

    :param max_chars: the encoder's input limit in code points, or None to disable truncation.
    :param fill_value: the placeholder for a null description.
    """
    text = coalesce(description, lit(fill_value))
    return text if max_chars is None else substring(text, 1, max_chars)


def plain_decimal(number: Column) -> Column:
    """Format a number with a decimal point and no exponent. Null, NaN and infinity return null."""
    number = number.cast("double")
    is_integer = (F.abs(number) < 2.0**53) & (rint(number) == number)
    formatted = call_function("format_number", number, lit(PLAIN_DECIMAL_PATTERN))
    formatted_integer = concat(number.try_cast("bigint").cast("string"), lit(".0"))
    return when(is_integer, formatted_integer).when(
        F.abs(number) < float("inf"), formatted
    )
