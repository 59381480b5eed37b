"""Encoding, formatting and parsing of customer and article ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    conv,
    lit,
    lpad,
    octet_length,
    regexp_extract,
    right,
    substr,
    substring,
    translate,
    unhex,
    when,
)

ARTICLE_ID_DIGITS = 10
IMAGE_FOLDER_CHARS = 3


def hex_key(customer_id: Column) -> Column:
    """Parse an id's last 16 hex digits as a signed 64-bit key, or return null if not valid hex."""
    digits = right(customer_id, lit(16))
    # A negative target base makes conv() read the top bit as a sign instead of overflowing.
    return when(digits.rlike(r"\A[0-9a-fA-F]+\z"), conv(digits, 16, -10).cast("bigint"))


def pack_id(customer_id: Column) -> Column:
    """Losslessly encode a string id as binary, roughly halving the size of lowercase hex ids."""
    is_hex = (octet_length(customer_id) % 2 == 0) & customer_id.rlike(r"\A[0-9a-f]*+\z")
    packed_hex = when(is_hex, concat(lit(b"x"), unhex(customer_id)))
    return packed_hex.otherwise(concat(lit(b"t"), customer_id.cast("binary")))


def unpack_id(packed: Column) -> Column:
    """Decode an id encoded by :func:`pack_id`."""
    is_hex = substring(packed, 1, 1) == lit(b"x")
    payload = substr(packed, lit(2))
    digits = translate(F.hex(payload), "ABCDEF", "abcdef")
    return when(is_hex, digits).otherwise(payload.cast("string"))


def format_article_id(article_id: Column) -> Column:
    """Zero-pad the id to ten digits without truncating longer ids."""
    digits = article_id.cast("string")
    too_long = article_id >= 10**ARTICLE_ID_DIGITS
    return when(too_long, digits).otherwise(lpad(digits, ARTICLE_ID_DIGITS, "0"))


def image_path(article_id: Column) -> Column:
    """Build an article's image path: ``images/<first three digits>/<padded id>.jpg``."""
    padded_id = format_article_id(article_id)
    folder = substring(padded_id, 1, IMAGE_FOLDER_CHARS)
    return concat(lit("images/"), folder, lit("/"), padded_id, lit(".jpg"))


def article_id_in_name(path: Column) -> Column:
    """Extract the id from a ``.jpg`` filename in any directory, or null if it is not numeric."""
    digits = regexp_extract(path, r"(?:\A|/)([0-9]{1,18})\.jpg\z", 1)
    return digits.try_cast("bigint")


def article_id_filed_at(path: Column) -> Column:
    """Return the article id whose :func:`image_path` equals ``path``, or null if there is none."""
    article_id = regexp_extract(path, r"/([0-9]+)\.jpg\z", 1).try_cast("bigint")
    return when(image_path(article_id) == path, article_id)
