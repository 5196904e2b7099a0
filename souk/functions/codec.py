"""Strict base64 and UTF-8 decoding of delivered records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard alphabet with '=' padding only at the end. Length must be a multiple of four;
# both checks run without backtracking so long payloads cost linear time.
BASE64_CHARS = r"^[A-Za-z0-9+/]*={0,2}\z"


def is_base64(data: Column) -> Column:
    """True when `data` is standard, padded base64; false otherwise (null stays null)."""
    return data.rlike(BASE64_CHARS) & (F.length(data) % 4 == 0) & \
        F.try_to_binary(data, F.lit("base64")).isNotNull()


def decode_base64_text(data: Column) -> Column:
    """The UTF-8 text carried by strict base64, or null when either layer is invalid."""
    text = F.try_to_binary(data, F.lit("base64")).cast("string")
    return F.when(is_base64(data) & F.is_valid_utf8(text), text)


def encode_base64_text(text: Column) -> Column:
    """Standard padded base64 of the UTF-8 bytes of `text`, on one line."""
    return F.regexp_replace(F.base64(F.encode(text, "UTF-8")), r"[\r\n]", "")
