"""UTF-8 decoding, base64 encoding and hashing for binary columns."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    base64,
    lit,
    make_valid_utf8,
    octet_length,
    replace,
    sha2,
    try_validate_utf8,
)

# An explicit character list compiles to a lookup table, which is much faster than ranges.
_BASE64_PATTERN = rf"\A(?>[{string.ascii_letters}{string.digits}+/]*)={{0,2}}\z"


def utf8_text(content: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(content.cast("string"))


def lenient_utf8_text(content: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(content.cast("string"))


def is_base64(text: Column) -> Column:
    """Check whether the text is padded standard base64 without whitespace; false for null."""
    return (
        text.isNotNull() & (octet_length(text) % 4 == 0) & text.rlike(_BASE64_PATTERN)
    )


def to_base64(content: Column) -> Column:
    """Encode bytes as padded standard base64, without the line breaks Spark adds by default."""
    return replace(base64(content), lit("\r\n"))


def fingerprint(content: Column) -> list[Column]:
    """Return the ``size_bytes`` and ``sha256`` (lowercase hex) columns for the content."""
    return [
        octet_length(content).cast("long").alias("size_bytes"),
        sha2(content, 256).alias("sha256"),
    ]
