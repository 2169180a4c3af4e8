"""Column expressions for handling missing text, building compact text keys and formatting scalars."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    octet_length,
    rpad,
    sha2,
    substring_index,
    unhex,
    when,
)
from pyspark.sql.types import BooleanType, DataType, TimestampNTZType, TimestampType

NULL_PLACEHOLDER = "None"
# Values treated as missing in addition to null. They are matched exactly, without trimming or case folding.
MISSING_TEXTS = ("", NULL_PLACEHOLDER)

_DIGEST_BYTES = 32


def has_text(text: Column, missing: Sequence[str] = MISSING_TEXTS) -> Column:
    """Check that the text is neither null nor in ``missing``, and so should be embedded. Never returns null."""
    return text.isNotNull() & ~text.isin(*missing)


def null_if_missing(text: Column, missing: Sequence[str] = MISSING_TEXTS) -> Column:
    """Replace missing-value placeholders with null."""
    return when(~text.isin(*missing), text)


def blank_safe(text: Column) -> Column:
    """Replace null and empty strings with a single space, because models reject empty input."""
    return when(text != "", text).otherwise(" ")


def is_blank(text: Column) -> Column:
    """Check that the text is non-empty and contains only spaces, tabs and line breaks."""
    return text.rlike(r"\A[ \t\r\n]++\z")


def text_key(text: Column) -> Column:
    """Return a key of at most 32 bytes to shuffle and compare instead of the full text.

    Short strings use their raw bytes; longer ones use their SHA-256 digest.
    """
    return when(octet_length(text) < _DIGEST_BYTES, text.cast("binary")).otherwise(
        unhex(sha2(text, 256))
    )


def format_scalar(value: Column, data_type: DataType) -> Column:
    """Format a scalar as a string, preserving nulls.

    Booleans become ``True`` or ``False``. Timestamps have six fractional digits, or none for whole seconds.
    All other types use Spark's default string cast.
    """
    if isinstance(data_type, BooleanType):
        return when(value, "True").when(~value, "False")
    text = value.cast("string")
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        # date_format would shift a TIMESTAMP_NTZ value that falls in a DST gap of the session time zone.
        microseconds = rpad(substring_index(text, ".", -1), 6, "0")
        padded = concat_ws(".", substring_index(text, ".", 1), microseconds)
        return when(text.contains("."), padded).otherwise(text)
    return text
