"""Text cleaning. Whitespace always means ASCII whitespace, and widths are in UTF-8 bytes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum size in bytes of every text column in a staging table.
TEXT_WIDTH = 256

_MAX_CODE_POINT_BYTES = 4


def is_blank(text: Column) -> Column:
    """Return true for empty or whitespace-only text."""
    # Whitespace sorts before '!', so the comparison short-circuits the regex for most values.
    return (text < "!") & text.rlike(r"\A\s*+\z")


def truncate_to_bytes(text: Column, max_bytes: int = TEXT_WIDTH) -> Column:
    """Truncate text to at most `max_bytes` bytes without splitting a code point."""
    encoded = text.cast("binary")
    prefixes = [
        F.try_validate_utf8(F.substring(encoded, 1, max_bytes - offset).cast("string"))
        for offset in range(_MAX_CODE_POINT_BYTES)
    ]
    return F.when(F.octet_length(text) > max_bytes, F.coalesce(*prefixes)).otherwise(
        text
    )


def cleaned(text: Column) -> Column:
    """Replace blank text with null and truncate the rest to the column width, without trimming."""
    return F.when(~is_blank(text), truncate_to_bytes(text))


def folded(text: Column | str) -> Column:
    """Normalize text by lowercasing, collapsing whitespace and trimming."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))
