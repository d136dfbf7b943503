"""String helpers shared by the taggers, identity and geocoder code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the JVM's Character.isWhitespace defines it: ASCII controls
# U+0009..U+000D and U+001C..U+001F, the space, and the Unicode space,
# line and paragraph separators except the no-break spaces U+00A0, U+2007
# and U+202F.
WHITESPACE_CODES = (
    list(range(0x09, 0x0E)) + list(range(0x1C, 0x21)) + [0x1680]
    + list(range(0x2000, 0x2007)) + list(range(0x2008, 0x200B))
    + [0x2028, 0x2029, 0x205F, 0x3000]
)
WHITESPACE_CHARS = "".join(chr(code) for code in WHITESPACE_CODES)


def is_non_blank(col: Column) -> Column:
    """True when the text holds at least one non-white-space character.

    Stripping the white-space set from both ends leaves text exactly when a
    non-blank character exists; ``btrim`` is far cheaper than a regex.
    """
    return F.coalesce(F.btrim(col, F.lit(WHITESPACE_CHARS)) != "", F.lit(False))


def utf16_length(col: Column) -> Column:
    """Length in UTF-16 code units, so a character outside the BMP counts 2."""
    return (F.octet_length(F.encode(col, "UTF-16BE")) / 2).cast("int")


def split_keep_inner(col: Column, sep: str) -> Column:
    """Split at a literal one-character separator like the JVM's String.split.

    Inner empty pieces are kept and trailing empty pieces dropped; an empty
    input gives one empty piece and a run of separators gives no pieces.
    """
    escaped = "\\" + sep
    stripped = F.regexp_replace(col, f"{escaped}+\\z", "")
    return (
        F.when(col == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, escaped, -1))
    )


def drop_empty(arr: Column) -> Column:
    """Remove empty strings and nulls from an array of strings."""
    return F.filter(arr, lambda x: x.isNotNull() & (x != ""))
