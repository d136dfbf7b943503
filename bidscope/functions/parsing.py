"""Lenient number parsing as column expressions.

Raw ad logs carry numbers as text.  Upstream systems parse them with the
JVM's ``Integer.parseInt`` / ``Double.parseDouble`` and fall back to 0 when a
value does not parse, so a bad field never fails a job and never yields null.
Spark's own casts are more permissive (they trim blanks around integers and
accept ``inf``), so each parser below first checks the JVM grammar with a
regular expression and only then casts.  Everything stays a built-in
expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 .. U+0020: what the JVM's String.trim() removes.
JVM_TRIM_CHARS = "".join(chr(code) for code in range(0x21))

# Integer.parseInt: optional sign, digits, nothing else (no blanks).
_INT_PATTERN = r"\A[+-]?[0-9]+\z"

# Double.parseDouble after trimming: optional sign, then NaN, Infinity, a
# decimal or a hexadecimal float; numbers may end in f, F, d or D.
_DECIMAL = r"(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_HEX = r"0[xX](?:[0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+"
_DOUBLE_PATTERN = rf"\A[+-]?(?:NaN|Infinity|(?:{_DECIMAL}|{_HEX})[fFdD]?)\z"
_COORDINATE_PATTERN = rf"\A[+-]?{_DECIMAL}[fFdD]?\z"

# Full-width digits are decimal digits to the JVM's integer parser.
_FULL_WIDTH_DIGITS = "０１２３４５６７８９"
_ASCII_DIGITS = "0123456789"


def jvm_trim(col: Column) -> Column:
    """Strip characters up to U+0020 from both ends, as String.trim() does."""
    return F.btrim(col, F.lit(JVM_TRIM_CHARS))


def int_or_null(col: Column) -> Column:
    """Parse text as a 32-bit integer; unparsable text, null and overflow give null."""
    digits = F.translate(col, _FULL_WIDTH_DIGITS, _ASCII_DIGITS)
    return F.when(digits.rlike(_INT_PATTERN), digits.try_cast("int"))


def lenient_int(col: Column) -> Column:
    """Parse text as a 32-bit integer; unparsable text, null and overflow give 0."""
    return F.coalesce(int_or_null(col), F.lit(0))


def double_or_null(col: Column) -> Column:
    """Parse text as a double the way the JVM does; anything else gives null.

    Blanks up to U+0020 are trimmed, a trailing type suffix is allowed and the
    only non-finite spellings are ``NaN`` and ``Infinity`` (with a sign).
    """
    return _parsed_double(col, _DOUBLE_PATTERN)


def lenient_double(col: Column) -> Column:
    """Like :func:`double_or_null`, with 0.0 for null."""
    return F.coalesce(double_or_null(col), F.lit(0.0))


def coordinate(col: Column) -> Column:
    """Parse text as a decimal coordinate; hexadecimal and any other text give 0.0."""
    return F.coalesce(_parsed_double(col, _COORDINATE_PATTERN), F.lit(0.0))


def _parsed_double(col: Column, pattern: str) -> Column:
    text = jvm_trim(col)
    return F.when(text.rlike(pattern), text.try_cast("double"))
