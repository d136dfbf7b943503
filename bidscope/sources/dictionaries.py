"""Side tables: the app dictionary and the stop-word list.

Both arrive as exported text lines.  The app dictionary exists in two
layouts that name different fields; one loader serves both through a
separator and a name position.  A repeated app id keeps the entry from the
latest line, which ``max_by`` finds in one partial-then-final aggregation
instead of a sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Field separators of the two dictionary layouts: the report form is
# tab-separated; the tagging form splits at each single ASCII white-space
# character (space, tab, newline, carriage return, form feed, vertical tab).
TAB_SEPARATOR = "\t"
WHITESPACE_SEPARATOR = "[ \\t\\n\\r\\f\\x0B]"

APPID_FIELD = 4
TAB_NAME_FIELD = 1
WHITESPACE_NAME_FIELD = 0


def load_app_dict(
    lines: DataFrame,
    separator: str,
    name_field: int,
    line_col: str = "line",
    order_col: str = "line_no",
) -> DataFrame:
    """``(appid, dict_name)``, one row per app id, from dictionary lines.

    Lines with fewer than five fields are skipped.  Values are neither
    trimmed nor case-folded; for a repeated app id the greatest ``order_col``
    wins.
    """
    parts = lines.select(
        F.split(F.col(line_col), separator, -1).alias("_f"), F.col(order_col).alias("_pos")
    ).where(F.size("_f") >= 5)
    return parts.groupBy(F.get("_f", APPID_FIELD).alias("appid")).agg(
        F.max_by(F.get("_f", name_field), F.col("_pos")).alias("dict_name")
    )


def load_app_dict_tab(lines: DataFrame) -> DataFrame:
    """The report-form dictionary: tab-separated, name in field 1, app id in field 4."""
    return load_app_dict(lines, TAB_SEPARATOR, TAB_NAME_FIELD)


def load_app_dict_whitespace(lines: DataFrame) -> DataFrame:
    """The tagging-form dictionary: split at each white-space character, name in field 0."""
    return load_app_dict(lines, WHITESPACE_SEPARATOR, WHITESPACE_NAME_FIELD)


def load_stopwords(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(word)``: each distinct whole line, untrimmed and case-sensitive."""
    return lines.select(F.col(line_col).alias("word")).distinct()
