"""Building blocks of the SQL that states each job's result.

The SQL is plain DuckDB over the raw tables registered as views under their
names.  It is deliberately written differently from the Spark jobs (row
numbers instead of exploded arrays, string functions instead of bit
arithmetic where possible) so that a shared mistake is unlikely.
"""

from __future__ import annotations

from bidscope.functions.geohash import GEOHASH_ALPHABET
from bidscope.operators.user_ids import ID_COLUMNS

_STRING_COLS = [
    "sessionid", "appid", "appname", "adspacetypename", "networkmannername", "ispname",
    "keywords", "provincename", "cityname", "longed", "lat",
] + [name for name, _ in ID_COLUMNS]
_INT_COLS = ["adspacetype", "adplatformproviderid", "client"]

# Every log row with a row number and the columns the taggers read, nulls filled.
FILLED_LOG_ROWS = "(SELECT row_number() OVER () AS rid, " + ", ".join(
    [f"coalesce({c}, '') AS {c}" for c in _STRING_COLS] + [f"coalesce({c}, 0) AS {c}" for c in _INT_COLS]
) + " FROM adlog)"

_JAVA_DOUBLE_RE = r"^[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?)$"


def _trimmed(col: str) -> str:
    return f"regexp_replace({col}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def is_double_sql(col: str) -> str:
    return f"regexp_matches({_trimmed(col)}, '{_JAVA_DOUBLE_RE}')"


def lenient_double_sql(col: str) -> str:
    trimmed = _trimmed(col)
    return (
        f"(CASE WHEN {is_double_sql(col)} "
        f"THEN coalesce(TRY_CAST(regexp_replace({trimmed}, '[fFdD]$', '') AS DOUBLE), 0.0) ELSE 0.0 END)"
    )


def _interleave_sql(x: str, y: str) -> str:
    terms = []
    for i in range(15):
        terms.append(f"(((({x}) >> {14 - i}) & 1) << {29 - 2 * i})")
        terms.append(f"(((({y}) >> {14 - i}) & 1) << {28 - 2 * i})")
    return "(" + " | ".join(terms) + ")"


def geohash_sql(lon: str, lat: str) -> str:
    """SQL for the six-character cell of in-range points, null elsewhere."""
    x = f"CAST(floor(({lon} + 180.0) / 360.0 * 32768) AS BIGINT)"
    y = f"CAST(floor(({lat} + 90.0) / 180.0 * 32768) AS BIGINT)"
    code = _interleave_sql(x, y)
    chars = " || ".join(
        f"substr('{GEOHASH_ALPHABET}', CAST((({code}) >> {25 - 5 * k}) & 31 AS INTEGER) + 1, 1)"
        for k in range(6)
    )
    return f"(CASE WHEN {lon} BETWEEN 73 AND 136 AND {lat} BETWEEN 3 AND 53 THEN {chars} END)"


# Log rows with parsed coordinates (lon_d, lat_d) and the geohash cell.
LOG_WITH_CELLS = f"""(SELECT *, {geohash_sql('lon_d', 'lat_d')} AS cell FROM (
  SELECT *, {lenient_double_sql('longed')} AS lon_d, {lenient_double_sql('lat')} AS lat_d
  FROM {FILLED_LOG_ROWS}) q0)"""

_WS = r"\x{09}-\x{0D}\x{1C}-\x{20}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}"


def _prefixed_id_sql(col: str, prefix: str) -> str:
    return f"CASE WHEN regexp_matches({col}, '[^{_WS}]') THEN '{prefix}' || {col} END"


_PREFIXED = [_prefixed_id_sql(c, p) for c, p in ID_COLUMNS]

# The primary user key of a filled log row.
PRIMARY_USER_SQL = "coalesce(" + ", ".join(_PREFIXED) + ", '其他')"

_RAW_ID_LIST = "[" + ", ".join(_PREFIXED) + "]"
# Every non-blank prefixed ID of a filled log row, first of equal strings kept.
USER_IDS_SQL = (
    f"list_filter({_RAW_ID_LIST}, lambda x, i: x IS NOT NULL "
    f"AND list_position({_RAW_ID_LIST}, x) = i)"
)

# The report-form app dictionary: tab-separated, name field 1, app id field 4.
TAB_DICT = """(SELECT f[5] AS appid, arg_max(f[2], line_no) AS dict_name
  FROM (SELECT string_split(line, chr(9)) AS f, line_no FROM app_dict_lines)
  WHERE len(f) >= 5 GROUP BY f[5])"""

# The tagging-form app dictionary: white-space split, name field 0, app id field 4.
WHITESPACE_DICT = """(SELECT f[5] AS appid, arg_max(f[1], line_no) AS dict_name
  FROM (SELECT regexp_split_to_array(line, '[ \\t\\n\\r\\f\\x0B]') AS f, line_no FROM app_dict_lines)
  WHERE len(f) >= 5 GROUP BY f[5])"""


def utf16_length_sql(col: str) -> str:
    return f"(length({col}) + length(regexp_replace({col}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))"
