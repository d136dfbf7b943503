"""Device identifiers of an event: the primary user key and the full ID list."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidscope.functions.text import is_non_blank

# The fifteen device-ID columns in priority order, each with the prefix of
# its family: raw IDs, then their MD5 digests, then their SHA-1 digests.
ID_COLUMNS: list[tuple[str, str]] = [
    ("imei", "IM"), ("mac", "MC"), ("idfa", "ID"), ("openudid", "OD"), ("androidid", "AD"),
    ("imeimd5", "IM"), ("macmd5", "MC"), ("idfamd5", "ID"), ("openudidmd5", "OD"),
    ("androididmd5", "AD"),
    ("imeisha1", "IM"), ("macsha1", "MC"), ("idfasha1", "ID"), ("openudidsha1", "OD"),
    ("androididsha1", "AD"),
]

# User key of events that carry no device ID at all.
NO_USER = "其他"


def user_id_list() -> Column:
    """Every non-blank prefixed ID in priority order, first of equal strings kept.

    Empty (never null) when the event has no ID.  Values keep their case and
    surrounding blanks.  One shared blank test over the array keeps the
    generated code small, whatever the number of ID columns.
    """
    prefixed = F.array(*[F.concat(F.lit(prefix), F.col(name)) for name, prefix in ID_COLUMNS])
    # Every prefix is two characters, so the raw value starts at position 3.
    kept = F.filter(prefixed, lambda x: is_non_blank(F.substr(x, F.lit(3))))
    return F.array_distinct(kept)


def primary_user_key(ids: Column | None = None) -> Column:
    """Prefix plus value of the first non-blank ID column, or 其他 when all are blank."""
    ids = user_id_list() if ids is None else ids
    return F.coalesce(F.get(ids, 0), F.lit(NO_USER))
