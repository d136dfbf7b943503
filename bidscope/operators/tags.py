"""Event tags: the labels that audience profiles sum.

Each family is a column expression producing an array of tags for an event;
:func:`explode_tags` turns the union of families into one row per event and
distinct tag.  Matching is exact and case-sensitive throughout.

Families and their tags:

* ad slot: ``LC`` + slot type padded to two digits, ``LN`` + slot name
* app: ``APP`` + app name, the placeholder resolved through the dictionary
* channel: ``CN`` + ad platform provider id
* OS: ``D0001000n``; network: ``D0002000n``; carrier: ``D0003000n``
* keywords: ``K`` + each keyword of 3 to 8 UTF-16 units that is no stop word
* region: ``ZP`` + province, ``ZC`` + city
* business district: ``SQ`` + each district of the event's geo cell
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.functions.text import drop_empty, split_keep_inner, utf16_length

# OS tags for client codes 1, 2 and 3; any other code gets the fourth.
OS_TAGS = ["D00010001", "D00010002", "D00010003"]
OS_OTHER_TAG = "D00010004"
# Network tags for the names Wifi, 4G, 3G and 2G; anything else gets the fifth.
NETWORK_NAMES = ["Wifi", "4G", "3G", "2G"]
NETWORK_TAGS = ["D00020001", "D00020002", "D00020003", "D00020004"]
NETWORK_OTHER_TAG = "D00020005"
# Carrier tags for China Mobile, China Unicom and China Telecom; others get the fourth.
CARRIER_NAMES = ["移动", "联通", "电信"]
CARRIER_TAGS = ["D00030001", "D00030002", "D00030003"]
CARRIER_OTHER_TAG = "D00030004"

KEYWORD_MIN_UNITS = 3
KEYWORD_MAX_UNITS = 8


def _lookup(value: Column, keys: list, tags: list[str], other: str) -> Column:
    expr = None
    for key, tag in zip(keys, tags):
        expr = (F.when if expr is None else expr.when)(value == key, F.lit(tag))
    return expr.otherwise(F.lit(other))


def ad_slot_tags() -> Column:
    return F.array(
        F.format_string("LC%02d", F.col("adspacetype")),
        F.concat(F.lit("LN"), F.col("adspacetypename")),
    )


def app_tags(app_name: Column) -> Column:
    return F.array(F.concat(F.lit("APP"), app_name))


def channel_tags() -> Column:
    return F.array(F.concat(F.lit("CN"), F.col("adplatformproviderid").cast("string")))


def os_tags() -> Column:
    return F.array(_lookup(F.col("client"), [1, 2, 3], OS_TAGS, OS_OTHER_TAG))


def network_tags() -> Column:
    return F.array(
        _lookup(F.col("networkmannername"), NETWORK_NAMES, NETWORK_TAGS, NETWORK_OTHER_TAG)
    )


def carrier_tags() -> Column:
    return F.array(_lookup(F.col("ispname"), CARRIER_NAMES, CARRIER_TAGS, CARRIER_OTHER_TAG))


def keyword_tokens() -> Column:
    """Pipe-separated keywords of 3 to 8 UTF-16 units, untrimmed, each once."""
    tokens = F.split(F.col("keywords"), "\\|", -1)
    kept = F.filter(
        tokens, lambda t: utf16_length(t).between(KEYWORD_MIN_UNITS, KEYWORD_MAX_UNITS)
    )
    return F.array_distinct(kept)


def keyword_tags() -> Column:
    """``K`` + each kept keyword; stop words are removed by :func:`explode_tags`."""
    return F.transform(keyword_tokens(), lambda t: F.concat(F.lit("K"), t))


def region_tags() -> Column:
    return F.array(
        F.concat(F.lit("ZP"), F.col("provincename")), F.concat(F.lit("ZC"), F.col("cityname"))
    )


def district_tags(districts: Column) -> Column:
    """``SQ`` + each non-empty district name; no district list gives no tag."""
    names = F.coalesce(drop_empty(districts), F.array().cast("array<string>"))
    return F.transform(names, lambda d: F.concat(F.lit("SQ"), d))


def district_tags_from_text(districts_text: Column) -> Column:
    """District tags from a raw cached value, as first published.

    The value is split like the JVM's String.split: inner empty names stay
    and a cached ``""`` yields one empty name, hence the bare tag ``SQ``.
    """
    names = F.coalesce(split_keep_inner(districts_text, ","), F.array().cast("array<string>"))
    return F.transform(names, lambda d: F.concat(F.lit("SQ"), d))


def explode_tags(
    events: DataFrame,
    tags: Column,
    keep: list[str],
    stopwords: DataFrame | None = None,
) -> DataFrame:
    """One row per event and distinct tag, with the ``keep`` columns.

    When ``stopwords`` is given, keyword tags ``K`` + stop word are removed
    by an anti-join against the stop list.  No other family starts with ``K``, so the anti-join
    runs over all tags at once.
    """
    exploded = events.select(*keep, F.explode(F.array_distinct(tags)).alias("tag"))
    if stopwords is None:
        return exploded
    # Repeated stop words cannot change an anti-join, so no de-duplication.
    stop_tags = stopwords.select(F.concat(F.lit("K"), F.col("word")).alias("tag"))
    return exploded.join(stop_tags, "tag", "left_anti").select(*keep, "tag")
