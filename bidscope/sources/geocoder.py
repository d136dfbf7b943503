"""Reverse-geocoder replies: parsing stored JSON bodies into columns.

Only a few paths of a reply matter: ``status``, the business areas of
``regeocode.addressComponent`` and the points of interest ``regeocode.pois``.
Field values are read as text: a JSON string unquoted, any other value in
compact JSON form (so an empty array reads ``"[]"``).  Elements of an array
are judged one by one, so a single odd element (an ``[]`` among objects) never
voids the whole array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_AREAS = "$.regeocode.addressComponent.businessAreas"
_POIS = "$.regeocode.pois"


def read_reply_lines(spark: SparkSession, path: str) -> DataFrame:
    """Replies stored as text files, one JSON document per line, as ``(body)``.

    The result feeds :func:`parse_replies` and the POI counts like the
    stored reply table does.
    """
    return spark.read.text(path).select(F.col("value").alias("body"))


def _single_document(body: Column) -> Column:
    """The JSON value of a body that holds exactly one, else null.

    The parser stops after the first value of a text.  Read as the first of a
    list of two, a value with anything behind it no longer parses, or no longer
    has the closing mark as its only neighbour.  The mark is the body's own
    SHA-256, which no body can hold.
    """
    mark = F.sha2(body, 256)
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"'), mark, F.lit('"]')))
    closed = (F.try_variant_get(listed, "$[1]", "string") == mark) & F.try_variant_get(listed, "$[2]", "variant").isNull()
    return F.when(closed, F.try_variant_get(listed, "$[0]", "variant"))


def _is_object(value: Column) -> Column:
    return F.try_variant_get(value, "$", "map<string,variant>").isNotNull()


def _text(value: Column, field: str) -> Column:
    return F.try_variant_get(value, f"$.{field}", "string")


def parse_replies(replies: DataFrame, body_col: str = "body") -> DataFrame:
    """Add parsed reply columns.

    * ``valid``: the body is one well-formed JSON document and nothing else;
      an object that repeats a key is not well-formed
    * ``status``: the status value as text (``1`` and ``"1"`` both give ``"1"``)
    * ``usable``: valid with status 1
    * ``has_regeocode``: the ``regeocode`` object is present
    * ``areas``: names of the object elements of the business-area list, in
      order, null names skipped; null when the list is missing
    * ``pois``: ``struct<businessarea, type>`` per object element of the POI
      list, in order; null when the list is missing

    Invalid bodies get null for all but ``valid`` and ``usable``.
    """
    # The parsed body is its own column, so later expressions reuse it instead
    # of parsing the body again.
    parsed = replies.withColumn("_reply", _single_document(F.col(body_col)))
    reply = F.col("_reply")
    names = F.transform(
        F.filter(F.try_variant_get(reply, _AREAS, "array<variant>"), _is_object), lambda e: _text(e, "name")
    )
    pois = F.transform(
        F.filter(F.try_variant_get(reply, _POIS, "array<variant>"), _is_object),
        lambda e: F.struct(_text(e, "businessarea").alias("businessarea"), _text(e, "type").alias("type")),
    )
    status = _text(reply, "status")
    return parsed.withColumns(
        {
            "valid": reply.isNotNull(),
            "status": status,
            "usable": F.coalesce(status == "1", F.lit(False)),
            "has_regeocode": F.try_variant_get(reply, "$.regeocode", "map<string,variant>").isNotNull(),
            "areas": F.filter(names, lambda n: n.isNotNull()),
            "pois": pois,
        }
    ).drop("_reply")


def reply_districts(parsed: DataFrame) -> DataFrame:
    """``(cell, fetched_at, usable, districts)``: area names of each reply.

    ``districts`` is empty (never null) when the reply is unusable or lists no
    areas.
    """
    empty = F.array().cast("array<string>")
    return parsed.select(
        "cell", "fetched_at", "usable",
        F.when(F.col("usable"), F.coalesce("areas", empty)).otherwise(empty).alias("districts"),
    )


def reply_poi_rows(parsed: DataFrame) -> DataFrame:
    """One row per POI object of every valid reply, any status."""
    return parsed.where("valid").select(
        "cell", "fetched_at", "status", "usable", "has_regeocode",
        F.inline(F.col("pois")),
    )
