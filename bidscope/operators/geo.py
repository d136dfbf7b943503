"""Geo cells of events, the business-district cache and its refresh.

Events are bucketed into six-character geohash cells.  The district cache maps
a cell to the business districts around it; cells that events hit but the
cache lacks are listed once each with one point to geocode, and a table of
geocoder replies extends the cache.  Every step is a join or an aggregation
keyed by cell, so nothing is looked up per event.

Events cluster around shared venues, so a few cells carry many events.  Spark
broadcasts the cache while it is small; beyond that, adaptive execution splits
the hot cells of the sort-merge join.  The
list of misses aggregates by cell, which combines map-side first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.functions.geohash import with_geohash
from bidscope.functions.parsing import coordinate
from bidscope.functions.text import drop_empty
from bidscope.session import materialise

# The national bounding box in degrees: longitude 73..136, latitude 3..53.
LON_MIN, LON_MAX = 73.0, 136.0
LAT_MIN, LAT_MAX = 3.0, 53.0


def with_point(log: DataFrame) -> DataFrame:
    """Add ``_lon`` and ``_lat``: the event coordinates parsed leniently as doubles."""
    return log.withColumns(
        {"_lon": coordinate(F.col("longed")), "_lat": coordinate(F.col("lat"))}
    )


def _in_box_cols() -> Column:
    return in_box(F.col("_lon"), F.col("_lat"))


def in_box(lon: Column, lat: Column) -> Column:
    """Whether a point lies inside the national box (NaN never does)."""
    return lon.between(LON_MIN, LON_MAX) & lat.between(LAT_MIN, LAT_MAX)


def with_cell(log: DataFrame, out_col: str = "cell") -> DataFrame:
    """Add the event's geohash cell; null when the point is outside the box."""
    located = with_geohash(with_point(log), "_lon", "_lat", out_col, _in_box_cols())
    return located.drop("_lon", "_lat")


def cache_table(geo_cells: DataFrame) -> DataFrame:
    """``(cell, districts)`` with the comma-joined names split, empty names dropped.

    A cached ``""`` (a failed lookup) becomes an empty list; order is kept.
    """
    return geo_cells.select(
        "cell", drop_empty(F.split(F.col("districts"), ",", -1)).alias("districts")
    )


def with_districts(log_with_cell: DataFrame, cache: DataFrame, out_col: str = "districts") -> DataFrame:
    """Attach the cached district list of each event's cell (null when uncached).

    Events without a cell join on one of many keys that no cell can equal, so
    a shuffled join spreads them instead of sending them all to one task.
    """
    side = cache.select(F.col("cell").alias("_key"), F.col("districts").alias(out_col))
    spread_by = [c for c in ("sessionid", "longed", "lat") if c in log_with_cell.columns]
    nowhere = F.concat(F.lit("none "), F.pmod(F.xxhash64(*spread_by), F.lit(10_000)).cast("string"))
    keyed = log_with_cell.withColumn("_key", F.coalesce(F.col("cell"), nowhere))
    return keyed.join(side, "_key", "left").drop("_key")


def cell_misses(log: DataFrame, cache: DataFrame) -> DataFrame:
    """``(cell, lon, lat)``: cells events fall in that the cache lacks.

    Each cell comes with its smallest point, ordering by longitude and then
    latitude, as the one point to geocode.
    """
    # Filter on the box before computing the cell: a filter on the cell
    # itself would be pushed below the projection and repeat the geohash.
    inside = with_point(log.select("longed", "lat")).where(_in_box_cols())
    points = with_geohash(inside, "_lon", "_lat", "cell").select(
        "cell", F.col("_lon").alias("lon"), F.col("_lat").alias("lat")
    )
    smallest = points.groupBy("cell").agg(F.min(F.struct("lon", "lat")).alias("p"))
    missing = smallest.join(cache.select("cell"), "cell", "left_anti")
    return missing.select("cell", F.col("p.lon").alias("lon"), F.col("p.lat").alias("lat"))


def checkpointed_misses(log: DataFrame, cache: DataFrame) -> DataFrame:
    """The cell misses, computed once and checkpointed to the shared folder.

    The refresh joins the misses twice; the checkpoint keeps the log scan
    from running again, and it stops the join's null filter on ``cell``
    from being pushed into the geohash arithmetic.  One row per missed
    cell, so the table is bounded by the number of cells, not events.
    """
    return materialise(cell_misses(log, cache))


def answered_cells(misses: DataFrame, reply_areas: DataFrame) -> DataFrame:
    """``(cell, districts)`` for missed cells that a usable reply answers.

    ``reply_areas`` holds ``(cell, fetched_at, usable, districts)``.  A cell
    takes its latest usable reply; replies tied at that time pool their
    names.  Names are distinct, non-empty and sorted by code point, and an
    empty list is a valid answer.
    """
    usable = reply_areas.where(F.col("usable")).join(misses.select("cell"), "cell", "left_semi")
    latest = usable.groupBy("cell").agg(F.max("fetched_at").alias("fetched_at"))
    chosen = usable.join(latest, ["cell", "fetched_at"], "inner")
    names = chosen.select("cell", F.explode_outer(drop_empty(F.col("districts"))).alias("name"))
    return names.groupBy("cell").agg(F.array_sort(F.collect_set("name")).alias("districts"))


def refresh_cache(log: DataFrame, cache: DataFrame, reply_areas: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Extend the cache with answered misses.

    Returns ``(cells, pending)``: the refreshed ``(cell, districts, source)``
    table, where cached cells keep their lists unchanged (``source`` is
    ``cache``) and new ones come from replies (``reply``), and the misses
    still without a usable reply, ``(cell, lon, lat)``, for a later lookup.
    Running the refresh again on its own output adds nothing.
    """
    misses = checkpointed_misses(log, cache)
    answered = answered_cells(misses, reply_areas)
    cells = cache.select("cell", "districts", F.lit("cache").alias("source")).unionByName(
        answered.select("cell", "districts", F.lit("reply").alias("source"))
    )
    pending = misses.join(answered.select("cell"), "cell", "left_anti")
    return cells, pending


def _stored_text() -> Column:
    return F.when(F.col("usable"), F.array_join(F.col("districts"), ",")).otherwise(F.lit(""))


def refresh_cache_first_reply(log: DataFrame, geo_cells: DataFrame, reply_areas: DataFrame) -> DataFrame:
    """Fill the cache as the original lookup service did.

    Each missed cell stores the first reply fetched for it, whatever its
    status (replies tied in time: the smallest text); a failed or unparsable reply is stored as ``""``.  Names are
    stored comma-joined in reply order.  Returns ``(cell, districts, source)``
    with ``districts`` as text, like the raw cache.
    """
    misses = checkpointed_misses(log, cache_table(geo_cells))
    replies = reply_areas.join(misses.select("cell"), "cell", "left_semi")
    first = replies.groupBy("cell").agg(
        F.min(F.struct("fetched_at", _stored_text().alias("districts")))["districts"].alias("districts")
    )
    return geo_cells.select("cell", "districts", F.lit("cache").alias("source")).unionByName(
        first.select("cell", "districts", F.lit("reply").alias("source"))
    )
