"""Device identity resolution: merge device IDs seen together into one user.

IDs that occur in the same event are linked; a user is a connected component
of these links, keyed by its smallest ID.  Components are found with the
alternating large-star / small-star rounds of Kiveris et al., "Connected
Components in MapReduce and Beyond" (SoCC 2014), written as DataFrame
aggregations and joins.  Each round shortens paths geometrically, so the
number of rounds grows with the logarithm of the graph size rather than with
its diameter.

Scale notes:

* Minima are taken with ``min`` aggregates, never by collecting neighbour
  lists, because placeholder IDs (an all-zero IMEI, say) link huge numbers of
  devices and form hubs.  Joining a hub's adjacency back to its minimum is
  shaped so that adaptive execution can split it.
* Each round's edge table is checkpointed to the shared checkpoint folder,
  which cuts the lineage and lets a lost executor recompute one round instead
  of the whole loop.
* Only the convergence test (whether any vertex is left to move) reaches the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.operators.user_ids import user_id_list
from bidscope.session import by_shuffle, checkpoint_root, materialise


def with_user_ids(log: DataFrame) -> DataFrame:
    """Add ``ids`` (every non-blank prefixed ID) and ``anchor`` (its first ID)."""
    return log.withColumn("ids", user_id_list()).withColumn("anchor", F.get(F.col("ids"), 0))


def identity_edges(log_with_ids: DataFrame) -> DataFrame:
    """``(src, dst)``: a star from each event's anchor to each of its IDs, self-loop included."""
    return log_with_ids.select(F.col("anchor").alias("src"), F.explode("ids").alias("dst")).distinct()


def _canonical(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Undirected edges without self-loops as ``(u, v)`` with ``u > v``, checkpointed.

    Self-loops are dropped after the checkpoint: a filter comparing the two
    ends, planned against the expression that derives the IDs, can make the
    optimizer's constraint inference explode on wide inputs.
    """
    pairs = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    return materialise(pairs).where(F.col("u") != F.col("v"))


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _vertices(edges: DataFrame) -> DataFrame:
    """``(vertex, parent, parents, has_children)``: each vertex with its smallest and the number of its smaller neighbours."""
    ends = edges.select(F.inline(F.array(
        F.struct(F.col("u").alias("vertex"), F.col("v").alias("parent")), F.struct(F.col("v").alias("vertex"), F.lit(None).alias("parent"))
    )))
    return ends.groupBy("vertex").agg(
        F.min("parent").alias("parent"), F.count("parent").alias("parents"), F.bool_or(F.isnull("parent")).alias("has_children")
    )


def _small_star(edges: DataFrame, minima: DataFrame) -> DataFrame:
    """Link each ``u`` of ``minima`` and its smaller neighbours to ``m``, the smallest of them."""
    moved = edges.join(by_shuffle(minima), "u").where(F.col("v") != F.col("m"))
    return moved.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(minima.select("u", F.col("m").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a vertex to the smallest vertex around it, or to the vertex itself if that is smallest.

    A hub, such as a placeholder ID shared by millions of devices, has a large
    part of all edges under one ``v``.  Adaptive execution splits such a key
    only where both sides of a join come straight from a shuffle, so the
    aggregated minima (one small row per vertex) are dealt out once more.
    """
    minima = edges.groupBy(F.col("u").alias("v")).agg(F.min("v").alias("m")).repartition(_partitions(edges))
    return edges.join(by_shuffle(minima), "v", "left").select("u", F.coalesce("m", "v").alias("v")).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(id, root)`` for every vertex on a non-self edge; root is the component minimum.

    Vertices of any orderable type work.  Every round that changes the graph
    lowers some vertex's parent, so the rounds end; they run until every
    vertex points at its root.
    """
    checkpoint_root(edges.sparkSession)
    return _components(_canonical(edges, src, dst))


def _components(edges: DataFrame) -> DataFrame:
    """Like :func:`connected_components`, over edges ``(u, v)`` with ``u > v``.

    A vertex whose only neighbour is smaller shares that neighbour's root and
    links nothing else, so it leaves the rounds.  Most IDs do so in the first
    two; later rounds only move what is still being merged.
    """
    if edges.isEmpty():
        return edges.select(F.col("u").alias("id"), F.col("v").alias("root"))
    settled = []
    while True:
        vertices = materialise(_vertices(edges))
        settled.append(vertices.where("parents = 1 AND NOT has_children").select(F.col("vertex").alias("id"), F.col("parent").alias("root")))
        inner = vertices.where("parents > 1 OR parents = 1 AND has_children").select(F.col("vertex").alias("u"), F.col("parent").alias("m"))
        if inner.isEmpty():
            break
        edges = materialise(_large_star(_small_star(edges, inner)))
    found = settled.pop()
    while settled:
        above = found.select(F.col("id").alias("root"), F.col("root").alias("top"))
        moved = settled.pop().join(by_shuffle(above), "root", "left").select("id", F.coalesce("top", "root").alias("root"))
        found = materialise(moved.unionByName(found))
    return found.unionByName(found.select(F.col("root").alias("id"), "root").distinct())


def linked_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """``(id, root)`` for every value of ``dst``, lone vertices rooting themselves.

    Each vertex must occur as a ``dst``, if only on its self-loop.  The edges
    are computed once and saved, so what they derive from is read once.
    """
    saved = materialise(edges.select(F.col(src).alias("u"), F.col(dst).alias("v")))
    links = saved.where(F.col("u") != F.col("v"))
    roots = _components(links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")))
    joined = saved.select(F.col("v").alias("id")).distinct().join(by_shuffle(roots), "id", "left")
    return joined.select("id", F.coalesce("root", "id").alias("root"))


def identity_components(log_with_ids: DataFrame) -> DataFrame:
    """``(id, user_key)``: each ID with the smallest ID of its connected user."""
    return linked_components(identity_edges(log_with_ids), "src", "dst").withColumnRenamed("root", "user_key")


MAP_SCHEMA = "id string, user_key string, since string, previous_key string, changed boolean"


def fold_links(members: DataFrame, links: DataFrame, day: str | None) -> DataFrame:
    """The lasting ID map after one more day's links, with the columns of ``MAP_SCHEMA``.

    ``members`` is the map so far and ``links`` the ``(src, dst)`` edges of the
    day, with a self-loop on every ``src``.  Only users that the day links to
    another take part in the component rounds: each ID stands for the user it
    belongs to, and a new ID for itself.  ``since`` and ``previous_key`` tell
    when an ID came to its user and from which one; ``changed`` marks the IDs
    for which that was this fold.
    """
    known = members.select(F.col("id").alias("dst"), "user_key")
    owned = materialise(links.join(by_shuffle(known), "dst", "left").select(
        "src", "dst", F.coalesce("user_key", "dst").alias("owner"), F.col("user_key").isNull().alias("new")
    ))
    anchors = owned.where("src = dst").select("src", F.col("owner").alias("anchor_owner"))
    between = owned.join(by_shuffle(anchors), "src").where("owner <> anchor_owner")
    roots = connected_components(between, "anchor_owner", "owner")
    moved = roots.where("id <> root").select(F.col("id").alias("user_key"), "root")
    day_text, nothing = F.lit(day).cast("string"), F.lit(None).cast("string")
    added = owned.where("new").select(F.col("dst").alias("id")).distinct().select(
        "id", F.col("id").alias("user_key"), day_text.alias("since"), nothing.alias("previous_key"), F.lit(True).alias("new")
    )
    everyone = members.select("id", "user_key", "since", "previous_key", F.lit(False).alias("new")).unionByName(added)
    gone = F.col("root").isNotNull() & ~F.col("new")
    return everyone.join(by_shuffle(moved), "user_key", "left").select(
        "id", F.coalesce("root", "user_key").alias("user_key"), F.when(gone, day_text).otherwise(F.col("since")).alias("since"),
        F.when(gone, F.col("user_key")).otherwise(F.col("previous_key")).alias("previous_key"), (gone | F.col("new")).alias("changed"),
    )


def identity_vertices(anchor_tags: DataFrame, log_with_ids: DataFrame) -> DataFrame:
    """``(id, tag, weight)`` per anchor ID.

    ``anchor_tags`` holds one row per event and tag, keyed by ``anchor``.  A
    tag weighs the number of the anchor's events carrying it; every ID of
    those events is also a tag of weight 0.
    """
    counted = anchor_tags.where(F.col("anchor").isNotNull()).groupBy("anchor", "tag").agg(
        F.count(F.lit(1)).alias("weight")
    )
    members = (
        log_with_ids.select("anchor", F.explode("ids").alias("tag"))
        .distinct()
        .select("anchor", "tag", F.lit(0).cast("long").alias("weight"))
    )
    merged = counted.unionByName(members).groupBy("anchor", "tag").agg(F.sum("weight").alias("weight"))
    return merged.select(F.col("anchor").alias("id"), "tag", "weight")


def anchor_tag_weights(anchor_tags: DataFrame) -> DataFrame:
    """``(anchor, tag, weight)``: events per anchor ID carrying each tag."""
    return anchor_tags.where(F.col("anchor").isNotNull()).groupBy("anchor", "tag").agg(
        F.count(F.lit(1)).alias("weight")
    )


def component_profiles(weights: DataFrame, members: DataFrame) -> DataFrame:
    """``(user_key, tag, weight)`` per component.

    ``weights`` holds ``(anchor, tag, weight)`` and ``members`` ``(id,
    user_key, key)``, where ``key`` is the value anchors join on (the ID
    itself, or its hash when IDs are linked by hash).  Event tags are summed
    per component and every member ID is a tag of weight 0.  Member rows come
    straight from the component table, so a hub anchor carries only its
    distinct event tags into the join, never the list of IDs it links.
    """
    keyed = members.select(F.col("key").alias("anchor"), "user_key").distinct()
    tagged = weights.join(keyed, "anchor", "inner").select("user_key", "tag", "weight")
    listed = members.select("user_key", F.col("id").alias("tag"), F.lit(0).cast("long").alias("weight"))
    return tagged.unionByName(listed).groupBy("user_key", "tag").agg(F.sum("weight").alias("weight"))


def _java_hashes(texts: pd.Series) -> pd.Series:
    encoded = [t.encode("utf-16-le") for t in texts]
    sizes = np.array([len(e) // 2 for e in encoded], np.int64)
    units = np.frombuffer(b"".join(encoded), "<u2").astype(np.uint32)
    powers = np.cumprod(np.append(1, np.full(sizes.max(initial=0), 31)), dtype=np.uint32)
    ends = np.cumsum(sizes)
    terms = units * powers[np.repeat(ends, sizes) - 1 - np.arange(len(units))]
    # Sums wrap around at 32 bits, as the hash does; so do their differences.
    sums = np.append(np.uint32(0), np.cumsum(terms, dtype=np.uint32))
    return pd.Series((sums[ends] - sums[ends - sizes]).view(np.int32).astype(np.int64))


def java_string_hash(col: Column) -> Column:
    """The JVM's ``String.hashCode``: sum of UTF-16 units times powers of 31, as a signed int.

    Computed for a batch of strings at once; null counts as the empty string.
    """
    return F.pandas_udf(_java_hashes, "long")(F.coalesce(col, F.lit("")))
