"""Find texts that are equal but for white space, in a new batch and in what is already stored.

A stored corpus is a snapshot that never changes: its distinct texts, kept in
buckets by their SHA-256, and binary fuse filters of their digests, one for each
``FILTER_KEYS`` digests.  A new batch is grouped by digest on its own first, so a
text with very many copies is one row from then on.  Its digests meet the filters
where they were dealt by digest, so no filter is broadcast.  Only those that pass
go on to the exact buckets, where the texts themselves are compared.

The longest original of a group stays, white space included, then the one with the
smallest ``doc_id``.

Defined cases: a null text counts as empty, and all texts without a character but
white space are equal; of rows that repeat in all columns one stays; a null
``doc_id`` comes after all others; an empty snapshot or batch is allowed.  A very
long text is held in memory as a whole, a few times over.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.llm.corpus import (
    KEY, KEY_SCHEMA, bucket, new_rows, read_documents, saved_buckets, saved_table, slices, texts_as_bytes, whole_runs, with_key, with_whole_row,
)
from bidscope.llm.fuse_filter import build_filter, in_filter

SPACES = b" \t\n\x0b\x0c\r"
# Digests in one filter, on average.
FILTER_KEYS = 1 << 18


@dataclass(frozen=True)
class Snapshot:
    """A stored corpus: its rows, its distinct texts by digest, and the filters of their digests."""

    rows: DataFrame
    texts: DataFrame
    filters: DataFrame
    n_filters: int


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text column replaced by the text's digest without white space."""
    for batch in slices(batches, "text"):
        digests = [hashlib.sha256(t.translate(None, SPACES)).digest() for t in texts_as_bytes(batch.column("text"))]
        others = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in others], pa.array(digests, pa.binary())], names=[*others, "digest"])


def _compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's digest and the text itself, both without white space."""
    pack = zstandard.ZstdCompressor(1).compress
    for batch in slices(batches, "text"):
        texts = [t.translate(None, SPACES) for t in texts_as_bytes(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary()), pa.array(map(pack, texts), pa.binary())], names=["digest", "packed"])


def _text_rows(docs: DataFrame, new: bool) -> DataFrame:
    """``(doc_id, key1, key2, digest, place)`` of each row, saved; the smallest ``place`` of a group stays."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = with_key(docs, "doc_id", "text").withColumn("n_chars", F.length("text"))
    found = rows.mapInArrow(_digested, f"{KEY_SCHEMA}, doc_id {id_type}, n_chars int, digest binary")
    place = F.struct(
        (-F.col("n_chars")).alias("shortness"), F.col("doc_id").isNull().alias("nameless"), "doc_id",
        F.lit(new).alias("new"), F.monotonically_increasing_id().alias("row"),
    )
    return saved_table(found.select("doc_id", *KEY, "digest", place.alias("place")), "text-digests")


def _groups(rows: DataFrame) -> DataFrame:
    """``(digest, n, first)`` of each distinct text."""
    return rows.groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))


def _distinct_texts(docs: DataFrame) -> DataFrame:
    """``(digest, packed)``: each distinct text once, joined up within tasks before it moves."""
    packed = with_key(docs, "text").select("text").mapInArrow(_compressed, "digest binary, packed binary")
    return packed.groupBy("digest").agg(F.first("packed").alias("packed"))


def _build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (share, codes), _ in whole_runs(batches, 1):
        yield pa.RecordBatch.from_arrays([pa.array(share[:1]), pa.array([build_filter(codes)], pa.binary())], names=["share", "data"])


def _code():
    """The first 60 bits of a digest as a number."""
    return F.conv(F.substring(F.hex("digest"), 1, 15), 16, 10).cast("long")


def take_snapshot(docs: DataFrame) -> Snapshot:
    """Store a corpus for comparison with later batches."""
    rows = _text_rows(docs, new=False)
    texts = saved_buckets(_distinct_texts(docs), "digest", "stored_texts")
    n_filters = 1 + texts.count() // FILTER_KEYS
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    codes = texts.select((F.crc32("digest") % n_filters).alias("share"), _code().alias("code"))
    dealt = codes.repartition(parts, "share").sortWithinPartitions("share")
    return Snapshot(rows, texts, saved_table(dealt.mapInArrow(_build_filters, "share long, data binary"), "digest-filters"), n_filters)


def _screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests that pass the filter of their share; the filter comes before them."""
    share, built = None, None
    for batch in batches:
        shares, codes = (batch.column(c).to_numpy() for c in ("share", "code"))
        starts = np.flatnonzero(new_rows(shares)).tolist()
        for a, b in zip(starts, [*starts[1:], batch.num_rows]):
            if shares[a] != share:
                share, built = shares[a], None
            if codes[a] < 0:
                built = batch.column("data")[a].as_py()
                a += 1
            if built is not None and a < b:
                passed = pa.array(np.flatnonzero(in_filter(codes[a:b], built)) + a)
                yield pa.RecordBatch.from_arrays([batch.column("data").take(passed)], names=["digest"])


def possibly_stored(digests: DataFrame, snapshot: Snapshot) -> DataFrame:
    """The ``digest`` rows that the snapshot's filters let pass: all that it holds and one in 256 of the others."""
    parts = int(digests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked = digests.select((F.crc32("digest") % snapshot.n_filters).alias("share"), _code().alias("code"), F.col("digest").alias("data"))
    filters = snapshot.filters.select("share", F.lit(-1).cast("long").alias("code"), "data")
    met = filters.unionByName(asked).repartition(parts, "share").sortWithinPartitions("share", "code")
    return met.mapInArrow(_screen, "digest binary")


def _same_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        old, new = batch.column("packed"), batch.column("new_packed")
        same = [a.as_py() == b.as_py() or unpack(a.as_py()) == unpack(b.as_py()) for a, b in zip(old, new)]
        yield pa.RecordBatch.from_arrays([batch.column("digest").filter(pa.array(same, pa.bool_()))], names=["digest"])


def compare_batch(docs: DataFrame, snapshot: Snapshot) -> DataFrame:
    """``(doc_id, key1, key2, digest, new, keep_id, group_size, kept)`` of all rows, stored and new."""
    rows = _text_rows(docs, new=True)
    old, new = _groups(snapshot.rows), _groups(rows)
    passed = possibly_stored(new.select("digest"), snapshot)
    candidates = _distinct_texts(docs).withColumnRenamed("packed", "new_packed").join(passed, "digest", "left_semi")
    shared = snapshot.texts.join(candidates, "digest").mapInArrow(_same_bytes, "digest binary")
    both = old.unionByName(new).join(shared, "digest", "left_semi")
    merged = both.groupBy("digest").agg(F.sum("n").alias("all_n"), F.min("first").alias("all_first"))
    groups = old.withColumn("new", F.lit(False)).unionByName(new.withColumn("new", F.lit(True))).join(merged, "digest", "left")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Dealt out again so that adaptive execution can split the rows of a very frequent text.
    dealt = groups.select("digest", "new", F.coalesce("all_n", "n").alias("n"), F.coalesce("all_first", "first").alias("first")).repartition(parts)
    every = snapshot.rows.unionByName(rows).withColumn("new", F.col("place.new"))
    return every.join(dealt, ["digest", "new"]).select(
        "doc_id", *KEY, "digest", "new", F.col("first.doc_id").alias("keep_id"), F.col("n").alias("group_size"),
        (F.col("place") == F.col("first")).alias("kept"),
    )


def kept_documents(docs: DataFrame, compared: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with their own columns; of rows equal in ``doc_id`` and text, one."""
    kept = compared.where("kept").select(*KEY)
    return with_whole_row(docs).join(kept, KEY, "left_semi").dropDuplicates(KEY).select("row.*")


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document with the copy of its text that stays; half of the documents are stored, the others arrive."""
    docs = read_documents(spark, base_dir)
    stored = bucket(0, 2, "doc_id")
    compared = compare_batch(docs.where(~stored), take_snapshot(docs.where(stored)))
    return compared.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
