"""Drop lines that many documents share.

Every line is hashed to 128 bits; the text itself does not travel.  The hash
rows are range-partitioned and sorted by hash, document and position, and each
partition is streamed once.  A line on a third of all documents is no hot key:
its range is split between partitions by document, and the at most two runs
that a partition shares with its neighbours are settled afterwards from one
summary row each.

The verdicts come back as one compressed keep bitmap per document, which
:func:`apply_bitmaps` lays over the text.

Defined cases: a null text counts as empty and has one empty line; lines that
are empty once stripped are never dropped; rows equal in ``doc_id`` and text
count as one document and share their verdict; an empty table gives an empty
result.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidscope.llm.corpus import (
    KEY, KEY_SCHEMA, batch_of, new_rows, read_documents, slices, texts_as_bytes, whole_runs,
    with_key, with_new_text, with_whole_row,
)
from bidscope.session import materialise

# A line found in at least this many documents is boilerplate.
DEFAULT_MIN_DOCS = 10

_DROP, _OPEN, _FIRST = 0, 1, 2
_LINES = f"hash1 long, hash2 long, {KEY_SCHEMA}, line int"
_RUNS = f"{_LINES}, docs long, state int"


def _line_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(hash1, hash2, key1, key2, line)`` per line that is not blank."""
    schema = pa.schema([("hash1", pa.int64()), ("hash2", pa.int64()), ("key1", pa.int64()), ("key2", pa.int64()), ("line", pa.int32())])
    digest = xxhash.xxh3_128_digest
    for batch in slices(batches, "text"):
        digests, lines, counts = [], [], []
        for text in texts_as_bytes(batch.column("text")):
            found = [(i, digest(key)) for i, x in enumerate(text.lower().split(b"\n")) if (key := x.strip())]
            counts.append(len(found))
            lines += [i for i, _ in found]
            digests += [d for _, d in found]
        hashes = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        keys = [np.repeat(batch.column(k).to_numpy(), counts) for k in KEY]
        yield batch_of(schema, hashes[:, 0], hashes[:, 1], *keys, np.array(lines, np.int32))


def _judge_runs(min_docs: int, keep_first: bool):
    """Stream sorted hash rows; see :func:`duplicate_lines` for the rows it yields."""
    schema = pa.schema([("hash1", pa.int64()), ("hash2", pa.int64()), ("key1", pa.int64()), ("key2", pa.int64()), ("line", pa.int32()), ("docs", pa.int64()), ("state", pa.int32())])

    def judged(columns: list[np.ndarray], opens: bool, closes: bool) -> pa.RecordBatch:
        h1, h2, k1, k2, line = columns
        starts = np.flatnonzero(new_rows(h1, h2))
        docs = np.add.reduceat(new_rows(h1, h2, k1, k2).astype(np.int64), starts)
        sizes = np.diff(np.append(starts, len(h1)))
        shared = np.zeros(len(starts), bool)
        shared[0] |= opens
        shared[-1] |= closes
        first = np.zeros(len(h1), bool)
        first[starts] = True
        row_docs, row_shared = np.repeat(docs, sizes), np.repeat(shared, sizes)
        state = np.where(row_docs >= min_docs, _DROP, _OPEN)
        state[first & row_shared] = _FIRST
        out = row_shared | (row_docs >= min_docs)
        if keep_first:
            # Repeated rows share key and line with the first occurrence, and so its verdict.
            repeats = np.logical_and.reduce([c == np.repeat(c[starts], sizes) for c in (k1, k2, line)])
            out &= ~repeats | (first & row_shared)
        return batch_of(schema, *[c[out] for c in columns], row_docs[out], state[out])

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opens = True
        for columns, closes in whole_runs(batches, 2):
            yield judged(columns, opens, closes)
            opens = False

    return stream


def duplicate_lines(docs: DataFrame, min_docs: int = DEFAULT_MIN_DOCS, keep_first: bool = False) -> DataFrame:
    """``(key1, key2, line)`` of every line to drop.

    A line is compared after stripping ASCII white space at both ends and
    lower-casing A-Z.  It is dropped everywhere when at least ``min_docs``
    documents hold it; with ``keep_first`` its first occurrence in key order
    stays, in every row equal to that document.
    """
    lines = materialise(with_key(docs, "text").mapInArrow(_line_hashes, _LINES))
    order = ["hash1", "hash2", *KEY]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = lines.repartitionByRange(parts, *order).sortWithinPartitions(*order, "line")
    runs = materialise(ranged.mapInArrow(_judge_runs(min_docs, keep_first), _RUNS))
    # At most two shared runs a partition, each with one summary row and
    # fewer than min_docs documents of undecided rows.
    line_hash = Window.partitionBy("hash1", "hash2")
    total = F.sum("docs").over(line_hash)
    place = F.row_number().over(line_hash.orderBy(*KEY, "line"))
    shared = runs.where(F.col("state") == _FIRST).select("*", total.alias("total"), place.alias("place"))
    common = shared.where(F.col("total") >= min_docs)
    firsts = common.where(F.col("place") > 1) if keep_first else common
    opened = runs.where(F.col("state") == _OPEN).join(common.select("hash1", "hash2").distinct(), ["hash1", "hash2"])
    return (
        runs.where(F.col("state") == _DROP).select(*KEY, "line")
        .union(firsts.select(*KEY, "line"))
        .union(opened.select(*KEY, "line"))
    )


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("key1", pa.int64()), ("key2", pa.int64()), ("keep", pa.binary())])
    for batch in batches:
        packed = []
        for lines in batch.column("lines"):
            dropped = np.asarray(lines.values)
            keep = np.ones(dropped.max() // 8 * 8 + 8, bool)
            keep[dropped] = False
            packed.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.RecordBatch.from_arrays([batch.column("key1"), batch.column("key2"), pa.array(packed, pa.binary())], schema=schema)


def keep_bitmaps(docs: DataFrame, min_docs: int = DEFAULT_MIN_DOCS, keep_first: bool = False) -> DataFrame:
    """``(key1, key2, keep)``: a zlib-compressed bitmap per document that loses lines.

    Bit ``i`` (most significant first) says whether line ``i`` stays.  Lines
    beyond the end of the bitmap stay, and so do all lines of documents
    without a bitmap.
    """
    dropped = duplicate_lines(docs, min_docs, keep_first).groupBy(*KEY).agg(F.collect_set("line").alias("lines"))
    return dropped.mapInArrow(_bitmaps, f"{KEY_SCHEMA}, keep binary")


def kept_lines(text: bytes, keep: bytes | None) -> tuple[bytes, int, int]:
    """The text without its dropped lines, its number of lines, and how many were dropped."""
    lines = text.split(b"\n")
    if keep is None:
        return text, len(lines), 0
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[: len(lines)].tolist()
    bits += [1] * (len(lines) - len(bits))
    stay = [x for x, bit in zip(lines, bits) if bit]
    return b"\n".join(stay), len(lines), len(lines) - len(stay)


def drop_common_lines(docs: DataFrame, min_docs: int = DEFAULT_MIN_DOCS, keep_first: bool = False) -> DataFrame:
    """The documents without their common lines: same columns, ``n_chars`` counted anew.

    With ``keep_first`` the first occurrence of each common line stays.  Texts that lose nothing are unchanged, nulls included.
    """
    rows = with_whole_row(docs).join(keep_bitmaps(docs, min_docs, keep_first), KEY, "left")

    @F.udf("string", useArrow=True)
    def shortened(text, keep):
        return text if keep is None else kept_lines((text or "").encode(), keep)[0].decode()

    hit = F.col("keep").isNotNull()
    changed = rows.withColumn("text", F.when(hit, shortened("row.text", "keep")))
    return with_new_text(changed, hit, docs)


def line_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: lines before dropping, lines dropped, and SHA-256 of what stays.

    Common lines are those of at least 10 documents.
    """
    docs = read_documents(spark, base_dir)
    schema = pa.schema([("doc_id", pa.int64()), ("n_lines", pa.int64()), ("n_dropped", pa.int64()), ("kept_sha256", pa.string())])

    def digests(batches):
        for batch in slices(batches, "text"):
            keeps = batch.column("keep").to_pylist()
            rows = [kept_lines(t, k) for t, k in zip(texts_as_bytes(batch.column("text")), keeps)]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").cast(pa.int64()),
                pa.array([n for _, n, _ in rows], pa.int64()),
                pa.array([n for _, _, n in rows], pa.int64()),
                pa.array([hashlib.sha256(t).hexdigest() for t, _, _ in rows]),
            ], schema=schema)

    rows = with_key(docs, "doc_id", "text").join(keep_bitmaps(docs), KEY, "left")
    return rows.select("doc_id", "text", "keep").mapInArrow(digests, "doc_id long, n_lines long, n_dropped long, kept_sha256 string")
