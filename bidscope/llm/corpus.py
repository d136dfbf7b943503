"""Shared pieces of the corpus jobs: reading documents, row keys, saved tables, Arrow columns.

A document row is known by two 64-bit hashes of its ``doc_id`` and text
(:func:`with_key`).  The key is never null, so null and repeated IDs need no
special case: rows equal in both columns share a key and every verdict.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.session import scratch_path
from bidscope.sources.tables import read_table

KEY = ["key1", "key2"]
KEY_SCHEMA = "key1 long, key2 long"


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return read_table(spark, base_dir, "documents")


def text_or_empty() -> Column:
    """The text column, null read as the empty text."""
    return F.coalesce(F.col("text"), F.lit(""))


def with_key(docs: DataFrame, *columns: str) -> DataFrame:
    """``key1, key2`` and the named columns; ``text`` comes without nulls."""
    return docs.select(
        F.xxhash64("doc_id", "text").alias("key1"),
        F.xxhash64(F.lit(1), "text", "doc_id").alias("key2"),
        *[text_or_empty().alias(c) if c == "text" else F.col(c) for c in columns],
    )


def with_whole_row(docs: DataFrame) -> DataFrame:
    """``key1, key2, row``: the row's own columns are kept in a struct, so no name can clash."""
    return docs.select(
        F.xxhash64("doc_id", "text").alias("key1"),
        F.xxhash64(F.lit(1), "text", "doc_id").alias("key2"),
        F.struct("*").alias("row"),
    )


def with_new_text(rows: DataFrame, hit: Column, docs: DataFrame) -> DataFrame:
    """The documents in ``row``, with the columns of ``docs``: where ``hit``, ``text`` replaces theirs and ``n_chars`` is counted anew."""
    new = {"text": F.col("text"), "n_chars": F.length("text")}
    return rows.select(*[
        F.when(hit, new[c]).otherwise(F.col("row")[c]).cast(docs.schema[c].dataType).alias(c) if c in new else F.col("row")[c].alias(c)
        for c in docs.columns
    ])


def saved_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once and written as compressed Parquet in the shared folder."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved_buckets(df: DataFrame, by: str, name: str) -> DataFrame:
    """Like :func:`saved_table`, stored by a hash of column ``by``: joins on it leave these rows in place.

    Buckets need a catalog entry while the table is opened; it is an external
    one, so dropping it leaves the files.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    table = path.rsplit("/", 1)[-1].replace("-", "_")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(parts, by).option("path", path).option("compression", "zstd").saveAsTable(table)
    opened = spark.table(table)
    opened.schema
    spark.sql(f"DROP TABLE {table}")
    return opened


def bucket(share: int, parts: int, *columns: str) -> Column:
    """True for rows whose CRC-32 of the columns' text leaves ``share`` when divided by ``parts``."""
    return F.crc32(F.concat_ws("\x00", *[F.col(c).cast("string") for c in columns])) % parts == share


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its ``n + 1`` offsets into them, without copying."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data or b"", np.uint8), ends


def texts_as_bytes(column: pa.Array) -> Iterator[bytes]:
    """Each text of a string column as UTF-8 bytes."""
    data, ends = text_buffers(column)
    view = memoryview(data)
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
        yield bytes(view[a:b])


def batch_of(schema: pa.Schema, *arrays) -> pa.RecordBatch:
    """A record batch of plain arrays in the order of ``schema``."""
    return pa.RecordBatch.from_arrays([pa.array(a, f.type) for a, f in zip(arrays, schema)], schema=schema)


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``max_bytes`` of text at most, so that long texts bound no memory but their own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, ends = text_buffers(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + max_bytes, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def new_rows(*columns: np.ndarray) -> np.ndarray:
    """True where a row differs from the one before it in any column."""
    new = np.ones(len(columns[0]), bool)
    if len(new):
        new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def whole_runs(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[tuple[list[np.ndarray], bool]]:
    """Regroup sorted batches so that rows equal in the first ``n_keys`` columns stay together.

    Yields the columns as arrays, and whether they are the partition's last.
    """
    held: list[list[np.ndarray]] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        now = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        last = int(np.flatnonzero(new_rows(*now[:n_keys]))[-1])
        if not (held and all(held[-1][i][-1] == now[i][last] for i in range(n_keys))):
            done = [np.concatenate(x) for x in zip(*held, [c[:last] for c in now])]
            if len(done[0]):
                yield done, False
            held = []
        held.append([c[last:] for c in now])
    if held:
        yield [np.concatenate(x) for x in zip(*held)], True
