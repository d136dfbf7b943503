"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Fingerprints at most three bits apart are found without comparing all pairs.
Each of the 32 two-bit segments of a fingerprint is mapped to its number of
set bits.  The Manhattan distance of two such vectors never exceeds the number
of differing bits, so two fingerprints within three bits are within distance
one in the upper or in the lower half of the vector.  Each half is a grid cell,
and a fingerprint also visits the cells one step up from its own; what meets in
a cell is verified on the exact bits.

Only distinct fingerprints are compared, so copies cost nothing.  A crowded
cell is cut into blocks that meet pairwise in tasks of their own, and each task
returns links that connect its fingerprints, not every pair of them.

Defined cases: null and empty texts, and texts without words, have fingerprint
zero and are linked like any other; a text of fewer words than a shingle is one
shingle; repeated rows share a component; a null ``doc_id`` never names a
component while another member has an ID; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidscope.llm.corpus import (
    KEY, KEY_SCHEMA, batch_of, new_rows, read_documents, slices, texts_as_bytes, whole_runs,
    with_key, with_whole_row,
)
from bidscope.operators.identity import connected_components
from bidscope.session import by_shuffle, materialise

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
# Fingerprints of one grid cell compared in one task.
CELL_BLOCK = 2048

_LOW_BITS = 0x55555555
_HALF_SEGMENTS = 16


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per document the 64 bits that more than half of its hashes set, as one integer."""
    step = 1 << 17
    sums = np.zeros((len(counts), 64), np.int64)
    owner = np.repeat(np.arange(len(counts)), counts)
    for a in range(0, len(hashes), step):
        bits = np.unpackbits(hashes[a : a + step].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        docs = owner[a : a + step]
        first = np.flatnonzero(new_rows(docs))
        sums[docs[first]] += np.add.reduceat(bits, first, axis=0, dtype=np.int32)
    return np.packbits(2 * sums > counts[:, None], axis=1).view(">i8").ravel().astype(np.int64)


def shingle_hashes(text: bytes, size: int) -> list[int]:
    """XXH64 of each run of ``size`` words, A-Z lower-cased and joined by single spaces."""
    words = text.lower().split()
    if not words:
        return []
    joined = b" ".join(words)
    ends = (np.cumsum(np.fromiter(map(len, words), np.int64, len(words))) + np.arange(len(words))).tolist()
    starts = [0, *[e + 1 for e in ends[:-1]]]
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[min(size, len(ends)) - 1 :])]


def _fingerprints(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 4 << 20):
            parts = [shingle_hashes(t, size) for t in texts_as_bytes(batch.column("text"))]
            counts = np.array([len(p) for p in parts], np.int64)
            hashes = np.array([h for p in parts for h in p], np.uint64)
            known = [batch.column(c) for c in (*KEY, "doc_id")]
            yield pa.RecordBatch.from_arrays([*known, pa.array(_majority_bits(hashes, counts))], names=[*KEY, "doc_id", "fp"])

    return run


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(key1, key2, doc_id, fp)``: the SimHash of every document as a 64-bit integer."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return with_key(docs, "doc_id", "text").mapInArrow(_fingerprints(shingle_words), f"{KEY_SCHEMA}, doc_id {id_type}, fp long")


def _cells(half: Column, side: int) -> list[Column]:
    """The grid cells of one half of a fingerprint: its own one, and those one step up."""
    segments = half - F.shiftright(half, 1).bitwiseAND(F.lit(_LOW_BITS))
    own = segments + F.lit(side << 32)
    found = [F.struct(own.alias("cell"), F.lit(True).alias("home"))]
    for i in range(_HALF_SEGMENTS):
        room = F.shiftright(segments, 2 * i).bitwiseAND(F.lit(3)) < 2
        up = F.when(room, own + F.lit(1 << (2 * i)))
        found.append(F.struct(up.alias("cell"), F.lit(False).alias("home")))
    return found


def _links(max_bits: int):
    schema = pa.schema([("src", pa.int64()), ("dst", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (cell, a, b, fp, home), _ in whole_runs(batches, 3):
            group = np.cumsum(new_rows(cell, a, b))
            parent = np.arange(len(fp))
            at, step = np.flatnonzero(group[1:] == group[:-1]), 1
            while len(at):
                to = at + step
                near = (np.bitwise_count((fp[at] ^ fp[to]).view(np.uint64)) <= max_bits) & (home[at] | home[to])
                near &= parent[at] != parent[to]
                if near.any():
                    x, y = at[near], to[near]
                    yield batch_of(schema, fp[x], fp[y])
                    low, high = np.minimum(parent[x], parent[y]), np.maximum(parent[x], parent[y])
                    np.minimum.at(parent, high, low)
                    while (parent[parent] != parent).any():
                        parent = parent[parent]
                step += 1
                at = at[at + step < len(fp)]
                at = at[group[at] == group[at + step]]

    return run


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS, block: int = CELL_BLOCK) -> DataFrame:
    """``(src, dst)``: links between distinct ``fp`` values at most ``max_bits`` (up to 3) apart.

    The links connect exactly the fingerprints that all such pairs would
    connect; pairs already connected within a task are left out.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the grid finds fingerprints at most 3 bits apart")
    upper, lower = F.shiftrightunsigned("fp", 32), F.col("fp").bitwiseAND(F.lit(0xFFFFFFFF))
    met_in = F.array(*_cells(upper, 0), *_cells(lower, 1))
    cells = distinct.select("fp", F.explode(met_in).alias("c")).select("c.cell", "c.home", "fp").where("cell is not null")
    crowds = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("home").alias("used"))
    met = cells.join(by_shuffle(crowds.where((F.col("n") > 1) & F.col("used"))), "cell")
    blocks = F.ceil(F.col("n") / block).cast("int")
    own = F.pmod(F.xxhash64("fp"), blocks).cast("int")
    dealt = met.select("cell", "fp", "home", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    pairs = dealt.select("cell", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "fp", "home")
    parts = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = pairs.repartition(parts, "cell", "a", "b").sortWithinPartitions("cell", "a", "b")
    return grouped.mapInArrow(_links(max_bits), "src long, dst long")


def with_components(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Add ``root`` to rows with an ``fp``: equal for all fingerprints linked directly or in steps."""
    links = fingerprint_links(prints.select("fp").distinct(), max_bits)
    # Dealt out again so that adaptive execution can split the rows of a hot fingerprint.
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    roots = connected_components(links).withColumnRenamed("id", "fp").repartition(parts)
    return prints.join(by_shuffle(roots), "fp", "left").withColumn("root", F.coalesce("root", "fp"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents with one of each near-duplicate group: the one with the smallest ``doc_id``."""
    prints = materialise(fingerprints(docs, shingle_words))
    member = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *KEY)
    chosen = with_components(prints, max_bits).groupBy("root").agg(F.min(member).alias("m")).select("m.key1", "m.key2")
    rows = with_whole_row(docs).join(by_shuffle(chosen), KEY)
    copy = F.row_number().over(Window.partitionBy(*KEY).orderBy(*KEY))
    return rows.withColumn("copy", copy).where(F.col("copy") == 1).select("row.*")


def document_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its fingerprint as 16 hexadecimal digits and the smallest ``doc_id`` of its group.

    Fingerprints are taken over three-word shingles and linked at three or
    fewer differing bits.
    """
    grouped = with_components(materialise(fingerprints(read_documents(spark, base_dir))))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    smallest = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id")).repartition(parts)
    return grouped.join(by_shuffle(smallest), "root").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
