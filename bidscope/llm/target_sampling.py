"""Draw the documents of a corpus that look most like a target set.

Every run of one to ``longest`` words is a feature, known by the bucket of its
CRC-32.  A bucket's gain is the logarithm of its share among the target's
features over its share among the corpus's, and a document's weight is the sum
of the gains of its features.  Gumbel noise made from the document's ID turns
the highest scores into a weighted draw without replacement, which comes out the
same on every run.

A task joins the texts of a batch with a separator that no text can hold, so a
single pass of one pattern finds the words of all of them.  The separators'
places among the words say which document a word belongs to, and which runs of
words would reach from one document into the next.

Only one number per bucket reaches the driver.  Ranks come from a range
partitioning by score, so no task sorts the whole corpus.

Defined cases: a null or empty text, or one without words, weighs 0 and is never
drawn while ``min_words`` is above 0; repeated rows are drawn one by one; a null
``doc_id`` draws its noise as an empty one; an empty target gives every feature
the gain of one that the target lacks; an empty table gives an empty result.  A
very long text is held in memory with its words, about 20 times its own size.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidscope.llm.corpus import KEY, KEY_SCHEMA, read_documents, saved_table, slices, texts_as_bytes, with_key, with_whole_row
from bidscope.sources.tables import read_table

BUCKETS = 10_000
LONGEST_RUN = 1
PERCENT = 10
MIN_WORDS = 20
SEED = 2024

# A byte that UTF-8 never uses.
_END = b"\xff"
# Runs of 0-9, a-z and all characters beyond ASCII, or the separator.
_WORDS = re.compile(rb"[0-9a-z\x80-\xf7]+|\xff")


def hashed_features(texts: list[bytes], longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket and the text number of every feature, and the number of words of each text."""
    words = _WORDS.findall(_END.join([*texts, b""]).lower())
    ends = np.flatnonzero(np.fromiter(map(_END.__eq__, words), bool, len(words)))
    places = np.arange(len(words))
    owner = np.searchsorted(ends, places)
    left = ends[owner] - places
    hashes = np.fromiter(map(zlib.crc32, words), np.int64, len(words))
    found = [(hashes[left > 0], owner[left > 0])]
    for n in range(2, longest + 1):
        # A CRC goes on from that of the words before.
        spaced = map(zlib.crc32, repeat(b" "), hashes[:-1].tolist())
        hashes = np.fromiter(map(zlib.crc32, words[n - 1 :], spaced), np.int64, max(len(words) - n + 1, 0))
        whole = left[: len(hashes)] >= n
        found.append((hashes[whole], owner[: len(hashes)][whole]))
    hashed, of = (np.concatenate(c) for c in zip(*found))
    return hashed % buckets, of, np.diff(ends, prepend=-1) - 1


def feature_counts(texts: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall in each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in slices(batches, "text", 1 << 20):
            totals += np.bincount(hashed_features(list(texts_as_bytes(batch.column("text"))), longest, buckets)[0], minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": totals[used]})

    rows = with_key(texts.select(F.lit(None).alias("doc_id"), "text"), "text").select("text")
    counted = rows.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(buckets, np.int64)
    out[[r.bucket for r in counted]] = [r.n for r in counted]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's smoothed share in the target over that in the corpus."""
    all_corpus, all_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    shares = [(t + 1) * all_corpus / ((s + 1) * all_target) for s, t in zip(corpus.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(x)) for x in shares], np.int64)


def _weighed(gains: np.ndarray, longest: int):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            found, owner, n_words = hashed_features(list(texts_as_bytes(batch.column("text"))), longest, len(gains))
            counts = np.bincount(owner, minlength=batch.num_rows)
            # Whole numbers far below 2^53, so their sums as doubles are exact.
            weights = np.bincount(owner, gains[found], batch.num_rows).astype(np.int64)
            names = ["doc_id", *KEY]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in names], pa.array(n_words), pa.array(counts), pa.array(weights)],
                names=[*names, "n_words", "n_features", "weight"],
            )

    return weigh


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variate made from the ID's SHA-256."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    drawn = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296)))


def rank_documents(
    docs: DataFrame, target: DataFrame, percent: int = PERCENT, longest: int = LONGEST_RUN,
    buckets: int = BUCKETS, min_words: int = MIN_WORDS, seed: int = SEED,
) -> DataFrame:
    """``(doc_id, key1, key2, n_words, n_features, weight, score, rank)`` of every document.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred
    are drawn; their ``rank`` counts from 1 by falling score, equal scores by
    ``doc_id``.  It is null for all others.
    """
    spark = docs.sparkSession
    gains = bucket_gains(feature_counts(docs, longest, buckets), feature_counts(target, longest, buckets))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, {KEY_SCHEMA}, n_words long, n_features long, weight long"
    weighed = with_key(docs, "doc_id", "text").mapInArrow(_weighed(gains, longest), schema)
    scored = saved_table(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)), "target-scores")

    able = F.col("n_words") >= min_words
    order = [F.desc("score"), F.asc("doc_id"), *KEY]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = scored.where(able).repartitionByRange(parts, *order).sortWithinPartitions(*order)
    # The generated ID counts the rows of a partition in its low 33 bits.
    placed = saved_table(sorted_rows.withColumn("place", F.monotonically_increasing_id()), "target-order")
    part = F.shiftright("place", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    # One row per partition, so one task can add them up.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), F.sum("n").over(Window.partitionBy()).alias("able"))
    ranks = placed.withColumn("part", part).join(F.broadcast(starts), "part")
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    drawn = ranks.select(*scored.columns, F.when(rank <= F.floor(F.col("able") * percent / 100), rank).alias("rank"))
    return drawn.unionByName(scored.where(~able).withColumn("rank", F.lit(None).cast("long")))


def drawn_documents(docs: DataFrame, ranked: DataFrame) -> DataFrame:
    """The rows of ``docs`` that were drawn, with their own columns."""
    chosen = ranked.where(F.col("rank").isNotNull()).select(*KEY)
    return with_whole_row(docs).join(chosen, KEY, "left_semi").select("row.*")


def benchmark_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of all documents by their likeness to the benchmark, and the rank of the tenth that is drawn."""
    ranked = rank_documents(read_documents(spark, base_dir), read_table(spark, base_dir, "benchmark"))
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")
