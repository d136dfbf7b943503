"""Find benchmark passages in documents, tolerating substituted words.

Texts are compared as lower-case words without punctuation.  Fixed masks pick
six of eight or nine neighbouring words and ignore the others; equal hashes of
the picked words in a document and a benchmark item give a candidate alignment.
The two masks together meet every 13-word overlap with up to two substituted
words.  Each alignment is then checked word by word: an item has leaked where
at least 11 of 13 consecutive words agree.  Shorter items must agree as a whole,
with one other word from seven words on.

Items of fewer than ten words have masks of their own, which documents are
only searched for when the benchmark holds such items: the whole item below
seven words, else three masks that each leave out another third.

Everything runs on built-in functions.  The benchmark's hashes are saved and
counted, and so are the candidates that they find.  Up to ``BROADCAST_ROWS`` of them
go to the documents, which then stay where they are; more are joined by shuffling.

Defined cases: null texts and texts without words neither leak nor match; an
item of one word leaks wherever that word stands; repeated documents and items
each count; null IDs are carried along; empty tables give no leaks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.llm.corpus import KEY, read_documents, saved_table, with_key, with_whole_row
from bidscope.sources.tables import read_table

# Word offsets that each mask compares.
MASKS = ((0, 1, 2, 4, 6, 7), (0, 1, 3, 6, 7, 8))
# Items of fewer words have masks of their own.
SHORT = 10
# Words of an overlap, and how many of them must agree.
WINDOW, AGREEING = 13, 11
# Rows of a few numbers that are broadcast at most, some 50 MB.
BROADCAST_ROWS = 500_000


def plain_words(text: Column) -> Column:
    """Lower-case words of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def short_masks(size: int) -> list[tuple[int, ...]]:
    """Masks for items of ``size`` words; one of them avoids any word that may differ."""
    if size * AGREEING > (size - 1) * WINDOW:
        return [tuple(range(size))]
    thirds = [[i for i in range(size) if 3 * i // size != left_out] for left_out in range(3)]
    return [tuple(i - third[0] for i in third) for third in thirds]


def _masked_hashes(words: Column, mask: tuple[int, ...]) -> Column:
    starts = F.sequence(F.lit(0), F.size(words) - 1 - mask[-1])
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + o) for o in mask], F.lit(sum(1 << o for o in mask))))
    return F.when(F.size(words) > mask[-1], hashes).otherwise(F.array().cast("array<bigint>"))


def seed_hashes(rows: DataFrame, masks: Sequence[tuple[int, ...]], *keep: str) -> DataFrame:
    """``(keep..., hash, start)`` for every mask at every place of ``words``."""
    hashes = F.concat(*[_masked_hashes(F.col("words"), m) for m in masks])
    placed = rows.select(*keep, F.size("words").alias("n_words"), F.posexplode(hashes).alias("at", "hash"))
    start, before = F.col("at"), F.lit(0)
    for mask in masks[:-1]:
        before = before + F.greatest(F.col("n_words") - mask[-1], F.lit(0))
        start = F.when(F.col("at") < before, start).otherwise(F.col("at") - before)
    return placed.select(*keep, "hash", start.alias("start"))


def _small(side: DataFrame, rows: int) -> DataFrame:
    """``side`` with a broadcast hint if it has few ``rows``."""
    return F.broadcast(side) if rows <= BROADCAST_ROWS else side


def _agreement() -> Column:
    """The most agreeing words in any window of an item and the document's words beside it."""
    same = F.transform("item_words", lambda w, j: F.coalesce((F.get("near", j) == w).cast("int"), F.lit(0)))
    starts = F.sequence(F.lit(1), F.size("item_words") - F.col("window") + 1)
    sums = F.transform(starts, lambda s: F.aggregate(F.slice(same, s, F.col("window")), F.lit(0), lambda a, x: a + x))
    return F.array_max(sums)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(key1, key2, doc_id, item_id, start_word, agreeing_words)`` per document and leaked item.

    ``start_word`` is where the item's first word falls in the document, which
    is negative when the passage begins inside the item.
    """
    items = benchmark.where(F.col("text").isNotNull()).select("item_id", plain_words(F.col("text")).alias("item_words"))
    items = items.distinct().withColumn("item", F.xxhash64("item_id", "item_words"))
    size = F.size("item_words")
    sizes = [r.size for r in items.where(size.between(1, SHORT - 1)).select(size.alias("size")).distinct().collect()]
    masks = {n: short_masks(n) for n in sorted(sizes)}
    spelled = items.withColumns({"words": F.col("item_words"), "item_size": size})
    seeds = reduce(
        DataFrame.unionByName,
        [seed_hashes(spelled.where(size == n), m, "item", "item_size") for n, m in masks.items()],
        seed_hashes(spelled.where(size >= SHORT), MASKS, "item", "item_size"),
    ).withColumnRenamed("start", "item_start")
    searched = list(dict.fromkeys([*MASKS, *[m for short in masks.values() for m in short]]))
    words = with_key(docs, "doc_id", "text").select(*KEY, "doc_id", plain_words(F.col("text")).alias("words"))
    seeds = saved_table(seeds, "benchmark-seeds")
    met = seed_hashes(words, searched, *KEY).join(_small(seeds, seeds.count()), "hash")
    shifts = met.select(*KEY, "item", "item_size", (F.col("start") - F.col("item_start")).alias("shift")).distinct()
    hits = saved_table(shifts, "benchmark-hits")
    # Three numbers for each hit; the words beside it are cut out where the text is.
    listed = hits.groupBy(*KEY).agg(F.collect_list(F.struct("item", "item_size", "shift")).alias("hits"))
    found = words.join(_small(listed, hits.count()), KEY)
    beside = lambda h: F.transform(F.sequence(F.lit(0), h["item_size"] - 1), lambda j: F.get("words", j + h["shift"]))
    cut = F.transform("hits", lambda h: F.struct(h["item"].alias("item"), h["shift"].alias("shift"), beside(h).alias("near")))
    laid = found.select(*KEY, "doc_id", F.inline(cut)).join(items, "item")
    window = F.least(F.size("item_words"), F.lit(WINDOW))
    judged = laid.withColumn("window", window).withColumn("agreeing", _agreement())
    leaked = judged.where(F.col("agreeing") * WINDOW >= F.col("window") * AGREEING)
    best = F.max(F.struct("agreeing", (-F.col("shift")).alias("back"))).alias("best")
    return leaked.groupBy(*KEY, "doc_id", "item_id").agg(best).select(
        *KEY, "doc_id", "item_id", (-F.col("best.back")).alias("start_word"), F.col("best.agreeing").alias("agreeing_words")
    )


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no passage of the benchmark, columns unchanged."""
    leaked = benchmark_leaks(docs, benchmark).select(*KEY).distinct()
    return with_whole_row(docs).join(leaked, KEY, "left_anti").select("row.*")


def leaked_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document and benchmark item of which it holds a passage."""
    leaks = benchmark_leaks(read_documents(spark, base_dir), read_table(spark, base_dir, "benchmark"))
    return leaks.drop(*KEY)
