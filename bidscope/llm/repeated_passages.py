"""Remove passages of 400 bytes and more that occur elsewhere in the corpus.

The corpus is parsed in the way of prefix-free parsing.  A rolling hash marks
trigger positions: of every 400-byte window the place where the hash of the
next ``ANCHOR`` bytes is smallest.  Neighbouring windows with the same trigger
form a phrase, the text that they cover.  Phrases overlap, so that equal
windows always lie in phrases with equal triggers.

* The *parse* lists the phrases of each document as hashes only.  A phrase that
  occurs twice repeats all its windows.
* The *dictionary* holds each distinct phrase once.  Only phrases that share a
  trigger with a different phrase are spelled out, and a suffix array orders
  their texts.  Neighbours that agree in 400 bytes are repeats.

No passage reaches beyond its phrase.  The order of the corpus, as far as 400
bytes settle it, is therefore that of the dictionary, each suffix standing for
all places that the parse lists for its phrase; the parse itself needs no
sorting by what follows a phrase.  Phrases with different triggers have no
window in common, so each trigger's suffixes are sorted apart from the others.

Most text needs no more than its parse, some 40 bytes in 180.  A trigger shared
by very many phrases would be too much for one task; their windows are counted
by hash instead, spread over all tasks.

Defined cases: null and empty texts, and those shorter than a passage, lose
nothing; repeated documents lose everything that is long enough; overlapping
repeats within one text count; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.llm.corpus import (
    KEY, KEY_SCHEMA, batch_of, new_rows, read_documents, saved_table, slices, text_buffers, whole_runs, with_key,
)

PASSAGE = 400
ANCHOR = 40
# Window starts handled at once; longer texts are parsed in overlapping parts.
CHUNK = 1 << 20
# Distinct phrases of one trigger that one suffix array holds, and the bytes from which on it takes no further trigger.
PHRASES_PER_TRIGGER = 4_000
SORTED_BYTES = 1 << 20

# Odd multipliers of 64-bit hashes; the first is 5 modulo 8, so its powers repeat as late as possible.
_BASE = 0x5851F42D4C957F2D
_MIX = 0x9E3779B97F4A7C15


class RollingHash:
    """Hashes of any part of a byte string from one pass over it."""

    def __init__(self, longest: int = CHUNK + PASSAGE):
        with np.errstate(over="ignore"):
            order = np.arange(1, 257, dtype=np.uint64) * np.uint64(_MIX)
            self.letters = (order ^ (order >> np.uint64(29))) * np.uint64(_BASE)
            self.powers = np.full(longest + 1, _BASE, np.uint64)
            self.powers[0] = 1
            np.cumprod(self.powers, out=self.powers)
            self.inverse = np.full(longest + 1, pow(_BASE, -1, 1 << 64), np.uint64)
            self.inverse[0] = 1
            np.cumprod(self.inverse, out=self.inverse)

    def sums(self, raw: np.ndarray) -> np.ndarray:
        out = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(self.letters[raw] * self.powers[: len(raw)], out=out[1:])
        return out

    def between(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        found = (sums[end] - sums[start]) * self.inverse[start]
        return (found ^ (found >> np.uint64(31))) * np.uint64(_MIX)

    def windows(self, sums: np.ndarray, size: int) -> np.ndarray:
        found = (sums[size:] - sums[:-size]) * self.inverse[: len(sums) - size]
        return (found ^ (found >> np.uint64(31))) * np.uint64(_MIX)


def _triggers(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each start, the first place of the smallest hash among the next ``width``."""
    n = len(hashes)
    keyed = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(n, dtype=np.uint64)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = keyed
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()[width - 1 : n]
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[: n - width + 1]
    return (np.minimum(ahead, behind) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def parse(raw: np.ndarray, rolling: RollingHash) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Trigger hash, phrase hash, first and last window start of each phrase of a text."""
    for at in range(0, len(raw) - PASSAGE + 1, CHUNK):
        part = raw[at : at + CHUNK + PASSAGE - 1]
        sums = rolling.sums(part)
        anchors = rolling.windows(sums, ANCHOR)
        trigger = _triggers(anchors, PASSAGE - ANCHOR + 1)
        first = np.flatnonzero(new_rows(trigger))
        last = np.append(first[1:], len(trigger)) - 1
        phrase = rolling.between(sums, first, last + PASSAGE) + (last - first).astype(np.uint64)
        yield anchors[trigger[first]], phrase, first + at, last + at


def _parse_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(c, pa.int64()) for c in ("trigger", "phrase", *KEY, "first", "last")])
    rolling = RollingHash()
    for batch in slices(batches, "text", 2 << 20):
        data, ends = text_buffers(batch.column("text"))
        keys = [batch.column(k).to_numpy() for k in KEY]
        found = []
        for i in np.flatnonzero(np.diff(ends) >= PASSAGE):
            for trigger, phrase, first, last in parse(data[ends[i] : ends[i + 1]], rolling):
                same = [np.full(len(first), k[i]) for k in keys]
                found.append((trigger.view(np.int64), phrase.view(np.int64), *same, first, last))
        if found:
            yield batch_of(schema, *[np.concatenate(c) for c in zip(*found)])


def _listed_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[dict, np.ndarray]]]:
    """The listed phrases of some documents, each with its place and its bytes."""
    for batch in slices(batches, "text", 2 << 20):
        data, ends = text_buffers(batch.column("text"))
        found = []
        for i, phrases in enumerate(batch.column("phrases").to_pylist()):
            raw = data[ends[i] : ends[i + 1]]
            keys = {k: batch.column(k)[i].as_py() for k in KEY}
            found += [(p | keys, raw[p["first"] : p["last"] + PASSAGE]) for p in phrases]
        if found:
            yield found


def _spell_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["trigger", *KEY, "first", "alone"]
    for found in _listed_phrases(batches):
        numbers = [pa.array([int(p[c]) for p, _ in found], pa.int64()) for c in names]
        yield pa.RecordBatch.from_arrays([*numbers, pa.array([t.tobytes() for _, t in found], pa.binary())], names=[*names, "phrase_text"])


def _hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(c, pa.int64()) for c in ("window", *KEY, "first", "alone")])
    rolling = RollingHash()
    for found in _listed_phrases(batches):
        for at in range(0, len(found), 1000):
            phrases, texts = zip(*found[at : at + 1000])
            windows = [rolling.windows(rolling.sums(t), PASSAGE).view(np.int64) for t in texts]
            sizes = [len(w) for w in windows]
            key1, key2, alone = (np.repeat([int(p[c]) for p in phrases], sizes) for c in (*KEY, "alone"))
            yield batch_of(schema, np.concatenate(windows), key1, key2, np.concatenate([p["first"] + np.arange(n) for p, n in zip(phrases, sizes)]), alone)


def _ranks(keys: np.ndarray) -> np.ndarray:
    """The place of each key among the distinct keys in order."""
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.uint64)
    ranks[order] = np.cumsum(new_rows(keys[order]))
    return ranks


def suffix_array(text: np.ndarray, starts: np.ndarray, depth: int = PASSAGE) -> tuple[np.ndarray, np.ndarray]:
    """The order of the suffixes at ``starts`` by their first ``depth`` bytes, and where each differs from the one before it.

    Ranks by a number of bytes, put side by side, give those by several times as
    many: as many ranks as fit into 64 bits, so that few sorts are needed.
    ``depth`` is 8 or more, and no start is closer than that to the end.
    """
    keys = text.astype(np.uint64)
    for size in (1, 2, 4):
        keys = keys[:-size] << np.uint64(8 * size) | keys[size:]
    known = 8
    while known < depth:
        ranks = _ranks(keys)
        bits = int(ranks.max()).bit_length()
        reach = min(known * (64 // bits), depth)
        ends, keys = len(ranks) - (reach - known), np.uint64(0)
        for at in [*range(0, reach - known, known), reach - known]:
            keys = keys << np.uint64(bits) | ranks[at : at + ends]
        known = reach
    order = np.argsort(keys[starts])
    return order, new_rows(keys[starts[order]])


def _equal_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of window starts that occur in more than one place, of phrases that occur once."""
    schema = pa.schema([(c, pa.int64()) for c in (*KEY, "first", "last")])
    for columns, _ in whole_runs(batches, 1):
        sizes = np.fromiter(map(len, columns[-1]), np.int64, len(columns[-1]))
        # Suffix arrays of about SORTED_BYTES that hold whole triggers.
        opens = np.flatnonzero(new_rows(columns[0]))
        opens = opens[new_rows((np.cumsum(sizes) - sizes)[opens] // SORTED_BYTES)]
        for a, b in zip(opens, [*opens[1:], len(sizes)]):
            _, key1, key2, first, alone, texts = (c[a:b] for c in columns)
            windows = sizes[a:b] - PASSAGE + 1
            phrase = np.repeat(np.arange(b - a), windows)
            inner = np.arange(len(phrase)) - np.repeat(np.cumsum(windows) - windows, windows)
            starts = inner + (np.cumsum(sizes[a:b]) - sizes[a:b])[phrase]
            order, new = suffix_array(np.frombuffer(b"".join(texts), np.uint8), starts)
            hit = order[~(new & np.append(new[1:], True))]
            hit = np.sort(hit[alone[phrase[hit]] == 1])
            begins = np.flatnonzero(new_rows(phrase[hit], hit - np.arange(len(hit))))
            if len(begins):
                ends = hit[np.append(begins[1:], len(hit)) - 1]
                at = phrase[hit[begins]]
                yield batch_of(schema, key1[at], key2[at], first[at] + inner[hit[begins]], first[at] + inner[ends])


def repeated_starts(docs: DataFrame) -> DataFrame:
    """``(key1, key2, first, last)``: ranges of byte positions where a repeated 400-byte string starts."""
    # The same columns as where the spans are cut out, so that Spark moves the texts once for both.
    rows = with_key(docs, "doc_id", "text")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parsed = saved_table(
        with_key(docs, "text").mapInArrow(_parse_documents, f"trigger long, phrase long, {KEY_SCHEMA}, first long, last long"), "corpus-parse"
    )
    place = F.struct(*KEY, "first", "last")
    dictionary = parsed.groupBy("trigger", "phrase").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("p"))
    # Dealt out again so that adaptive execution can split the places of a very frequent phrase.
    frequent = dictionary.where(F.col("n") > 1).select("trigger", "phrase").repartition(parts)
    whole = parsed.join(frequent, ["trigger", "phrase"]).select(*KEY, "first", "last")

    shared = dictionary.groupBy("trigger").agg(F.count(F.lit(1)).alias("phrases")).where(F.col("phrases") > 1)
    met = dictionary.join(shared, "trigger").select(
        "p.key1", "p.key2", "phrases", F.struct("trigger", "p.first", "p.last", (F.col("n") == 1).alias("alone")).alias("phrase")
    )

    def spelled(which: Column, job, schema: str) -> DataFrame:
        listed = met.where(which).groupBy(*KEY).agg(F.collect_list("phrase").alias("phrases"))
        return rows.join(listed, KEY).mapInArrow(job, schema)

    few = F.col("phrases") <= PHRASES_PER_TRIGGER
    phrases = spelled(few, _spell_phrases, f"trigger long, {KEY_SCHEMA}, first long, alone long, phrase_text binary")
    partly = phrases.repartition(parts, "trigger").sortWithinPartitions("trigger").mapInArrow(_equal_suffixes, f"{KEY_SCHEMA}, first long, last long")

    windows = saved_table(spelled(~few, _hash_windows, f"window long, {KEY_SCHEMA}, first long, alone long"), "frequent-trigger-windows")
    repeated = windows.groupBy("window").count().where("count > 1").select("window").repartition(parts)
    counted = windows.where("alone = 1").join(repeated, "window").select(*KEY, "first", F.col("first").alias("last"))
    return whole.unionByName(partly).unionByName(counted)


def removed_spans(starts: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Maximal byte spans covered by passages that start in the given ranges."""
    spans: list[list[int]] = []
    for first, last in sorted(starts):
        if spans and first <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], last + PASSAGE)
        else:
            spans.append([first, last + PASSAGE])
    return [tuple(s) for s in spans]


def remaining_texts(docs: DataFrame) -> DataFrame:
    """Per document: bytes, bytes and spans removed, and ``kept``, what remains.

    ``kept`` is binary, because a passage may begin or end inside a character.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 4 << 20):
            data, ends = text_buffers(batch.column("text"))
            found = []
            for i, starts in enumerate(batch.column("starts").to_pylist()):
                raw = data[ends[i] : ends[i + 1]]
                spans = removed_spans([(s["first"], s["last"]) for s in starts or ()])
                kept, at = [], 0
                for a, b in [*spans, (len(raw), len(raw))]:
                    kept.append(raw[at:a].tobytes())
                    at = b
                found.append((len(raw), sum(b - a for a, b in spans), len(spans), b"".join(kept)))
            columns = [pa.array(c) for c in zip(*found)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    starts = repeated_starts(docs).groupBy(*KEY).agg(F.collect_set(F.struct("first", "last")).alias("starts"))
    rows = with_key(docs, "doc_id", "text").join(starts, KEY, "left").select("doc_id", "text", "starts")
    return rows.mapInArrow(cut, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")


def remaining_bytes(docs: DataFrame) -> DataFrame:
    """Per document: bytes, bytes and spans removed, and SHA-256 of what remains."""
    return remaining_texts(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def passage_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """What remains of every document without passages of 400 bytes that occur elsewhere."""
    return remaining_bytes(read_documents(spark, base_dir))
