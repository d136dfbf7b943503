"""Text quality by a vote of the nearest labelled texts in a latent-semantic space.

A text's terms are its words, pairs of neighbouring character classes (letters
by case, digits, breaks, each sign of its own) and how often words repeat at
once.  Words tell what a text is about, the others tell prose from tables,
shouting and noise in any language.  Words are counted by hash, so the space
needs no vocabulary.  Term frequencies, weighted by rarity, are projected on the main singular directions of the
labelled texts.  The labelled vectors, ``MAX_LABELLED`` at most, go to every
task, which multiplies them with blocks of document vectors; the most similar
ones vote with their similarity.

Defined cases: null and empty texts, and any without telling terms, score the
share of good labels; null labels teach nothing; without labels every text
scores ``NO_LABELS``; repeated rows score alike.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.llm.corpus import bucket, read_documents, slices, text_buffers, text_or_empty, texts_as_bytes
from bidscope.sources.tables import read_table

THRESHOLD = 0.3
NO_LABELS = 0.5
# Labelled texts that are kept as neighbours, at most.
MAX_LABELLED = 4096
DIMENSIONS = 48
NEIGHBOURS = 25
# Votes that the overall share of good labels counts for.
PRIOR_VOTES = 0.5
# Shares of words equal to the word before, each a term of its own.
REPEAT_SHARES = (0.05, 0.15, 0.3, 0.6)

_SIGNS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
N_CLASSES = 6 + len(_SIGNS)
# Occurrences of a word are taken per so many words.
WORD_SCALE = 100
# Hashed word terms, which come last.
N_WORDS = 1024
N_TERMS = N_CLASSES**2 + len(REPEAT_SHARES) + N_WORDS


def _character_classes() -> np.ndarray:
    """Class of each byte: 0 other, 1 small letter, 2 capital, 3 digit, 4 space, 5 line break, then the signs."""
    table = np.zeros(256, np.int64)
    table[ord("a") : ord("z") + 1] = 1
    table[128:] = 1
    table[ord("A") : ord("Z") + 1] = 2
    table[ord("0") : ord("9") + 1] = 3
    table[[9, 32]], table[10] = 4, 5
    table[list(_SIGNS)] = range(6, N_CLASSES)
    return table


def term_frequencies(column: pa.Array) -> np.ndarray:
    """One row per text: log frequency of each term per thousand bytes."""
    data, ends = text_buffers(column)
    sizes = np.diff(ends)
    classes = _character_classes()[data[ends[0] : ends[-1]]]
    owner = np.repeat(np.arange(len(sizes)), sizes)
    inside = owner[1:] == owner[:-1]
    terms = (owner[1:] * N_CLASSES**2 + classes[:-1] * N_CLASSES + classes[1:])[inside]
    counts = np.bincount(terms, minlength=len(sizes) * N_CLASSES**2).reshape(len(sizes), -1)
    out = np.zeros((len(sizes), N_TERMS), np.float32)
    out[:, : N_CLASSES**2] = np.log1p(1000 * counts / np.maximum(sizes, 200)[:, None])
    for i, text in enumerate(texts_as_bytes(column)):
        words = text.split()
        share = sum(map(operator.eq, words, words[1:])) / max(len(words), 10)
        out[i, N_CLASSES**2 : -N_WORDS] = [share > s for s in REPEAT_SHARES]
        hashes = np.fromiter(map(crc32, text.lower().split()), np.int64, len(words)) % N_WORDS
        out[i, -N_WORDS:] = np.log1p(WORD_SCALE * np.bincount(hashes, minlength=N_WORDS) / max(len(words), 30))
    return out


@dataclass(frozen=True)
class Neighbours:
    """Labelled vectors and the projection that makes comparable ones."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, frequencies: np.ndarray) -> np.ndarray:
        found = frequencies @ self.projection
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-6)

    def score(self, frequencies: np.ndarray) -> np.ndarray:
        """Votes of the nearest labelled vectors, weighted by cosine similarity."""
        cosines = self.project(frequencies) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weight = np.clip(np.take_along_axis(cosines, nearest, 1), 0, None) ** 4
        votes = (weight * self.labels[nearest]).sum(1) + PRIOR_VOTES * self.labels.mean()
        return votes / (weight.sum(1) + PRIOR_VOTES)


def fit_neighbours(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Neighbours | None:
    """Fit on documents whose ``doc_id`` has a ``quality`` label; None without any.

    At most ``max_labelled`` labels are used, chosen by a hash of their ID.
    """
    chosen = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "label").limit(max_labelled)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            rows = [r.tobytes() for r in term_frequencies(batch.column("text")).astype(np.float16)]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.binary())], names=["label", "terms"])

    texts = docs.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(chosen), "doc_id")
    rows = texts.select("label", "text").mapInArrow(vectors, "label int, terms binary").collect()
    if not rows:
        return None
    found = np.frombuffer(b"".join(r.terms for r in rows), np.float16).reshape(len(rows), -1).astype(np.float32)
    rarity = np.log((len(rows) + 1) / ((found > 0).sum(0) + 1))
    weighted = found * rarity
    _, directions = np.linalg.eigh(weighted.T @ weighted)
    projection = (rarity[:, None] * directions[:, ::-1][:, :DIMENSIONS]).astype(np.float32)
    space = Neighbours(projection, np.empty(0), np.empty(0))
    return Neighbours(projection, space.project(found), np.array([r.label for r in rows], np.float32))


def score_documents(docs: DataFrame, neighbours: Neighbours | None) -> DataFrame:
    """The documents' ``doc_id`` and ``score``, from 0 (noise) to 1 (good)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            texts = batch.column("text")
            for at in range(0, len(texts), 1024):
                block = texts.slice(at, 1024)
                scores = neighbours.score(term_frequencies(block)) if neighbours else np.full(len(block), NO_LABELS)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, 1024), pa.array(np.clip(scores, 0, 1).astype(float))], names=["doc_id", "score"]
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(run, f"doc_id {id_type}, score double")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: whether its label was held out, its quality score and the verdict at 0.3."""
    docs = read_documents(spark, base_dir)
    labels = read_table(spark, base_dir, "labels").where(~bucket(0, 5, "doc_id"))
    scored = score_documents(docs, fit_neighbours(docs, labels))
    return scored.select(
        "doc_id", bucket(0, 5, "doc_id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
