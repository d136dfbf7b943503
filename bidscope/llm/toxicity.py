"""Toxicity scores from a weighted lexicon found by Aho-Corasick.

Texts are folded first: lower case, look-alike letters of other alphabets and
digits or signs used as letters become plain letters.  The lexicon holds word
beginnings, because insults are inflected.  It is learned from labelled rows:
a beginning enters with the log ratio of its frequency in toxic and in other
texts, the most significant ones first, and then stands for all its longer and
shorter forms.  Matches inside an exception phrase ("trash can") do not count.

A text's evidence is the sum of its matches' weights, damped by the text's
length.  A logistic curve over the labelled rows turns it into a probability,
so a word that is only sometimes an insult needs company to count.

Defined cases: null and empty texts, and texts without a match, score the base
rate of the labels; repeated rows score alike; null labels teach nothing;
without labels the lexicon is empty and every text scores ``EMPTY_RATE``.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.llm.corpus import bucket, read_documents, saved_table, slices, text_or_empty
from bidscope.sources.tables import read_table

THRESHOLD = 0.3
EMPTY_RATE = 0.05
# Labelled rows that the lexicon is learned from, at most.
MAX_LABELLED = 60_000
MIN_TOXIC_DOCS = 5
# Smallest log ratio of a term's frequency in toxic and in other texts, and
# smallest log likelihood ratio against equal frequencies.
MIN_WEIGHT, MIN_SIGNIFICANCE = 2.0, 12.0
MIN_CHARS, MAX_CHARS = 4, 9
# Words of a text that damp its evidence by half.
HALF_LENGTH = 2_000

# Everyday phrases that hold an insult without being one.
EXCEPTIONS = ("trash can", "trash bin", "idiot proof", "clown fish", "class clown", "sore loser", "scum line")

# Letters of other alphabets that look like Latin ones, then digits and signs used as letters.
LOOK_ALIKES = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "ӏ": "l", "м": "m",
    "н": "h", "о": "o", "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "ε": "e", "ι": "i", "κ": "k",
    "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i", "ɑ": "a", "ɡ": "g",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
}
_FULL_WIDTH = {0xFF41 + i: chr(0x61 + i) for i in range(26)}
_INVISIBLE = dict.fromkeys([0xAD, *range(0x200B, 0x2010), 0x2060, 0xFEFF])
_FOLDS = str.maketrans(LOOK_ALIKES) | _FULL_WIDTH | _INVISIBLE
_WORD = re.compile(r"[^\W\d_]+")


def fold(text: str) -> str:
    """Lower case with look-alike letters, digits and signs read as letters."""
    return text.lower().translate(_FOLDS)


@dataclass(frozen=True)
class Lexicon:
    """Word beginnings with weights, exception phrases, and the curve from evidence to log-odds."""

    weights: dict[str, float] = field(default_factory=dict)
    base: float = math.log(EMPTY_RATE / (1 - EMPTY_RATE))
    slope: float = 1.0
    exceptions: tuple[str, ...] = EXCEPTIONS

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for phrase in self.exceptions:
            found.add_word(fold(phrase), (len(fold(phrase)), None))
        for term, weight in self.weights.items():
            found.add_word(term, (len(term), weight))
        if len(found):
            found.make_automaton()
        return found


def evidence(text: str, automaton: ahocorasick.Automaton) -> float:
    """Summed weights of the words that begin with a lexicon entry, damped by the text's length."""
    if not len(automaton):
        return 0.0
    folded = fold(text)
    found: list[tuple[int, float]] = []
    excused: list[tuple[int, int]] = []
    for end, (size, weight) in automaton.iter(folded):
        start = end + 1 - size
        if start and folded[start - 1].isalpha():
            continue
        if weight is None:
            excused.append((start, end))
        else:
            found.append((start, weight))
    total = sum(w for at, w in found if not any(a <= at <= b for a, b in excused))
    return total / (1 + text.count(" ") / HALF_LENGTH)


def _beginnings(text: str) -> Counter:
    found = Counter()
    for word, n in Counter(_WORD.findall(fold(text))).items():
        for size in range(MIN_CHARS, min(len(word), MAX_CHARS) + 1):
            found[word[:size]] += n
    return found


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts of each word beginning over toxic and other texts, and of the toxic texts that hold it."""
    for batch in slices(batches, "text", 1 << 20):
        counts = (Counter(), Counter())
        texts = Counter()
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            found = _beginnings(text)
            # Further occurrences in one text say ever less.
            counts[label].update({t: 1 + math.log(n) for t, n in found.items()})
            if label:
                texts.update(found.keys())
        terms = list(counts[1].keys() | counts[0].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms, pa.string()), *[pa.array([c[t] for t in terms], pa.float64()) for c in (counts[1], counts[0], texts)]],
            names=["term", "toxic", "clean", "texts"],
        )


def _apart(terms: list[tuple[str, float]]) -> dict[str, float]:
    """The terms in order, without those that extend or begin one taken before."""
    taken: dict[str, float] = {}
    begun: set[str] = set()
    for term, weight in terms:
        starts = [term[:n] for n in range(MIN_CHARS, len(term) + 1)]
        if term not in begun and not any(x in taken for x in starts):
            taken[term] = weight
            begun.update(starts)
    return taken


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a lightly penalised logistic regression, by Newton steps."""
    design = np.column_stack([np.ones_like(x), x])
    beta, penalty = np.zeros(2), np.diag([1e-3, 1e-1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + penalty
        step = np.linalg.solve(hessian, design.T @ (y - p) - penalty @ beta)
        beta += np.clip(step, -2, 2)
    return float(beta[0]), float(max(beta[1], 0.0))


def learn_lexicon(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Lexicon:
    """Learn a lexicon from documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    At most ``max_labelled`` labels are used, chosen by a hash of their ID.
    """
    chosen = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "label").limit(max_labelled)
    rows = docs.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(chosen), "doc_id")
    # Copies of a text would make all its words look telling.
    copies = rows.groupBy(F.xxhash64("text")).agg(F.max(F.struct("label", "text")).alias("r"))
    texts = saved_table(copies.select("r.label", "r.text"), "labelled-texts")
    n_toxic, n_clean = (n or 0 for n in texts.agg(F.sum("label"), F.sum(1 - F.col("label"))).first())
    if not n_toxic or not n_clean:
        return Lexicon()
    counts = texts.mapInArrow(_term_counts, "term string, toxic double, clean double, texts double").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.sum("texts").alias("texts")
    )
    toxic_rate, clean_rate = (F.col("toxic") + 0.5) / n_toxic, (F.col("clean") + 0.5) / n_clean
    rate = (F.col("toxic") + F.col("clean") + 1) / (n_toxic + n_clean)
    significance = F.col("toxic") * F.log(toxic_rate / rate) + F.col("clean") * F.log(clean_rate / rate)
    telling = counts.withColumns({"weight": F.log(toxic_rate / clean_rate), "significance": significance}).where(
        (F.col("texts") >= MIN_TOXIC_DOCS) & (F.col("weight") >= MIN_WEIGHT) & (F.col("significance") >= MIN_SIGNIFICANCE)
    )
    top = telling.orderBy(F.desc("significance"), F.length("term"), "term")
    weights = _apart([tuple(r) for r in top.select("term", "weight").collect()])
    found = texts.select("label", _evidence(F.col("text"), Lexicon(weights)).alias("e")).toPandas()
    return Lexicon(weights, *_logistic(found["e"].to_numpy(), found["label"].to_numpy()))


def _evidence(text: Column, lexicon: Lexicon) -> Column:
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = lexicon.automaton()
        for texts in batches:
            yield texts.map(lambda t: evidence(t, automaton)).astype(float)

    return score(F.coalesce(text, F.lit("")))


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """The probability, from 0 to 1, that a text is toxic."""
    return 1 / (1 + F.exp(-(_evidence(text, lexicon) * lexicon.slope + lexicon.base)))


def drop_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, columns unchanged."""
    return docs.where(toxicity(F.col("text"), lexicon) < threshold)


def training_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The labels that the lexicon may learn from; a quarter of the IDs is held out."""
    return read_table(spark, base_dir, "labels").where(~bucket(2, 4, "doc_id"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: whether its label was held out, its toxicity score and the verdict at 0.3."""
    docs = read_documents(spark, base_dir)
    lexicon = learn_lexicon(docs, training_labels(spark, base_dir))
    scored = docs.select("doc_id", bucket(2, 4, "doc_id").alias("held_out"), toxicity(F.col("text"), lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
