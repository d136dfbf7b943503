"""Pack tokenised documents into training sequences with little padding.

Documents keep their stored order.  Within a partition their token ids form
one stream, which is cut into sequences of at most ``length`` tokens by dynamic
programming: cuts may fall at document ends (free), at sentence ends (a small
penalty) or inside long sentences (a larger one), and the sum of padding
and penalties is smallest.  Since padding is linear in the window's length, the
best previous cut within reach is kept by a monotone queue, so each possible
cut costs constant time.

The stream is planned in blocks of about a million tokens, each handing its
last, unfinished sequence to the next one.  What is left at the end of a
partition is cut at powers of two, which need no padding.

Words recur, so each worker process encodes a word once, apart from capitals
and the marks after it, and looks it up afterwards, in all tasks that it runs.
Arrow splits the texts and finds the distinct words of a batch.  That gives the
ids of the whole text as long as the tokenizer never joins characters across
white space.

Defined cases: a null or empty text still has its end token; repeated rows are
packed each time; an empty table gives no pieces.  How documents meet in
sequences depends on how the table is split into partitions; which tokens a
document has does not.
"""

from __future__ import annotations

import math
import os
import re
import string
import zlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.llm.corpus import read_documents, slices, text_or_empty, texts_as_bytes

SEQUENCE_LENGTH = 2048
END_TOKEN = 1
TOKENIZER_FILE = "word_bpe_49k.json"
# Costs of a cut, in tokens of padding.
SENTENCE_CUT, INNER_CUT = 2, 8
# Within a sentence longer than this, every so many tokens is a possible cut.
INNER_STEP = 32
BLOCK_TOKENS = 1 << 20
# Words and marks remembered by a worker; further ones are encoded whenever they occur.
MAX_WORDS = 1 << 18
# Words encoded in one call.
WORDS_PER_CALL = 256
# Punctuation that may follow a word.
MARKS = string.punctuation
# Latin letters end before this character.
LATIN_END = 0x240


def _is_plain(word: str) -> bool:
    """Whether a word has only lower-case Latin letters."""
    if word.isascii():
        return word.isalpha() and word.islower()
    return ord(max(word)) < LATIN_END and word.isalpha() and all(map(str.islower, word))


def _joined(ids: np.ndarray, starts: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the strings numbered ``at``, and how many come before each of them and in all."""
    sizes = starts[at + 1] - starts[at]
    before = np.concatenate([[0], np.cumsum(sizes)])
    return ids[np.repeat(starts[at] - before[:-1], sizes) + np.arange(before[-1])], before


class WordEncoder:
    """Token ids of whole texts from remembered parts of words."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        ends = [i for t, i in self.tokenizer.get_vocab().items() if set(t.removesuffix("</w>")) & set(".!?。！？") and not any(c.isalnum() for c in t.removesuffix("</w>"))]
        self.ends_sentence = np.zeros(self.tokenizer.get_vocab_size() + 1, bool)
        self.ends_sentence[ends] = True
        # A special token always splits the text, so words on both sides of it are encoded as if alone.
        self.divider_id, divider = max(self.tokenizer.get_added_tokens_decoder().items())
        self.divider = divider.content
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.ignores_case = normalizer is not None and normalizer.normalize_str("Az") == "az"
        splits_marks = splitter is not None and all(len(splitter.pre_tokenize_str(f"a{m}{MARKS}")) == 2 for m in MARKS)
        splits_marks &= all(set(t.content) - set(MARKS) for t in self.tokenizer.get_added_tokens_decoder().values())
        # Not a capital I with a dot: in lower case its dot is a mark of its own.
        latin = "".join(c for c in map(chr, range(LATIN_END)) if c.isalpha() and len(c.lower()) == 1)
        self.letters_and_marks = f"^(?P<letters>[{latin}]+)(?P<marks>{f'[{re.escape(MARKS)}]*' if splits_marks else ''})$"
        # Lower-case Latin words can go straight to the model where nothing changes or splits them before.
        letters = "".join(filter(str.islower, latin))
        seen = splitter.pre_tokenize_str(letters) if splitter is not None else []
        self.takes_letters = len(seen) == 1 and (normalizer is None or normalizer.normalize_str(letters) == letters)
        self.as_model_text = {ord(c): splitter.pre_tokenize_str(c)[0][0] for c in letters} if self.takes_letters else {}
        self.known: dict[str, int] = {}
        self.ids = np.empty(0, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def _encoded(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words and the number of ids of each."""
        groups = [words[i : i + WORDS_PER_CALL] for i in range(0, len(words), WORDS_PER_CALL)]
        joined = [self.divider.join([*group, ""]) for group in groups]
        ids, sizes = [], []
        for group, found in zip(groups, self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)):
            now = np.array(found.ids, np.uint32)
            ends = np.flatnonzero(now == self.divider_id)
            if len(ends) == len(group):
                ids.append(np.delete(now, ends))
                sizes.append(np.diff(ends, prepend=-1) - 1)
            else:
                # A word holds the divider's own text.
                alone = [e.ids for e in self.tokenizer.encode_batch_fast(group, add_special_tokens=False)]
                ids.append(np.array([i for x in alone for i in x], np.uint32))
                sizes.append(np.array([len(x) for x in alone]))
        return np.concatenate(ids), np.concatenate(sizes)

    def _encoded_letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words that can go straight to the model."""
        tokenize, table = self.tokenizer.model.tokenize, self.as_model_text
        found = [tokenize(w if w.isascii() else w.translate(table)) for w in words]
        return np.array([t.id for tokens in found for t in tokens], np.uint32), np.array([len(tokens) for tokens in found])

    def _parts(self, words: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Two strings for each word whose ids make up those of the word.

        They are its Latin letters, without capitals where these change
        nothing, and the marks after them; or any other word and nothing.
        """
        found = pc.extract_regex(words, self.letters_and_marks)
        letters, marks = (pc.struct_field(found, name) for name in ("letters", "marks"))
        return pc.coalesce(pc.utf8_lower(letters) if self.ignores_case else letters, words), pc.coalesce(marks, "")

    def _learn(self, words: list[str]) -> None:
        letters = list(filter(_is_plain, words)) if self.takes_letters else []
        others = list(set(words).difference(letters))
        for group, encoded in ((letters, self._encoded_letters), (others, self._encoded)):
            if group:
                ids, sizes = encoded(group)
                self.known.update(zip(group, range(len(self.known), len(self.known) + len(group))))
                self.starts = np.append(self.starts, np.cumsum(sizes) + len(self.ids))
                self.ids = np.append(self.ids, ids)

    def _trim(self) -> None:
        """Forget the latest words beyond the limit."""
        while len(self.known) > MAX_WORDS:
            self.known.popitem()
        self.starts = self.starts[: len(self.known) + 1]
        self.ids = self.ids[: self.starts[-1]]

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text closed by the end token, and the number of ids of each text."""
        split = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        words = split.flatten().dictionary_encode()
        parts = pa.concat_arrays(self._parts(words.dictionary)).dictionary_encode()
        spelled = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        if missing := [p for p in spelled if p not in self.known]:
            self._learn(missing)
        at = np.fromiter(map(self.known.__getitem__, spelled), np.int64, len(spelled))
        # Both parts of each distinct word in turn, then all words in their order.
        ids, before = _joined(self.ids, self.starts, at[parts.indices.to_numpy().reshape(2, -1).T.ravel()])
        ids, before = _joined(ids, before[::2], words.indices.to_numpy())
        self._trim()
        bounds = before[split.offsets.to_numpy()[1:]]
        return np.insert(ids, bounds, END_TOKEN), np.diff(bounds, prepend=0) + 1


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> WordEncoder:
    """The encoder of this process, which keeps its words from one task to the next."""
    return WordEncoder(definition)


def possible_cuts(ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted cut positions of a stream and the penalty of each; 0 and the end are among them."""
    cost = np.full(len(ids) + 1, -1, np.int32)
    cost[np.flatnonzero(ends_sentence[ids]) + 1] = SENTENCE_CUT
    cost[doc_ends] = 0
    cost[[0, -1]] = 0
    at = np.flatnonzero(cost >= 0)
    for i in np.flatnonzero(np.diff(at) > INNER_STEP):
        inner = np.arange(at[i] + INNER_STEP, at[i + 1], INNER_STEP)
        cost[inner] = INNER_CUT
    at = np.flatnonzero(cost >= 0)
    return at, cost[at]


def best_windows(cuts: list[int], penalties: list[int], length: int) -> list[int]:
    """The cuts with the least padding plus penalties, from 0 to at most ``length`` before the end.

    What follows the last cut is left open, so it counts as no padding.

    ``best[j] = penalty[j] + length - cut[j] + min(best[i] + cut[i])`` over the
    cuts ``i`` within ``length`` tokens before ``j``; the queue holds the
    candidates for that minimum in increasing order.
    """
    came = [0] * len(cuts)
    queue = deque([(0, 0, 0)])
    open_from = cuts[-1] - length
    best, last = (0, 0) if open_from <= 0 else (math.inf, 0)
    for j in range(1, len(cuts)):
        cut = cuts[j]
        while queue[0][1] < cut - length:
            queue.popleft()
        least, _, came[j] = queue[0]
        value = least + length + penalties[j]
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, cut, j))
        if cut >= open_from and value - cut < best:
            best, last = value - cut, j
    chosen, j = [cuts[last]], last
    while j:
        j = came[j]
        chosen.append(cuts[j])
    return chosen[::-1]


def _tail_cuts(start: int, end: int, length: int) -> list[int]:
    """Cuts of a remainder into full sequences and powers of two."""
    cuts = []
    while start < end:
        start += min(length, 1 << ((end - start).bit_length() - 1))
        cuts.append(start)
    return cuts


def _packed(definition: str, length: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(definition)
        next_sequence = TaskContext.get().partitionId() << 33
        ids = np.empty(0, np.uint32)
        # Of each document in the stream: its doc_id, tokens in the stream, tokens packed before, all tokens.
        names, counts, packed, totals = [], np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)

        def emit(cuts: list[int]) -> pa.RecordBatch:
            nonlocal next_sequence, ids, names, counts, packed, totals
            ends = np.cumsum(counts)
            bounds = np.union1d(ends, cuts)
            bounds = bounds[bounds <= cuts[-1]]
            bounds = bounds[bounds > 0]
            starts = np.concatenate([[0], bounds[:-1]])
            doc = np.searchsorted(ends, starts, "right")
            window = np.searchsorted(cuts, starts, "right")
            opened = np.concatenate([[0], cuts])[window]
            view = ids.astype("<u4", copy=False)
            pieces = list(zip(starts.tolist(), bounds.tolist()))
            columns = {
                "doc_id": pa.concat_arrays([pa.array([], names[0].type), *names]).take(pa.array(doc)),
                "start": pa.array(starts - (ends - counts)[doc] + packed[doc]),
                "length": pa.array(bounds - starts),
                "ids_crc32": pa.array([zlib.crc32(view[a:b]) for a, b in pieces], pa.int64()),
                "doc_tokens": pa.array(totals[doc]),
                "sequence_id": pa.array(next_sequence + window),
                "offset": pa.array(starts - opened),
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(pa.array(np.append(0, bounds).astype(np.int32)), pa.array(ids[: cuts[-1]].astype(np.int32)))
            next_sequence += len(cuts)
            first = int(np.searchsorted(ends, cuts[-1], "right"))
            taken = np.minimum(ends[first:] - cuts[-1], counts[first:])
            packed = packed[first:] + counts[first:] - taken
            counts, totals, ids = taken, totals[first:], ids[cuts[-1] :]
            names = [pa.concat_arrays(names).slice(first)]
            return pa.RecordBatch.from_pydict(columns)

        for batch in slices(batches, "text", 2 << 20):
            new, sizes = encoder.encode(list(texts_as_bytes(batch.column("text"))))
            ids = np.append(ids, new)
            names.append(batch.column("doc_id"))
            counts, totals = np.append(counts, sizes), np.append(totals, sizes)
            packed = np.append(packed, np.zeros(len(sizes), np.int64))
            if len(ids) >= BLOCK_TOKENS:
                at, cost = possible_cuts(ids, np.cumsum(counts), encoder.ends_sentence)
                yield emit(best_windows(at.tolist(), cost.tolist(), length)[1:])
        if len(ids):
            at, cost = possible_cuts(ids, np.cumsum(counts), encoder.ends_sentence)
            cuts = best_windows(at.tolist(), cost.tolist(), length)[1:]
            yield emit(cuts + _tail_cuts(cuts[-1] if cuts else 0, len(ids), length))

    return run


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_LENGTH, with_ids: bool = True) -> DataFrame:
    """One row per piece of a document in a sequence.

    ``start`` and ``length`` place the piece in its document's ids,
    ``sequence_id`` and ``offset`` in the packed sequences.  ``ids_crc32`` is
    the CRC-32 of its ids as little-endian 32-bit integers, and ``ids`` holds
    them unless ``with_ids`` is false.  ``length`` must be a power of two.
    """
    if length & (length - 1) or length < INNER_STEP:
        raise ValueError(f"length must be a power of two from {INNER_STEP}")
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    rows = docs.select("doc_id", text_or_empty().alias("text"))
    return rows.mapInArrow(_packed(definition, length, with_ids), schema + ", ids array<int>" * with_ids)


def tokenizer_path() -> str:
    """The word-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, one row per piece."""
    return pack_documents(read_documents(spark, base_dir), tokenizer_path(), with_ids=False)
