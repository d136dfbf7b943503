"""Text probabilities from a hierarchical Pitman-Yor model of word pairs.

Every word has a restaurant for the words that follow it.  A following word's
occurrences sit at tables, and each table sends one customer to the parent
restaurant that all contexts share, whose own parent is uniform over the known
words and one unknown word.  The number of tables is sampled: customers sit
down one after another, at a new table with the probability that the context's
strength and the parent give it.  ``SAMPLES`` seatings are drawn, and a word's
probability is the mean of its predictive probabilities under each.

The corpus is encoded once into blocks of about ``BLOCK_TOKENS`` tokens that
hold each distinct word once.  Blocks then ask for what they need in three
rounds: counts of their words, seatings of their word pairs, and totals of the
tables by context and by word.  In a round each block sends every distinct key
once, to the bucket that the key's hash names; the bucket adds up and answers
in the order of the question.  A very frequent pair is thus one entry per
block, and nothing of the model is collected or broadcast.  Buckets that a block
has no key for get no message, so there are never more messages than keys.

Seating is sampled by Gibbs: customers sit down once, then leave and sit down
again in ``SWEEPS`` sweeps before each sample.  Only customers and tables of
each word are kept, since they settle how likely a leaving customer was to sit
alone and so to take a table along.  The strengths are those of the starting
state, so that all restaurants can be seated at once.

Defined cases: a null or empty text is its end token alone; repeated rows count
and score each; a null ``doc_id`` is treated like any other; without training
texts every token has the uniform probability; an empty table gives an empty
result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from bidscope.llm.corpus import bucket, read_documents, saved_buckets, saved_table, slices, text_or_empty, texts_as_bytes

SAMPLES = 3
# Times that all customers leave and sit down again before a sample.
SWEEPS = 2
# Steps of a sweep; up to so many customers of a word move singly, more in groups.
STEPS = 16
BLOCK_TOKENS = 1 << 20
# Tokens of the corpus for each bucket, on average.
BUCKET_KEYS = 1 << 20
# Discounts and strengths of the parent and of the context restaurants.
PARENT_DISCOUNT, PARENT_STRENGTH = 0.8, 10.0
CONTEXT_DISCOUNT, CONTEXT_STRENGTH = 0.9, 100.0

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BLOCKS = "block long, doc_id array<{id}>, held array<boolean>, sizes array<long>, words binary, tokens binary"


def _pack(values: np.ndarray) -> bytes:
    """Compressed whole numbers, the columns of a matrix one after another.

    Bytes of equal weight are stored together: those of small numbers are
    nearly all zero.
    """
    planes = np.ascontiguousarray(values.T).astype(np.int64).reshape(-1).view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(np.ascontiguousarray(planes).tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1).T
    return np.ascontiguousarray(planes).view(np.int64).reshape(-1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode texts as places in the block's list of word hashes; the end token comes first."""
    number = TaskContext.get().partitionId() << 33

    def new_index() -> defaultdict:
        index = defaultdict(None, {None: 0})
        index.default_factory = index.__len__
        return index

    def block() -> pa.RecordBatch:
        words = np.array([0, *[xxhash.xxh64_intdigest(w) or 1 for w in list(index)[1:]]], np.uint64)
        columns = [pa.concat_arrays(ids), pa.concat_arrays(flags), pa.array(sizes, pa.int64())]
        lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns]
        blobs = [pa.array([x], pa.binary()) for x in (_pack(words.view(np.int64)), _pack(np.concatenate(tokens)))]
        return pa.RecordBatch.from_arrays([pa.array([number]), *lists, *blobs], names=["block", "doc_id", "held", "sizes", "words", "tokens"])

    index, ids, flags, sizes, tokens, n_tokens = new_index(), [], [], [], [], 0
    for batch in slices(batches, "text", 1 << 20):
        places: list[int] = []
        for text in texts_as_bytes(batch.column("text")):
            words = text.lower().split()
            places += map(index.__getitem__, words)
            places.append(0)
            sizes.append(len(words) + 1)
        ids.append(batch.column("doc_id"))
        flags.append(batch.column("held"))
        tokens.append(np.array(places, np.uint32))
        n_tokens += len(places)
        if n_tokens >= BLOCK_TOKENS:
            yield block()
            index, ids, flags, sizes, tokens, n_tokens = new_index(), [], [], [], [], 0
            number += 1
    if ids:
        yield block()


class Block:
    """One block's tokens and their contexts, as places in its word list."""

    def __init__(self, row: dict):
        self.words = _unpack(row["words"]).view(np.uint64)
        self.tokens = _unpack(row["tokens"])
        self.sizes = np.array(row["sizes"], np.int64)
        self.train = np.repeat(~np.array(row["held"], bool), self.sizes)

    @cached_property
    def places(self) -> np.ndarray:
        """Each token with the one before it as one number; the end token comes before a text."""
        return np.append(0, self.tokens[:-1]) * len(self.words) + self.tokens

    @cached_property
    def pairs(self) -> np.ndarray:
        # Sorting whole numbers is several times faster than np.unique, which hashes them.
        ordered = np.sort(self.places)
        return ordered[np.append(True, ordered[1:] != ordered[:-1])]

    @cached_property
    def pair_ends(self) -> tuple[np.ndarray, np.ndarray]:
        """The context and the word of each distinct pair."""
        return np.divmod(self.pairs, len(self.words))

    @cached_property
    def pair_hashes(self) -> np.ndarray:
        context, word = self.pair_ends
        mixed = (self.words[context] * _MIX ^ self.words[word]) * _MIX
        return mixed ^ (mixed >> np.uint64(29))


def _dealt(hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorting order of the hashes, their first 56 bits sorted, and where each of ``n`` equal ranges begins."""
    order = np.argsort(hashes)
    keys = hashes[order] >> np.uint64(8)
    at = ((keys >> np.uint64(24)) * np.uint64(n)) >> np.uint64(32)
    return order, keys, np.searchsorted(at, np.arange(n + 1, dtype=np.uint64))


def _ask(blocks: DataFrame, n_buckets: int, question, answer, replies: DataFrame | None, name: str) -> DataFrame:
    """One round: ``(block, bucket, reply)`` for what each block asks, all in whole numbers.

    ``question(block, replies)`` gives key hashes and a matrix of numbers;
    ``answer(keys, numbers, first, seed)`` gives the reply's matrix.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = Block(row)
            hashes, numbers = question(block, _replies(row, block))
            order, keys, cuts = _dealt(hashes, n_buckets)
            parts = [(b, slice(cuts[b], cuts[b + 1])) for b in np.flatnonzero(np.diff(cuts)).tolist()]
            numbers = numbers[order]
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([row["block"]] * len(parts)),
                "bucket": pa.array([b for b, _ in parts], pa.int64()),
                "hashes": pa.array([_pack(np.diff(keys[p], prepend=np.uint64(0))) for _, p in parts], pa.binary()),
                "numbers": pa.array([_pack(numbers[p]) for _, p in parts], pa.binary()),
            })

    def reply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket_at, rows in _by_bucket(batches):
            rows.sort(key=lambda r: r[0])
            asked = [np.cumsum(_unpack(h).view(np.uint64), dtype=np.uint64) for _, h, _ in rows]
            numbers = np.concatenate([_unpack(x).reshape(-1, len(h)).T for h, (_, _, x) in zip(asked, rows)])
            hashes = np.concatenate(asked)
            keys, first, place = np.unique(hashes, return_index=True, return_inverse=True)
            sums = np.column_stack([np.bincount(place, column, len(keys)) for column in numbers.T])
            found, totals = answer(sums, numbers[first], np.random.default_rng(bucket_at))
            owner = np.zeros(len(hashes), bool)
            owner[first] = True
            out = np.column_stack([found[place], owner])
            ends = np.cumsum([0, *map(len, asked)])
            yield pa.RecordBatch.from_arrays([
                pa.array([r[0] for r in rows]), pa.array([bucket_at] * len(rows), pa.int64()),
                pa.array([_pack(out[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.binary()),
                pa.array([list(totals), *[None] * (len(rows) - 1)], pa.list_(pa.float64())),
            ], names=["block", "bucket", "reply", "totals"])

    asked = _with_replies(blocks, replies).mapInArrow(ask, "block long, bucket long, hashes binary, numbers binary")
    parts = min(n_buckets, 4 * int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    dealt = asked.repartition(parts, "bucket").sortWithinPartitions("bucket")
    return saved_table(dealt.mapInArrow(reply, "block long, bucket long, reply binary, totals array<double>"), name)


def _by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple[int, bytes, bytes]]]]:
    now, rows = None, []
    for batch in batches:
        for block, at, hashes, numbers in zip(*batch.columns):
            block, at, hashes, numbers = block.as_py(), at.as_py(), hashes.as_py(), numbers.as_py()
            if at != now and rows:
                yield now, rows
                rows = []
            now = at
            rows.append((block, hashes, numbers))
    if rows:
        yield now, rows


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _with_replies(blocks: DataFrame, replies: DataFrame | None) -> DataFrame:
    if replies is None:
        return blocks
    listed = replies.groupBy("block").agg(F.collect_list(F.struct("round", "bucket", "reply")).alias("replies"))
    return blocks.join(listed, "block")


def _replies(row: dict, block: Block) -> dict[str, np.ndarray]:
    """The answers of earlier rounds, back in the order of the block's words or pairs."""
    found = {}
    for name in {r["round"] for r in row.get("replies") or ()}:
        parts = sorted((r for r in row["replies"] if r["round"] == name), key=lambda r: r["bucket"])
        hashes = block.pair_hashes if name == "seats" else block.words
        order, _, cuts = _dealt(hashes, row["n_buckets"])
        sizes = np.diff(cuts)
        stacked = np.concatenate([_unpack(p["reply"]).reshape(-1, sizes[p["bucket"]]).T for p in parts])
        found[name] = np.empty_like(stacked)
        found[name][order] = stacked
    return found


def seat(customers: np.ndarray, strength: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Sampled number of tables for each dish.

    Customer ``i`` opens a table with probability ``s / (s + i - discount * tables)``,
    ``s`` being the restaurant's strength times the dish's parent probability.
    The first 16 are seated singly, later ones in groups of a sixteenth of
    those seated.
    """
    order = np.argsort(-customers, kind="stable")
    left, weight = customers[order], strength[order]
    tables = (left > 0).astype(np.float64)
    seated = 1
    while n := int(np.searchsorted(-left, -seated, "left")):
        group = np.minimum(max(1, seated // 16), left[:n] - seated).astype(np.int64)
        tables[:n] += rng.binomial(group, weight[:n] / (weight[:n] + seated - discount * np.minimum(tables[:n], seated)))
        seated += max(1, seated // 16)
    out = np.empty_like(tables)
    out[order] = np.minimum(tables, left)
    return out


@lru_cache(maxsize=4)
def _chances_alone(discount: float, most: int = 128) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What :func:`alone` looks up: chances by customers and tables, then the share of single tables by the log of customers a table."""
    ways = np.zeros((most + 1, most + 1))
    ways[0, 0] = 1
    for n in range(1, most + 1):
        ways[n, 1:] = ways[n - 1, :-1] + np.maximum(n - 1 - discount * np.arange(1, most + 1), 0) * ways[n - 1, 1:]
    chances = np.zeros_like(ways)
    np.divide(ways[:-1, :-1], ways[1:, 1:], out=chances[1:, 1:], where=ways[1:, 1:] > 0)
    log_rest = -np.geomspace(1e-6, 600, 4000)
    single = discount * -np.expm1(log_rest) / -np.expm1(discount * log_rest)
    return chances, np.log(single) + (discount - 1) * log_rest, single


def alone(customers: np.ndarray, tables: np.ndarray, discount: float) -> np.ndarray:
    """The chance that one of a word's customers sits alone, given how many tables they share.

    Exact up to 128 customers; for more it is the limit for many customers.
    """
    chances, per_table, single = _chances_alone(discount)
    most = len(chances) - 1
    found = chances[np.minimum(customers, most).astype(np.int64), np.minimum(tables, most).astype(np.int64)]
    many = np.flatnonzero(customers > most)
    share = tables[many] / customers[many]
    found[many] = np.interp(-np.log(share), per_table, single) * share
    return found


def sweep(customers: np.ndarray, tables: np.ndarray, strength: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """The number of tables after all customers left and sat down again, one sixteenth after another; most customers come first."""
    now = tables.astype(np.float64)
    for step in range(STEPS):
        n = int(np.searchsorted(-customers, -max(step, 1), "left"))
        group = np.ceil(customers[:n] / STEPS).astype(np.int64)
        stay = customers[:n] - group
        left = np.clip(now[:n] - rng.binomial(group, alone(customers[:n], now[:n], discount)), 1, stay)
        now[:n] = left + rng.binomial(group, strength[:n] / (strength[:n] + stay - discount * left))
    return now


def seatings(customers: np.ndarray, strength: np.ndarray, discount: float, rng: np.random.Generator, samples: int) -> list[np.ndarray]:
    """Sampled numbers of tables of each word, ``SWEEPS`` sweeps apart."""
    found, tables = [], seat(customers, strength, discount, rng)
    # A single customer always has one table.
    moving = np.argsort(-customers, kind="stable")[: np.count_nonzero(customers > 1)]
    for _ in range(samples):
        tables = tables.copy()
        for _ in range(SWEEPS):
            tables[moving] = sweep(customers[moving], tables[moving], strength[moving], discount, rng)
        found.append(tables)
    return found


def _count_words(block: Block, _) -> tuple[np.ndarray, np.ndarray]:
    return block.words, np.bincount(block.tokens[block.train], minlength=len(block.words))[:, None]


def _word_totals(sums: np.ndarray, first: np.ndarray, rng: np.random.Generator):
    return sums, (sums.sum(), np.count_nonzero(sums))


def _pair_question(n_tokens: float):
    def ask(block: Block, replies: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        counts = replies["words"][:, 0].astype(np.float64)
        seen = np.zeros(len(block.pairs))
        trained, times = np.unique(block.places[block.train], return_counts=True)
        seen[np.searchsorted(block.pairs, trained)] = times
        context, word = block.pair_ends
        # Before the sweep a context has about as many tables as words of its frequency have different successors.
        strength = CONTEXT_STRENGTH + CONTEXT_DISCOUNT * counts[context] ** 0.9
        return block.pair_hashes, np.column_stack([seen, np.round(8 * np.log2(strength * (counts[word] + 1) / (n_tokens + 1)))])

    return ask


def _seatings(sums: np.ndarray, first: np.ndarray, rng: np.random.Generator):
    customers = sums[:, 0]
    tables = seatings(customers, np.exp2(first[:, 1] / 8), CONTEXT_DISCOUNT, rng, SAMPLES)
    return np.column_stack([customers, *tables]), ()


def _table_question(block: Block, replies: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Tables by context, then by word, of the pairs that this block was first to name."""
    seats = replies["seats"]
    own = seats[:, -1] > 0
    sums = [
        np.bincount(at[own], seats[own, 1 + s], len(block.words))
        for at in block.pair_ends for s in range(SAMPLES)
    ]
    return block.words, np.column_stack(sums)


def _parent_seating(n_known: float):
    def answer(sums: np.ndarray, first: np.ndarray, rng: np.random.Generator):
        customers = sums[:, SAMPLES:]
        strength = np.full(len(sums), (PARENT_STRENGTH + PARENT_DISCOUNT * n_known) / (n_known + 1))
        tables = np.column_stack([seatings(customers[:, s], strength, PARENT_DISCOUNT, rng, 1)[0] for s in range(SAMPLES)])
        return np.column_stack([sums, tables]), (*customers.sum(0), *tables.sum(0))

    return answer


def _score(n_tokens: float, n_known: float, parent: np.ndarray, id_type: pa.DataType):
    """Scores of each block's documents from the answers of all rounds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = Block(row)
            replies = _replies(row, block)
            counts = replies["words"][:, 0].astype(np.float64)
            base = np.log10((counts + 1) / (n_tokens + n_known + 1))
            seats, tables = replies["seats"].astype(np.float64), replies["tables"].astype(np.float64)
            context, word_at = block.pair_ends
            chance = np.zeros(len(block.pairs))
            for s in range(SAMPLES):
                customers, seated = parent[s], parent[SAMPLES + s]
                word = np.maximum(tables[:, SAMPLES + s] - PARENT_DISCOUNT * tables[:, 2 * SAMPLES + s], 0)
                word += (PARENT_STRENGTH + PARENT_DISCOUNT * seated) / (n_known + 1)
                word /= PARENT_STRENGTH + customers
                own = np.maximum(seats[:, 0] - CONTEXT_DISCOUNT * seats[:, 1 + s], 0)
                rest = CONTEXT_STRENGTH + CONTEXT_DISCOUNT * tables[context, s]
                chance += (own + rest * word[word_at]) / (CONTEXT_STRENGTH + counts[context])
            scores = np.log10(chance / SAMPLES)[np.searchsorted(block.pairs, block.places)]
            starts = np.cumsum(block.sizes) - block.sizes
            yield pa.RecordBatch.from_arrays([
                pa.array(row["doc_id"], id_type),
                pa.array(row["held"], pa.bool_()), pa.array(block.sizes),
                pa.array(np.add.reduceat((counts > 0)[block.tokens].astype(np.int64), starts)),
                pa.array(np.full(len(starts), int(n_tokens))),
                pa.array(np.add.reduceat(base[block.tokens], starts)), pa.array(np.add.reduceat(scores, starts)),
            ], names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return run


def score_texts(docs: DataFrame, held_out) -> DataFrame:
    """Train on the rows where ``held_out`` is false and score all rows.

    Words are split at ASCII white space with A-Z in lower case, and each text
    closes with an end token.  ``score`` is the model's log10 probability of
    the text, ``base_score`` that of single words with add-one smoothing.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", held_out.alias("held"), text_or_empty().alias("text"))
    # Saved in buckets, so that no round has to move the blocks.
    blocks = saved_buckets(rows.mapInArrow(_blocks, _BLOCKS.format(id=id_type)), "block", "corpus_blocks")
    n_all = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x))).first()[0] or 0
    n_buckets = max(1, n_all // BUCKET_KEYS)
    blocks = blocks.withColumn("n_buckets", F.lit(n_buckets))

    def totals(replies: DataFrame, n: int) -> np.ndarray:
        found = replies.where(F.col("totals").isNotNull()).agg(*[F.sum(F.col("totals")[i]) for i in range(n)]).first()
        return np.array([x or 0.0 for x in found])

    def named(replies: DataFrame, name: str) -> DataFrame:
        return replies.select("block", F.lit(name).alias("round"), "bucket", "reply")

    words = _ask(blocks, n_buckets, _count_words, _word_totals, None, "word-counts")
    n_tokens, n_known = totals(words, 2)
    known = named(words, "words")
    seats = named(_ask(blocks, n_buckets, _pair_question(n_tokens), _seatings, known, "pair-seats"), "seats")
    tables = _ask(blocks, n_buckets, _table_question, _parent_seating(n_known), seats, "table-totals")
    parent = totals(tables, 2 * SAMPLES)
    told = known.union(seats).union(named(tables, "tables"))
    schema = f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return _with_replies(blocks, told).mapInArrow(_score(n_tokens, n_known, parent, to_arrow_type(docs.schema["doc_id"].dataType)), schema)


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Base and model log-probabilities of every document; a seventh of the IDs is held out."""
    return score_texts(read_documents(spark, base_dir), bucket(2, 7, "doc_id"))
