"""Each corpus job against a brute-force version, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from bidscope.llm import (
    decontamination, line_dedup, packing, pitman_yor, quality_neighbours, quality_rules, repeated_passages, simhash,
    token_counts, toxicity,
)
from bidscope.llm.corpus import bucket

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, key1 string, hash string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdeilmnorstu", k=rng.randint(2, 8))) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def texts() -> dict[int | None, str | None]:
    """Made-up documents: prose, copies, near copies, shared lines, blanks, nulls and one long text."""
    rng = random.Random(7)
    found = {i: "\n".join(_sentence(rng, rng.randint(5, 40)) for _ in range(4)) for i in range(40)}
    passage = _sentence(rng, 120)
    for i in range(40, 54):
        found[i] = f"{_sentence(rng, 30)}\n  Shared LINE of all \n{passage}\n{_sentence(rng, 9)}"
    found |= {54: found[3], 55: found[3] + " once more", 56: "", 57: None, 58: " \n\t\n", 59: "aaaa " * 900, 60: "Ünï côdé ☃ " * 80}
    found |= {61: "\n".join(_sentence(rng, 20) for _ in range(900)), 62: "one", 63: "\n\n\n"}
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", None if i % 5 else "host", len(t or ""), "r", "k", "h") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def _lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_common_lines_go_everywhere(docs, texts, none):
    key = lambda line: _lower(line.strip(" \t\n\r\x0b\x0c"))
    found = Counter(k for t in texts.values() for k in {key(x) for x in (t or "").split("\n")} if k)
    cleaned = line_dedup.drop_common_lines(docs)
    assert cleaned.columns == docs.columns
    got = {r.doc_id: r for r in cleaned.collect()}
    for i, text in texts.items():
        kept = [x for x in (text or "").split("\n") if found[key(x)] < 10]
        assert (got[i].text or "") == "\n".join(kept)
        assert got[i].n_chars == len("\n".join(kept))
    assert got[57].text is None
    assert line_dedup.drop_common_lines(none).count() == 0


def test_first_occurrence_can_stay(docs, spark):
    dropped = line_dedup.duplicate_lines(docs, min_docs=10, keep_first=True).count()
    assert line_dedup.duplicate_lines(docs, min_docs=10).count() - dropped == 2


@pytest.mark.parametrize("parts", ["1", "8"])
def test_one_copy_of_a_popular_text_stays_whole(spark, parts):
    rng = random.Random(13)
    popular = ["\n".join(_sentence(rng, 30) for _ in range(5)) for _ in range(3)]
    # Every row comes twice, so the first occurrences do as well.
    rows = [(100 * k + i, text) for k, text in enumerate(popular) for i in range(12)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        lines = corpus_pipeline.without_common_lines(spark, docs, "").cache()
        assert Counter(r.text for r in lines.collect() if r.text) == {text: 2 for text in popular}
        left = corpus_pipeline.without_near_duplicates(spark, lines, "").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(r.text for r in left if r.text) == sorted(popular)


def test_fingerprints_and_components(docs, texts, none):
    def fingerprint(text):
        words = WORD.findall(_lower(text or ""))
        runs = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    got = {r.doc_id: r.fp % 2**64 for r in simhash.fingerprints(docs).collect()}
    assert got == {i: fingerprint(t) for i, t in texts.items()}
    kept = {r.doc_id for r in simhash.drop_near_duplicates(docs.union(docs)).select("doc_id").collect()}
    assert simhash.drop_near_duplicates(docs.union(docs)).count() == len(kept)
    assert 3 in kept and 54 not in kept and 57 not in kept and 56 in kept
    assert simhash.drop_near_duplicates(none).count() == 0


@pytest.mark.parametrize("block", [5, 2048])
def test_links_connect_what_all_pairs_connect(spark, block):
    rng = random.Random(block)
    prints = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(200):
        flips = sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))
        prints.append(rng.choice(prints) ^ flips)
    prints = sorted({np.uint64(p).astype(np.int64).item() for p in prints})
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fp long"), block=block).collect()
    far = lambda a, b: ((a ^ b) % 2**64).bit_count()
    assert all(far(a, b) <= 3 for a, b in links)

    def groups(pairs):
        root = {p: p for p in prints}
        for a, b in pairs:
            a, b = root[a], root[b]
            root = {p: a if r == b else r for p, r in root.items()} if a != b else root
        return sorted(Counter(root.values()).values())

    assert groups(links) == groups([(a, b) for i, a in enumerate(prints) for b in prints[:i] if far(a, b) <= 3])


def test_crowded_cells_stay_off_the_driver(spark):
    """Their number grows with the documents, so that no size makes a broadcast of them safe."""
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in range(8)], "fp long"))
    assert len(links.collect()) >= 7
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_packing_holds_every_token_once(docs, texts, none):
    from tokenizers import Tokenizer

    path = packing.tokenizer_path()
    encoder = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs, path, length=1024).collect()
    ids = {i: [] for i in texts}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(ids[p.doc_id]) and p.length == len(p.ids)
        assert p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
        ids[p.doc_id] += p.ids
    assert ids == {i: encoder.encode(t or "", add_special_tokens=False).ids + [1] for i, t in texts.items()}
    ends = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends[p.sequence_id]
        ends[p.sequence_id] += p.length
    assert max(ends.values()) <= 1024
    padding = sum(0 if n & (n - 1) == 0 else 1024 - n for n in ends.values())
    assert padding < 0.02 * sum(ends.values())
    assert packing.pack_documents(none, path).count() == 0


def test_best_windows_are_the_cheapest():
    rng = random.Random(3)
    for _ in range(200):
        cuts = sorted({0, *rng.sample(range(1, 60), 12), 60})
        cuts = sorted({*cuts, *range(0, 61, 9)})
        cost = [0, *[rng.choice([0, 2, 5]) for _ in cuts[2:]], 0]
        best = [0] + [math.inf] * (len(cuts) - 1)
        for j in range(1, len(cuts)):
            best[j] = min(best[i] + 16 - cuts[j] + cuts[i] + cost[j] for i in range(j) if cuts[j] - cuts[i] <= 16)
        chosen = packing.best_windows(cuts, cost, 16)
        assert sum(16 - b + a + cost[cuts.index(b)] for a, b in zip(chosen, chosen[1:])) == min(b for b, c in zip(best, cuts) if c >= 60 - 16)


def test_suffixes_are_in_order():
    text = random.Random(5).choices(b"ab", k=900) + [*b"abab" * 150]
    raw = bytes(text)
    starts = np.arange(0, len(raw) - 39)
    order, new = repeated_passages.suffix_array(np.frombuffer(raw, np.uint8), starts, 40)
    found = [raw[i : i + 40] for i in starts[order]]
    assert found == sorted(found)
    assert new.tolist() == [True, *[a != b for a, b in zip(found, found[1:])]]


def test_suffix_array_needs_few_sorts(monkeypatch):
    text = np.random.default_rng(3).integers(97, 100, 3_000).astype(np.uint8)
    text[2_000:2_900] = text[100:1_000]
    text[[1_999, 2_900]] = 65
    sorts, ranks = [], repeated_passages._ranks
    monkeypatch.setattr(repeated_passages, "_ranks", lambda keys: sorts.append(len(keys)) or ranks(keys))
    starts = np.arange(len(text) - 399)
    order, new = repeated_passages.suffix_array(text, starts)
    found = [text[i : i + 400].tobytes() for i in starts[order]]
    assert found == sorted(found) and new.tolist() == [True, *[a != b for a, b in zip(found, found[1:])]]
    assert (~new).sum() == 501 and len(sorts) <= 4


@pytest.mark.parametrize("per_trigger", [1, 4_000])
def test_repeated_passages(docs, texts, none, monkeypatch, per_trigger):
    monkeypatch.setattr(repeated_passages, "PHRASES_PER_TRIGGER", per_trigger)
    raw = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(t[i : i + 400] for t in raw.values() for i in range(len(t) - 399))
    got = {r.doc_id: r for r in repeated_passages.remaining_bytes(docs).collect()}
    left = {r.doc_id: bytes(r.kept) for r in repeated_passages.remaining_texts(docs).collect()}
    for i, text in raw.items():
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - 399):
            if seen[text[at : at + 400]] > 1:
                gone[at : at + 400] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        assert (got[i].n_bytes, got[i].n_removed) == (len(text), int(gone.sum()))
        assert left[i] == kept
        assert got[i].kept_sha256 == hashlib.sha256(kept).hexdigest()
    assert repeated_passages.remaining_bytes(none).count() == 0


def test_rules_measures(docs, texts, none):
    for r in quality_rules.judge_documents(docs).collect():
        words = WORD.findall(texts[r.doc_id] or "")
        runs = list(zip(words, words[1:], words[2:]))
        count = Counter(runs)
        covered = {i + k for i, g in enumerate(runs) if count[g] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (r.kept and r.base_failed)
    assert quality_rules.judge_documents(none).count() == 0


def test_kept_documents_lose_boilerplate(spark):
    """Made-up pages of one host with two lines in common, and the same lines on a host with few pages."""
    rng = random.Random(17)
    own = {i: [_sentence(rng, 40), "", _sentence(rng, 40)] for i in range(30)}
    page = lambda i: "\n".join(["Home | About", *own[i][:2], " HOME | about", own[i][2], "", "All rights reserved"])
    rows = [(i, page(i), "a" if i < 25 else None, 0) for i in own]
    rows += [rows[0], (99, "Home | About\nAll rights reserved", "a", 0), (98, None, "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int")
    cleaned = quality_rules.clean_documents(docs)
    assert cleaned.schema.simpleString() == docs.schema.simpleString()
    expected = [(i, "\n".join([*own[i], ""]), "a") if i < 25 else (i, page(i), None) for i in [0, *own]]
    got = sorted(cleaned.collect(), key=lambda r: r.doc_id)
    assert [(r.doc_id, r.text, r.source) for r in got] == expected
    assert all(r.n_chars == (len(r.text) if r.source else 0) for r in got)
    assert Counter(r.doc_id for r in quality_rules.judge_documents(docs).where("kept").collect()) == Counter(r.doc_id for r in got)


@pytest.mark.parametrize("broadcast_rows", [500_000, 0])
def test_leaks_survive_two_substitutions(spark, docs, texts, none, monkeypatch, broadcast_rows):
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(5)
    item = _sentence(rng, 14).rstrip(".").split()
    changed = [*item]
    changed[5], changed[9] = "other", "words"
    rows = [(100, f"{texts[1]} {' '.join(changed).upper()}, and on"), (101, f"{texts[2]} {' '.join(item[:6])}"), (None, " ".join(item)), (102, None)]
    extra = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (1, " ".join(item))], "item_id long, text string")
    both = docs.select("doc_id", "text").union(extra)
    assert {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(both, bench).collect()} == {(100, 1), (None, 1)}
    assert decontamination.drop_leaked(both, bench).count() == len(texts) + 2
    assert decontamination.benchmark_leaks(none, bench).count() == 0
    assert decontamination.drop_leaked(docs, bench.where("false")).count() == len(texts)


def test_short_items_leak(spark):
    """Made-up items of 1 to 12 words, each in texts of its own: verbatim, with one other word anywhere, and cut at an end."""
    items = {n: [f"w{n}x{i}" for i in range(n)] for n in range(1, 13)}
    rows, expected = [], set()
    for n, words in items.items():
        changed = [[*words[:i], "other", *words[i + 1 :]] for i in range(n)]
        for k, text in enumerate([words, *changed, words[1:], words[:-1]]):
            for inside in (0, 1):
                rows.append((1000 * n + 2 * k + inside, " ".join(["so", *text, "it", "is"] if inside else text)))
                if k == 0 or n >= 7:
                    expected.add((rows[-1][0], n))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()], "item_id long, text string")
    leaks = decontamination.benchmark_leaks(docs, bench).collect()
    assert {(r.doc_id, r.item_id) for r in leaks} == expected
    assert {r.start_word for r in leaks if r.doc_id % 1000 == 1} == {1}


def test_sections_sum_to_the_document(docs, texts, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.RANKS_FILE)
    totals = []
    for rule in token_counts.RULES:
        rows = token_counts.count_section_tokens(docs, path, rule).collect()
        assert len(rows) == sum((t or "").count("\n") + 1 for t in texts.values())
        assert all((texts[r.doc_id] or "")[r.start_char : r.end_char].count("\n") <= 1 for r in rows)
        sums = Counter()
        for r in rows:
            sums[r.doc_id] += r.n_tokens
        totals.append(sums)
    assert totals[0] == totals[1] == totals[2]
    assert token_counts.sections_of_tokens(np.array([2, 7, 8]), np.array([3, 8]), "most").tolist() == [0, 1, 1]
    assert token_counts.count_section_tokens(none, path).count() == 0


def test_language_model(docs, texts, none):
    got = {r.doc_id: r for r in pitman_yor.score_texts(docs, bucket(2, 7, "doc_id")).collect()}
    tokens = {i: [*WORD.findall(_lower(t or "")), None] for i, t in texts.items()}
    count = Counter(w for i, t in tokens.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in t)
    n = sum(count.values())
    for i, words in tokens.items():
        assert (got[i].n_tokens, got[i].train_tokens) == (len(words), n)
        assert got[i].base_score == pytest.approx(sum(math.log10((count[w] + 1) / (n + len(count) + 1)) for w in words))
        assert got[i].score < 0
    assert sum(r.score for r in got.values()) > sum(r.base_score for r in got.values())
    assert pitman_yor.score_texts(none, bucket(2, 7, "doc_id")).count() == 0


def test_language_model_equals_a_plain_one(spark):
    """Made-up texts whose words all occur once, so that every seating is certain."""
    d, s = (pitman_yor.PARENT_DISCOUNT, pitman_yor.CONTEXT_DISCOUNT), (pitman_yor.PARENT_STRENGTH, pitman_yor.CONTEXT_STRENGTH)
    trained = [*"abcdefghij", None]
    pairs = set(zip([None, *trained], trained))
    n = len(trained)

    def chance(before, word):
        """One customer at one table in each place; ``x`` stands for all unknown words."""
        parent = ((word in trained) * (1 - d[0]) + (s[0] + d[0] * n) / (n + 1)) / (s[0] + n)
        seen = before in trained
        return ((before, word) in pairs) * (1 - d[1]) / (s[1] + seen) + (s[1] + d[1] * seen) / (s[1] + seen) * parent

    assert all(sum(chance(b, w) for w in [*trained, "x"]) == pytest.approx(1) for b in [*trained, "x"])
    texts = {0: "a b c d e f g h i j", 1: "a b", 2: "", 3: "x a", 4: "j i h x x", 5: "c d e f"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(2)
    got = {r.doc_id: r.score for r in pitman_yor.score_texts(docs, F.col("doc_id") > 0).collect()}
    for i, text in texts.items():
        words = [None, *text.split(), None]
        assert got[i] == pytest.approx(sum(math.log10(chance(b, w)) for b, w in zip(words, words[1:])), rel=1e-9)


def test_reseating_keeps_the_right_numbers_of_tables():
    """Tables after many sweeps against their exact distribution, from all ways to seat a few customers."""
    rng, n, discount, strength = np.random.default_rng(3), 5, 0.8, 0.7
    weights = Counter()

    def fill(sizes, weight):
        if sum(sizes) == n:
            weights[len(sizes)] += weight * strength ** len(sizes)
            return
        for i, size in enumerate(sizes):
            fill([*sizes[:i], size + 1, *sizes[i + 1 :]], weight * (size - discount))
        fill([*sizes, 1], weight)

    fill([1], 1.0)
    customers, tables = np.full(40_000, n), np.ones(40_000)
    for _ in range(12):
        tables = pitman_yor.sweep(customers, tables, np.full(40_000, strength), discount, rng)
    for k, weight in weights.items():
        assert abs((tables == k).mean() - weight / sum(weights.values())) < 0.015


def test_chances_to_sit_alone_meet_their_limit():
    tables = np.arange(2, 128, 5)
    exact = pitman_yor.alone(np.full(len(tables), 128), tables, 0.8)
    limit = pitman_yor.alone(np.full(len(tables), 128_000), tables * 1000, 0.8)
    assert np.abs(exact - limit).max() < 0.01


def test_scorers_learn_from_labels(spark, none):
    """Made-up insults and symbol noise; even IDs are labelled, odd ones held out."""
    rng = random.Random(11)
    rows, labels = [], []
    for i in range(400):
        text, bad, noisy = _sentence(rng, 60), i % 8 < 2, i % 8 > 5
        text = text.replace(" ", " grumbat" + rng.choice(["s", "ly", "er"]) + " ", 2) if bad else text
        text = text.replace(" ", "### ") if noisy else text
        rows.append((i, text))
        labels.append((i, int(bad), int(not noisy)))
    docs = spark.createDataFrame([*rows, (400, None), (401, "")], "doc_id long, text string")
    known = spark.createDataFrame([*labels, (9999, 1, 1), (400, None, None)], "doc_id long, toxic int, quality int").where("doc_id % 2 = 0")
    lexicon = toxicity.learn_lexicon(docs, known)
    kept = {r.doc_id for r in toxicity.drop_toxic(docs, lexicon).collect()}
    assert kept == {i for i in range(402) if i >= 400 or i % 8 > 1}
    scores = {r.doc_id: r.score for r in quality_neighbours.score_documents(docs, quality_neighbours.fit_neighbours(docs, known)).collect()}
    assert all((scores[i] >= 0.3) == (i % 8 <= 5) for i in range(400)) and scores[400] >= 0.3
    assert toxicity.learn_lexicon(docs, known.where("false")) == toxicity.Lexicon()
    assert quality_neighbours.fit_neighbours(docs, known.where("false")) is None


def test_words_tell_quality_apart(spark):
    """Made-up good and bad texts from words of the same lengths and letters' classes, so that only the words differ."""
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=2 + i % 7)) for i in range(140)]
    rows = [(i, " ".join(rng.choices(words[70 * (i % 2) :][:70], k=60)), i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    fitted = quality_neighbours.fit_neighbours(docs.select("doc_id", "text"), docs.where("doc_id < 200").select("doc_id", "quality"))
    scores = quality_neighbours.score_documents(docs, fitted).where("doc_id >= 200").collect()
    assert len(scores) == 200
    assert sum((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in scores) >= 190


def test_exceptions_and_folding():
    found = toxicity.Lexicon({"tras": 5.0, "idio": 6.0}).automaton()
    assert toxicity.evidence("put it in the trash can", found) == 0
    assert toxicity.evidence("you 1d10t", found) == pytest.approx(6, rel=0.01)
    assert toxicity.evidence("Іdіоt and trash", found) == pytest.approx(11, rel=0.01)


def test_words_are_encoded_as_in_whole_texts():
    with open(packing.tokenizer_path(), encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    # Made-up texts; two words hold the special token that divides words.
    texts = ["One two, two (three)!", "a<|endoftext|>b c", "<|endoftext|>", "", " \n "]
    ids, counts = encoder.encode([t.encode() for t in texts])
    whole = [[*encoder.tokenizer.encode(t, add_special_tokens=False).ids, packing.END_TOKEN] for t in texts]
    assert ids.tolist() == [i for x in whole for i in x] and counts.tolist() == [len(x) for x in whole]


def test_workers_keep_their_words(monkeypatch):
    """One encoder for several made-up batches: capitals, marks, and more words than it may remember."""
    with open(packing.tokenizer_path(), encoding="utf-8") as file:
        definition = file.read()
    encoder = packing.worker_encoder(definition)
    assert packing.worker_encoder(definition) is encoder
    monkeypatch.setattr(packing, "MAX_WORDS", 20)
    rng = random.Random(29)
    forms = [str.upper, str.title, str, lambda w: w + ".", lambda w: w.title() + "!", lambda w: w + "..", lambda w: f"'{w}'s,"]
    batches = [[" ".join(rng.choice(forms)(rng.choice("one two H̱a Été İx <|EndOfText|> don't x1".split())) for _ in range(30)) for _ in range(4)] for _ in range(6)]
    for texts in batches:
        ids, _ = encoder.encode([t.encode() for t in texts])
        assert ids.tolist() == [i for t in texts for i in [*encoder.tokenizer.encode(t, add_special_tokens=False).ids, packing.END_TOKEN]]
        assert len(encoder.known) <= 20


def test_any_letters_and_marks_are_encoded_as_in_whole_texts():
    """Made-up words of letters from several alphabets, combining marks and punctuation."""
    with open(packing.tokenizer_path(), encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    rng = random.Random(31)
    letters = [chr(c) for c in range(0x21, 0x560) if not chr(c).isspace()] + [*"ab'sSdtll!?.İ"] * 40 + [*"\u0301\u0307\u0338中😀"] * 8
    words = ["".join(rng.choices(letters, k=rng.randint(1, 7))) for _ in range(6000)] + ["İ.", "aİ'", "Été...", "STRASSE!?", "straße,"]
    ids, counts = encoder.encode([w.encode() for w in words])
    whole = [[*encoder.tokenizer.encode(w, add_special_tokens=False).ids, packing.END_TOKEN] for w in words]
    assert counts.tolist() == [len(x) for x in whole] and ids.tolist() == [i for x in whole for i in x]


def test_a_word_is_learned_once_for_all_its_forms():
    """Capitals and the marks after a word need no encoding of their own."""
    with open(packing.tokenizer_path(), encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    texts = ["One one ONE! one...", "été! Été...", ""]
    ids, _ = encoder.encode([t.encode() for t in texts])
    assert ids.tolist() == [i for t in texts for i in [*encoder.tokenizer.encode(t, add_special_tokens=False).ids, packing.END_TOKEN]]
    assert set(encoder.known) == {"one", "été", "!", "...", ""}
    for blank in ("", " \n"):
        assert encoder.encode([blank.encode()])[0].tolist() == [packing.END_TOKEN]
