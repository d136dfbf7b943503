"""Exact duplicates, draws like a target and whitened vectors against plain versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from bidscope.llm import exact_dedup, target_sampling, whitening
from bidscope.llm.fuse_filter import build_filter, in_filter

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, row string, digest string, place string, score string"


def _lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def rows() -> list[tuple[int | None, str | None]]:
    """Made-up texts: prose, copies with other white space, blanks, nulls, separators inside texts and a long one."""
    rng = random.Random(23)
    word = lambda: "".join(rng.choices("abCdeéILmno9", k=rng.randint(1, 6)))
    found = [(i, " ".join(word() for _ in range(rng.randint(5, 60)))) for i in range(80)]
    found += [(80 + i, found[i % 7][1].replace(" ", rng.choice(["\n", "  ", " \t"]))) for i in range(60)]
    found += [(140, None), (141, ""), (142, " \n\t\x0b"), (143, "\x00 a\x00b ÿ"), (144, "a " * 200_000), (145, " x"), (146, "x")]
    return [*found, found[3], found[3], (None, found[3][1]), (None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "r", "d", "p", "s") for i, t in rows], SCHEMA).repartition(5).cache()


@pytest.mark.parametrize("n", [0, 1, 2, 17, 1000, 70_000])
def test_filter_holds_its_keys(n):
    keys = np.random.default_rng(n).integers(-(2**63), 2**63 - 1, n)
    built = build_filter(np.append(keys, keys))
    assert in_filter(keys, built).all()
    others = np.random.default_rng(n + 1).integers(-(2**63), 2**63 - 1, 100_000)
    assert in_filter(others, built).mean() < 0.006
    assert n < 70_000 or len(built) < 1.25 * n


def _plain_groups(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub("[\x20\x09-\x0d]", "", text or "")].append((-len(text or ""), i is None, i or 0, i))
    return groups


@pytest.mark.parametrize("filter_keys", [1 << 18, 9])
@pytest.mark.parametrize("stored", ["false", "true", "doc_id % 3 = 0", "doc_id > 100 or doc_id is null"])
def test_equal_texts_form_groups(docs, rows, monkeypatch, filter_keys, stored):
    monkeypatch.setattr(exact_dedup, "FILTER_KEYS", filter_keys)
    is_stored = f"coalesce({stored}, false)"
    compared = exact_dedup.compare_batch(docs.where(f"not {is_stored}"), exact_dedup.take_snapshot(docs.where(is_stored))).cache()
    expected = Counter()
    for text, members in _plain_groups(rows).items():
        for m in members:
            expected[m[3], min(members)[3], len(members), hashlib.sha256(text.encode()).hexdigest()] += 1
    got = compared.collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.digest.hex()) for r in got) == expected
    kept = [r for r in got if r.kept]
    assert len(kept) == len({r.digest for r in got}) == len({r.digest for r in kept})
    assert all(r.doc_id == r.keep_id for r in kept)
    left = exact_dedup.kept_documents(docs, compared)
    assert left.columns == docs.columns
    assert Counter(r.doc_id for r in left.collect()) == Counter(r.doc_id for r in kept)


def test_texts_with_equal_digests_stay_apart(spark):
    """Rows made up with one digest for all texts, which only the comparison of bytes can tell apart."""
    pack = exact_dedup.zstandard.compress
    pairs = [(b"1", pack(b"one"), pack(b"two")), (b"1", pack(b"one"), pack(b"one", 9)), (b"1", pack(b"one"), pack(b"one"))]
    met = spark.createDataFrame(pairs, "digest binary, packed binary, new_packed binary")
    assert met.mapInArrow(exact_dedup._same_bytes, "digest binary").count() == 2


@pytest.mark.parametrize("longest", [1, 3])
def test_draws_follow_plain_scores(spark, docs, rows, longest):
    bench = [("Ab c", 1), (rows[5][1], 2), (None, 3), ("", 4)]
    target = spark.createDataFrame(bench, "text string, item_id long")

    def features(text):
        words = WORD.findall(_lower(text or ""))
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return [zlib.crc32(r.encode()) % 50 for r in runs], len(words)

    s = Counter(b for _, t in rows for b in features(t)[0])
    t = Counter(b for x, _ in bench for b in features(x)[0])
    n_s, n_t = s.total() + 50, t.total() + 50
    gain = [math.floor(1000 * math.log((t[b] + 1) * n_s / ((s[b] + 1) * n_t))) for b in range(50)]
    expected = []
    for i, text in rows:
        found, n_words = features(text)
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        expected.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words >= 20))
    able = sorted((r for r in expected if r[4]), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    drawn = [(r[0], r[3]) for r in able[: 30 * len(able) // 100]]
    ranked = target_sampling.rank_documents(docs, target, percent=30, longest=longest, buckets=50, seed=7).cache()
    got = ranked.collect()
    assert Counter((r.doc_id, r.n_features, r.weight, r.score) for r in got) == Counter(r[:4] for r in expected)
    ranks = sorted((r for r in got if r["rank"]), key=lambda r: r["rank"])
    assert [r["rank"] for r in ranks] == list(range(1, len(drawn) + 1))
    assert [(r.doc_id, r.score) for r in ranks] == drawn
    chosen = target_sampling.drawn_documents(docs, ranked)
    assert chosen.columns == docs.columns and {r.doc_id for r in chosen.collect()} == {i for i, _ in drawn}
    assert target_sampling.rank_documents(docs.where("false"), target).count() == 0
    assert target_sampling.rank_documents(docs, target.where("false")).count() == len(rows)


def _matrix(rng, values):
    basis = np.linalg.qr(rng.standard_normal((len(values), len(values))))[0]
    return (basis * values) @ basis.T


@pytest.mark.parametrize("values", [
    [5.0, 4, 3, 2, 1], [1.0] * 6, [3.0, 3, 3, 1, 1, 0, 0], [0.0] * 4, [2.0], list(np.geomspace(1e6, 1e-6, 40)), [-1.0, 0, 1], [7.0, 7, 7, 7.0000001],
])
def test_components_are_eigenvectors(values):
    a = _matrix(np.random.default_rng(len(values)), np.array(values))
    a = (a + a.T) / 2
    found, basis = whitening.principal_components(a, 4)
    k, scale = min(4, len(a)), max(np.abs(values).max(), 1e-300)
    assert np.abs(found - np.sort(np.linalg.eigvalsh(a))[::-1][:k]).max() <= 1e-13 * scale * len(a)
    assert np.abs(basis.T @ basis - np.eye(k)).max() < 1e-13
    assert np.abs(a @ basis - basis * found).max() <= 1e-12 * scale


def test_whitened_vectors(spark):
    """Made-up vectors, one of them in many copies, and rows that can't be used."""
    rng = np.random.default_rng(3)
    made = (rng.standard_normal((300, 20)) * np.linspace(1, 3, 20)).astype(np.float32)
    made[200:] = made[7]
    bad = [None, [], [1.0, 2.0], [None] + [0.5] * 19, [float("nan")] * 20, [float("inf")] + [0.0] * 19]
    data = [(i, v.tolist(), "x") for i, v in enumerate(made)] + [(1000 + i, v, "x") for i, v in enumerate(bad)]
    vectors = spark.createDataFrame(data, "vec_id long, embedding array<float>, x string").repartition(4)
    got = whitening.whitened(vectors).collect()
    assert Counter(r.vec_id for r in got) == dict.fromkeys(range(300), 16)
    x = np.floor(64 * made.astype(np.float64)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(0)
    centred = fit - total / n
    cov = centred.T @ centred / n
    values, basis = np.linalg.eigh(cov)
    values, basis = values[::-1], basis[:, ::-1]
    table = np.zeros((300, 16))
    for r in got:
        table[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and r.deviation == sum(int(d) ** 2 for d in n * x[r.vec_id] - total)
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9
    want = (x - total / n) @ basis[:, :16] / np.sqrt(values[:16])
    assert np.abs(table * np.sign((table * want).sum(0)) - want).max() < 1e-7
    for none in (vectors.where("false"), vectors.where("vec_id >= 200 and vec_id < 300"), vectors.where("vec_id = 1000")):
        assert whitening.whitened(none).count() == 0
    # n * x - S is near 2^50 * 64 here, and its square no longer a long.
    far = spark.createDataFrame([(1, [1e30, 0.0]), (2, [0.0, 0.0]), (3, [1.0, 5.0])], "vec_id long, embedding array<double>")
    assert {r.deviation for r in whitening.whitened(far).where("vec_id = 1").collect()} == {None}
