"""Sketched near-duplicates, spelling variants and phrases against brute-force versions; all rows are made up for the tests."""

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from lakewatch.llm import collocations, hyperminhash, spelling
from lakewatch.llm.word_hashes import chunks, found_words, not_bytes

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, set_id string, word string, n int, root long"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def made_up_rows():
    rng = random.Random(11)
    vocabulary = ["".join(rng.choice(["ta", "Rin", "éo", "lu", "sk", "Ñe"]) for _ in range(rng.randint(1, 5))) for _ in range(160)]
    rows = []
    for i in range(150):
        words = [rng.choice(vocabulary[:rng.choice([8, 160])]) + rng.choice([""] * 6 + [",", ".", "\n", "\t", "\r\n"]) for _ in range(rng.choice([3, 12, 60, 200]))]
        for _ in range(rng.choice([1, 1, 1, 6])):
            rows.append((len(rows), " ".join(words), rng.choice(["en", "en", "fr", None])))
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
    odd = [None, "", " \n\t ", ",.;", "one", "one", "ONE", "a b", "\x00 b", "the " * 3000, "x" * 70000, "élan " + "é" * 90, rows[3][1].upper()]
    rows += [(len(rows) + k, t, "en") for k, t in enumerate(odd)]
    return rows + [rows[5], rows[5], (None, rows[7][1], "en"), (None, None, None)]


@pytest.fixture(scope="module")
def corpus(spark):
    rows = made_up_rows()
    return spark.createDataFrame([(*r, None, 1, "x", "y", 2, 3) for r in rows], SCHEMA).repartition(3), rows


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_words_do_not_run_over_rows():
    import pyarrow as pa

    texts = pa.array(["skipped", "ab Cd", None, "cd", "", " ab"])[1:]
    inside = not_bytes(" ")
    [(first, data, bounds)] = chunks(texts)
    words = found_words(data, bounds, inside[data])
    assert first == 0 and words.owner.tolist() == [0, 0, 2, 4]
    assert words.hash[0] == words.hash[3] and words.hash[1] == words.hash[2] != words.hash[0]


@pytest.mark.parametrize("block", [3, 1000])
def test_near_duplicates(spark, corpus, nothing, monkeypatch, block):
    monkeypatch.setattr(hyperminhash, "BLOCK", block)
    monkeypatch.setattr(hyperminhash, "ROUNDS", 1)
    table, rows = corpus
    sets = []
    for _, t, _ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(t))
        sets.append({tuple(w[i:i + 2]) for i in range(max(1, len(w) - 1))} if w else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    want = []
    for k, (i, _, _) in enumerate(rows):
        least = min((r[0] for g, r in zip(group, rows) if g == group[k] and r[0] is not None), default=None)
        want.append((i, len(sets[k]), least, i is not None and i == least))
    got = [(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in hyperminhash.near_duplicates(spark, table).collect()]
    assert sorted(map(str, got)) == sorted(map(str, want))
    assert len(set(group)) < len(rows) - 60  # there is something to find
    assert hyperminhash.near_duplicates(spark, nothing).count() == 0


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(3)
    for size in (3, 40, 700, 20_000):
        one = np.sort(rng.integers(0, 1 << 64, size, dtype=np.uint64))
        two = np.sort(np.concatenate((one[:size * 9 // 10], rng.integers(0, 1 << 64, size // 10, dtype=np.uint64))))
        a, b = hyperminhash.registers([one, two])
        true = len(np.intersect1d(one, two)) / len(np.union1d(one, two))
        assert (a >= 0).all() and abs((a == b).mean() - true) < 0.15


def test_spelling_variants(spark, corpus, nothing):
    table, rows = corpus
    count = Counter()
    for i, t, _ in rows:
        for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""):
            w = lower(w)
            h = zlib.crc32(f"{'' if i is None else i}:{w}".encode())
            if h % 199 == 0:
                w = w[:h % len(w)] + w[h % len(w) + 1:]
            count[w] += len(w) >= 6
    count = {w: n for w, n in count.items() if n >= 5}

    def one_edit(a, b):
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))

    near = {w: [v for v in count if v != w and one_edit(v, w)] for w in count}
    form = {w: min(near[w], key=lambda v: (-count[v], v)) for w in count if near[w]}
    form = {w: v for w, v in form.items() if count[v] >= 5 * count[w]}

    def root(w):
        return root(form[w]) if w in form else w

    want = {w: (form.get(w), root(w), count[w], len(near[w]), count.get(form.get(w))) for w in count}
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(spark, table).collect()}
    assert got == want and form
    assert spelling.spelling_variants(spark, nothing).count() == 0


def test_near_words_in_a_large_vocabulary(spark):
    """With many frequent grams the index still finds every pair."""
    rng = random.Random(5)
    words = sorted({"".join(rng.choice("aeinrst") for _ in range(rng.randint(6, 9))) for _ in range(9000)} | {"ab" * 40, "ab" * 40 + "c"})
    cut = defaultdict(set)
    for w in words:
        for v in {w, *(w[:k] + w[k + 1:] for k in range(len(w)))}:
            cut[v].add(w)
    maybe = {(a, b) for group in cut.values() for a in group for b in group if a < b}

    def one_edit(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return True  # they meet as one is the other less a letter

    want = {p for a, b in maybe if one_edit(a, b) for p in ((a, b), (b, a))}
    found = spelling.near_words(spark, spark.createDataFrame([(w, 5) for w in words], "word string, n long"))
    assert {(r.word, r.near) for r in found.collect()} == want and len(want) > 1000


def test_collocations(spark, corpus, nothing):
    table, rows = corpus
    counts, n = defaultdict(Counter), Counter()
    for _, t, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(t)):
            w = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(w)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(w[i:i + k]) for i in range(len(w) - k + 1))
    want = []
    for lang, c in counts.items():
        found = {p: a for p, a in c.items() if len(p) > 1 and a >= 30}
        gone = {p[i:i + k] for p in found for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * found[p] >= 80 * found[p[i:i + k]]}
        ranked = []
        for p in found.keys() - gone:
            score, k = min((2_000_000 * c[p] // (c[p[:k]] + c[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -c[p], " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        want += [(lang, i + 1, x[2].decode(), -x[1], x[3], x[4], n[lang], -x[0]) for i, x in enumerate(sorted(ranked)[:40])]
    got = [tuple(r) for r in collocations.collocations(spark, table, 40).collect()]
    assert sorted(got) == sorted(want) and len(want) > 40
    assert collocations.collocations(spark, nothing).count() == 0


def test_scores_past_64_bits(spark):
    big = 6 * 10**18
    rows = [("en", [1], big), ("en", [2], big), ("en", [1, 2], big - 1)]
    [row] = collocations.scored(spark.createDataFrame(rows, "lang string, words array<long>, n long")).collect()
    assert row.score == 2_000_000 * (big - 1) // (2 * big)
