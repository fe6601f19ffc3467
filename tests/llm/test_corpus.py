"""Corpus operators against brute-force versions, on small rows made up for the tests."""

import hashlib
import random
import re
import textwrap

import numpy as np
import pytest

from lakewatch.llm import decontamination, jaccard_join, licenses, line_dedup, mixing, pseudonyms, quality, sentence_spans, toxicity, url_rules
from lakewatch.llm.known_licenses import TEXTS, long_texts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, count int, root string"


def made_up_texts():
    """Invented prose with copies, edited copies, shared passages, and odd rows."""
    rng = random.Random(7)
    vocabulary = ["the", "of", "and", "a"] * 8 + ["".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    sentence = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n)).capitalize() + "."
    passage = " ".join(sentence(9) for _ in range(6))
    texts = []
    for i in range(60):
        text = "".join(sentence(rng.randint(1, 14)) + rng.choice([" ", "\n"]) for _ in range(rng.randint(1, 25)))
        texts.append(text + (passage if i % 7 == 0 else ""))
        for _ in range(rng.randint(0, 3)):
            w = text.split(" ")
            for _ in range(rng.randint(0, 1 + len(w) // 30)):
                w[rng.randrange(len(w))] = rng.choice(vocabulary)
            texts.append(" ".join(w))
    texts += [None, None, "", " \n\t ", "one", "one", "a b c d", "a b c d e", "the " * 3000, texts[0].upper()]
    return list(enumerate(texts)), passage


@pytest.fixture(scope="module")
def corpus(spark):
    rows, passage = made_up_texts()
    rows += [rows[3], (None, rows[5][1]), (None, None), (4, "another text under an id that is taken")]
    return spark.createDataFrame([(i, t, "en", None, None, 1, "x") for i, t in rows], SCHEMA), rows, passage


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def same(got, want):
    assert sorted(map(str, got)) == sorted(map(str, want))


def test_near_duplicates(spark, corpus):
    table, rows, _ = corpus
    sets = []
    for _, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(t))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = lambda k: min((rows[i][0] for i in range(len(rows)) if group[i] == group[k] and rows[i][0] is not None), default=None)
    want = [(d, len(s), least(k) if s else d) for k, ((d, _), s) in enumerate(zip(rows, sets))]
    same([tuple(r) for r in jaccard_join.near_duplicates(spark, table).drop("_text_hash").collect()], want)
    kept = jaccard_join.keep_one_each(spark, table)
    assert kept.columns == table.columns and kept.count() < table.count()


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    other = " ".join(f"v{i}" for i in range(60))
    rows = [(1, text)] * 3 + [(1, text + " x"), (2, text + " y"), (None, other), (None, other + " z"), (None, other), (3, ""), (3, "")]
    kept = jaccard_join.keep_one_each(spark, spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted(str(r.doc_id) for r in kept) == ["1", "3", "3", "None"]


def test_decontamination(spark, corpus):
    table, rows, passage = corpus
    items = [("p", passage), ("q", "one"), ("r", None), (None, rows[0][1]), ("p", passage), ("s", "")]
    word = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    windows = {}
    for item, t in items:
        w = word(t)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[i:i + 13]), set()).add(item)
    want = []
    for d, t in rows:
        w, hit, found = word(t), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if x := windows.get(tuple(w[i:i + n])):
                    hit.update(range(i, i + n))
                    found |= x
        ids = sorted(x for x in found if x)
        want.append((d, len(w), len(hit), len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(w)))
    got = decontamination.contamination(spark, table, spark.createDataFrame(items, "item_id string, text string")).drop("_text_hash").collect()
    same([tuple(r) for r in got], want)


def test_repeated_lines(spark, corpus):
    table, rows, _ = corpus
    gone, seen = {}, []
    for d, t in sorted(set(r for r in rows if r[1] is not None and r[0] not in (4, None))):
        for i, line in enumerate(t.split("\n")):
            w = set(re.findall(r"[^\x20\x09-\x0D]+", lower(line)))
            if w:
                if any(9 * len(w & s) >= 4 * (len(w) + len(s)) for s in seen):
                    gone.setdefault((d, t), set()).add(i)
                seen.append(w)
    unique = table.where("doc_id is not null and doc_id != 4")
    want = [(d, None if t is None else "\n".join(x for i, x in enumerate(t.split("\n")) if i not in gone.get((d, t), ()))) for d, t in rows if d not in (4, None)]
    done = line_dedup.without_repeated_lines(spark, unique)
    same([tuple(r) for r in done.select("doc_id", "text").collect()], want)
    assert done.drop("_removed").columns == table.columns
    assert line_dedup.without_repeated_lines(spark, table).count() == len(rows)


def test_copies_of_lines_with_few_words(spark):
    rows = [(1, "All rights reserved.\n}\n这是一个没有空格的重复的句子。"), (2, "}\nAll rights reserved.\n这是一个没有空格的重复的句子。\nAll rights")]
    got = line_dedup.without_repeated_lines(spark, spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {1: rows[0][1], 2: "All rights"}


def test_many_edited_copies_of_a_line(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "BLOCK", 20)
    rng = random.Random(5)
    base = [f"word{k}" for k in range(30)]
    rows = [(f"id {k:03}", " ".join(rng.choice(["other", "new", w + "s"]) if rng.random() < 0.1 else w for w in base[:rng.randint(24, 30)])) for k in range(300)]
    seen, want = [], set()
    for d, t in rows:
        w = set(t.split())
        if not any(9 * len(w & s) >= 4 * (len(w) + len(s)) for s in seen):
            want.add(d)
        seen.append(w)
    rng.shuffle(rows)
    got = line_dedup.without_repeated_lines(spark, spark.createDataFrame(rows, "doc_id string, text string").repartition(4)).where("text != ''")
    assert {r.doc_id for r in got.collect()} == want


@pytest.mark.parametrize("groups, alike", [(40, 8), (2, 150)])
def test_lines_are_gathered_again_only_in_crowds(spark, monkeypatch, groups, alike):
    # Made-up lines of 75 words that differ from others of their group in about as many words as similar lines may.
    rng = random.Random(3)
    lines = []
    for g in [*range(groups)] * alike:
        edited = rng.sample(range(75), rng.randint(4, 7))
        lines.append(" ".join(f"new{rng.random()}" if k in edited else f"g{g}w{k}" for k in range(75)))
    rng.shuffle(lines)
    seen, want = [], set()
    for d, line in enumerate(lines):
        w = set(line.split())
        if not any(9 * len(w & s) >= 4 * (len(w) + len(s)) for s in seen):
            want.add(d)
        seen.append(w)
    gathered, rows = [], line_dedup.Prefixes.rows
    monkeypatch.setattr(line_dedup.Prefixes, "rows", lambda *of: gathered.append(rows(*of)) or gathered[-1])
    got = line_dedup.without_repeated_lines(spark, spark.createDataFrame(list(enumerate(lines)), "doc_id int, text string")).where("text != ''")
    assert {r.doc_id for r in got.collect()} == want
    assert bool(gathered) == (alike > line_dedup.LISTED)


def test_only_lines_of_like_size_are_compared(spark, monkeypatch):
    # Made-up lines of 5 to 64 words that share their rarest word with many others.
    rng = random.Random(9)
    common = [f"common{k}" for k in range(70)]
    lines = [" ".join([f"topic{k % 6}", *rng.sample(common, 4 + k % 60)]) for k in range(300)]
    rows = line_dedup.placed(spark, spark.createDataFrame(list(enumerate(lines)), "doc_id int, text string"))
    packed = line_dedup.Prefixes(line_dedup.line_sets(rows)).packed().toArrow()
    compared, similar = [], line_dedup._could_be_similar
    monkeypatch.setattr(line_dedup, "_could_be_similar", lambda rows, a, b: compared.append((rows["n"][a], rows["n"][b])) or similar(rows, a, b))
    line_dedup._closest(packed)
    sizes = np.concatenate([np.stack(pair) for pair in compared], axis=1)
    assert sizes.size and (5 * sizes.min(axis=0) >= 4 * sizes.max(axis=0)).all()


def test_repeated_passages(corpus):
    table, rows, passage = corpus
    done = sentence_spans.remove_repeats(table).collect()
    assert len(done) == len(rows)
    inner = passage.split(". ")[2]
    assert sum(inner in (t or "") for _, t in rows) > 3
    assert sum(inner in (r.text or "") for r in done) == 1
    assert {r.doc_id: r.text for r in done}[0] == rows[0][1]


def test_any_passage_of_fifty_words_is_found(spark):
    # Made-up words without any mark, with few sentence ends, or with many.
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    prose = lambda n, ends: " ".join(word() + "." * (rng.random() < ends) for _ in range(n))
    rows, passages = [], []
    for i in range(300):
        ends = (0, 0.05, 0.15)[i % 3]
        passages.append(prose(50, ends))
        rows += [(2 * i + k, f"{prose(rng.randint(0, 40), ends)} {passages[i]} {prose(rng.randint(0, 40), ends)}") for k in (0, 1)]
    rows += [(1000, "Only one sentence here"), (1001, "only one sentence here."), (1002, " ".join(["again and again, then"] * 9)), (1003, None)]
    got = {r.doc_id: r for r in sentence_spans.remove_repeats(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    for i, passage in enumerate(passages):
        assert got[2 * i].text == rows[2 * i][1] and passage not in got[2 * i + 1].text
    assert got[1000].text == rows[600][1] and got[1001].text == "" and got[1003].text is None
    assert rows[602][1].startswith(got[1002].text) and 13 <= len(got[1002].text.split()) < 36


def test_quality_counts(spark, corpus):
    table, rows, _ = corpus
    want = []
    for d, t in rows:
        w, hit, lines = re.findall(r"[^\x20\x09-\x0D]+", t or ""), set(), [x for x in (t or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        runs = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
        twice = {r for r in runs if runs.count(r) > 1} if len(set(runs)) < len(runs) else ()
        for i, r in enumerate(runs):
            if r in twice:
                hit.update(range(i, i + 5))
        want.append((d, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(hit), len(w) < 10 or 100 * len(hit) > 20 * len(w)))
    judged = quality.judge(spark, table).collect()
    same([tuple(r)[:7] for r in judged], want)
    assert not any(r.kept and r.base_failed for r in judged)


def test_licenses(spark):
    mit = TEXTS[0][1]
    rows = [(1, "Copyright (c) 2020 Jo\n" + mit.upper().replace("SUBLICENSE", "sub-licence")), (2, mit.replace("free", "paid")), (3, "Text.\nReleased under the GNU GPL v3!"), (4, None), (None, "")]
    got = {r.doc_id: r for r in licenses.scan(spark, spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert len(got) == 5
    assert [got[k].license for k in (1, 2, 3, 4, None)] == ["MIT", None, None, None, None]
    assert got[3].notices == ["GPL-3.0"] and got[3].restricted and not got[4].notices


def test_licenses_wrapped_elsewhere(spark):
    body = TEXTS[0][1].split("\n", 1)[1]
    wrap = lambda n: textwrap.fill(body, n)
    heads = ["", "MIT License\n\n", "The MIT License (MIT)\n\nCopyright (c) 2020 Jo\n\n", "Copyright Jo and others\n\n", "Copyright © 2020 Jo\nAll rights reserved.\n\n"]
    rows = [(f"{n} {i}", head + wrap(n)) for n in range(50, 130, 3) for i, head in enumerate(heads)]
    got = licenses.scan(spark, spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert [r.doc_id for r in got if r.license != "MIT"] == []


def test_long_license_texts(spark):
    texts = dict(reversed(long_texts()))
    rows = [(k, "\n\n".join(textwrap.fill(p, 60) if "opyright" not in p else p for p in t.split("\n\n"))) for k, t in texts.items()]
    got = {r.doc_id: r for r in licenses.scan(spark, spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    assert {"Apache-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "CC0-1.0"} <= set(got) and all(r.license == k for k, r in got.items())
    assert got["GPL-3.0"].restricted


def test_pseudonyms_go_back_and_stay_linked():
    # Personal data made up for the test.
    text = "Mail Jo.Doe7@a.org or jo.doe7@a.org, card 4111 1111 1111 1111 or 4111111111111111, not 4111111111111112; 10.0.0.255, 2024-02-29, 31.12.1999, 2023-02-29, +1 (555) 123-4567, 078-05-1120."
    names = pseudonyms.Pseudonyms("key")
    hidden, counts = names.apply(text)
    assert names.apply(hidden, back=True)[0] == text
    assert counts == {"mail": 2, "card": 2, "address": 1, "date": 2, "phone": 1, "social": 1}
    assert "4111111111111112" in hidden and "2023-02-29" in hidden and "1111 1111" not in hidden
    mails, cards = re.findall(r"\S+@", hidden), re.findall(r"card ([\d ]+) or (\d+)", hidden)[0]
    assert mails[0].lower() == mails[1] and cards[0].replace(" ", "") == cards[1]
    assert pseudonyms.check_digit(cards[1][:-1]) == cards[1][-1]
    assert sorted(names.permute(x, 1000, "card") for x in range(1000)) == list(range(1000))
    assert names.apply(None) == (None, {})


def test_pseudonyms_of_national_phones_other_dates_and_long_names():
    # Personal data made up for the test.
    names = pseudonyms.Pseudonyms("key")
    values = ["(555) 123-4567", "555-123-4567", "1-555-123-4567", "555.123.4567", "020 7946 0958", "01 23 45 67 89", "12/31/1999", "05/13/2001", "long" * 2000 + "@a.org"]
    for value in values:
        hidden, counts = names.apply(f"See {value}, please.")
        assert value not in hidden and sum(counts.values()) == 1, value[:20]
        assert names.apply(hidden, back=True)[0] == f"See {value}, please."


def test_glob_automaton():
    rng = random.Random(3)
    globs = ["a*/b**", "**a?", "*", "", "a**", "*.ab/**", "?" * 70 + "**"]
    pattern = [re.compile("".join({"**": "(?s:.*)", "*": "[^/]*", "?": "[^/]"}.get(p, re.escape(p)) for p in re.findall(r"\*\*|.", g))) for g in globs]
    texts = ["".join(rng.choice("ab/.é") for _ in range(rng.randint(0, 90))) for _ in range(500)]
    found = url_rules.GlobAutomaton(globs).matches(texts)
    assert found.tolist() == [[bool(p.fullmatch(t)) for p in pattern] for t in texts]
    assert url_rules.GlobAutomaton(globs).matches([]).shape == (0, len(globs))


def test_url_verdicts(spark):
    urls = ["http://EXAMPLE.org/es/1?q", "https://a.example.org/en/12", "x.org/a", None, "http://org", "http://a.com/de/#x", "http://spam-farm.net/", "http://notorg/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages).collect()}
    assert got == {
        0: ("example.org", "/es/1", "example.org/es/", "block"), 1: ("a.example.org", "/en/12", "example.org/en/1", "block"), 2: ("", "", None, "allow"), 3: ("", "", None, "allow"),
        4: ("org", "", None, "allow"), 5: ("a.com", "/de/", "com/de/", "block"), 6: ("spam-farm.net", "/", None, "block"), 7: ("notorg", "/", None, "allow")}


def test_segments_are_the_best_ones_left_after_each_other():
    def best(scores, off=0):
        spans = [(sum(scores[i:j + 1]), i, j) for i in range(len(scores)) for j in range(i, len(scores))]
        total, i, j = max(spans, default=(0, 0, 0))
        return [] if total <= 0 else best(scores[:i], off) + [(i + off, j + off, round(total, 6))] + best(scores[j + 1:], off + j + 1)

    rng = random.Random(5)
    for _ in range(300):
        hits, other = [(i, rng.random() * 3) for i in range(20) if rng.random() < 0.3], -rng.random() - 0.01
        scores = [dict(hits).get(i, other) for i in range(20)]
        assert sorted((a, b, round(s, 6)) for a, b, s in toxicity.segments(hits, other)) == best(scores)


def test_toxicity_on_held_out_documents(spark):
    # Insults are made-up words; every fifth document holds some.
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choice(["zorgy", "blaffen"] if i % 5 == 0 and rng.random() < 0.1 else [f"w{chr(97 + rng.randrange(26))}x"]) for _ in range(80)), int(i % 5 == 0)) for i in range(400)]
    rows += [(400, None, None), (401, "", 0), (None, "zorgy", 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = table.select("doc_id", "toxic")
    scored = toxicity.score(table.select("doc_id", "text"), *toxicity.fit(spark, table, labels.where(~toxicity.held_out()))).withColumn("held_out", toxicity.held_out()).collect()
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    held = [(r.predicted, int(r.doc_id % 5 == 0)) for r in scored if r.held_out and r.doc_id < 400]
    assert sum(a == b for a, b in held) >= 0.95 * len(held)


def test_raking_reaches_targets_within_bounds():
    tokens = np.array([[500.0, 100], [300, 900]])
    kept = mixing.rake(tokens, [np.array([0.5, 0.5]), np.array([0.4, 0.6])], 0.5) * tokens
    assert np.allclose(kept.sum(axis=1), 450, rtol=0.05) or (kept <= tokens + 1e-9).all()
    assert np.allclose(kept.sum(axis=0) / kept.sum(), [0.4, 0.6], atol=0.05)
    assert mixing.rake(np.zeros((2, 2)), [np.ones(2) / 2] * 2, 0.5).sum() == 0


def test_every_source_has_a_target(spark):
    sizes = {"big": 4000, "middle": 1000, "small": 250, None: 250}
    rows = [(i, f"word{i} and more", "en", source) for source, n in sizes.items() for i in range(n)]
    judged = mixing.with_probability(spark.createDataFrame(rows, "doc_id int, text string, lang string, source string"), keep=0.3)
    chance = {r.source: r.p for r in judged.groupBy("source").agg({"_probability": "avg"}).toDF("source", "p").collect()}
    assert chance["big"] < chance["middle"] < chance["small"] and judged.count() == len(rows)
    assert abs(chance["big"] * 4000 / (chance["middle"] * 1000) - 2) < 0.05


def test_extra_columns_come_back_unchanged(spark):
    extra = ["_id", "_text_hash", "_tokens", "_cell", "_probability", "_sampled", "row", "gone"]
    rows = [(k, f"some words of document number {k} that nobody else has written down\nA line that repeats, with the same words each time.", "en", "s", 9, *[f"{c} {k}" for c in extra]) for k in range(40)]
    table = spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars long, {', '.join(f'`{c}` string' for c in extra)}")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    items = spark.createDataFrame([("i", "document number 3 that nobody else has written down")], "item_id string, text string")
    for done in (
        toxicity.drop_toxic(spark, table, table, labels), line_dedup.without_repeated_lines(spark, table).drop("_removed"),
        jaccard_join.keep_one_each(spark, table), decontamination.drop_contaminated(spark, table, items), mixing.sample_mixture(table),
    ):
        assert done.columns == table.columns
        found = done.collect()
        assert found and all(r[c] == f"{c} {r.doc_id}" for r in found for c in extra)


def test_long_runs_of_letters_take_linear_time():
    import time

    start = time.process_time()
    assert pseudonyms.Pseudonyms("key").apply("x" * 300_000)[0] == "x" * 300_000
    assert time.process_time() - start < 20


def test_empty_tables(spark, corpus):
    none = corpus[0].limit(0)
    bench = spark.createDataFrame([], "item_id string, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for table in (
        jaccard_join.near_duplicates(spark, none), decontamination.contamination(spark, none, bench), line_dedup.without_repeated_lines(spark, none), sentence_spans.remove_repeats(none),
        quality.judge(spark, none), licenses.scan(spark, none), pseudonyms.pseudonymise(none, "key"), mixing.with_probability(none), toxicity.drop_toxic(spark, none, none, labels),
    ):
        assert table.count() == 0
    assert not any(r.contaminated for r in decontamination.contamination(spark, corpus[0], bench).collect())
