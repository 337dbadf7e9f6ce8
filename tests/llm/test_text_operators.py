"""Text operators against plain restatements of their rules, on small tables built here."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from panelkit.llm import components as groups
from panelkit.llm import (benchmark_leaks, license_scan, near_duplicates, quality_rules, repeats, secret_scan,
                          source_mix, toxicity, url_reputation)
from panelkit.llm.components import components

ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PLAIN = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, document string"  # a column named like a helper's


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("bcdfglmnrst") + rng.choice("aeiouéü") for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Invented texts with copies, near copies, shared passages and odd cases."""
    rng = random.Random(7)
    texts = [prose(rng, rng.choice([3, 12, 60, 200, 400])) for _ in range(60)]
    passage = prose(rng, 90)
    texts += [texts[5], texts[5], texts[7] + " end", passage, f"{prose(rng, 30)} {passage}\n{prose(rng, 20)}", f"{passage} {passage}"]
    near = prose(rng, 300).split()
    texts += [" ".join(near[:k] + ["changed"] + near[k + 1:]) for k in (0, 50, 120, 299)]
    texts += [None, "", " \n\t", "word", "ab " * 700, "x" * 3000, "Ünï " * 40, "line one\nline one\n\nline one"]
    return [(i, t, rng.choice(["a", "b", None]), "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def lowered(text):
    return ALNUM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def test_repeated_words(documents, nothing, rows):
    first, expected = {}, set()
    for i, text, *_ in rows:
        words, gone = PLAIN.findall(text or ""), set()
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k:k + 13]), i) < i:
                gone.update(range(k, k + 13))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        expected.add((i, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    assert set(map(tuple, repeats.cut_repeated_words(documents).collect())) == expected
    assert repeats.cut_repeated_words(nothing).count() == 0


@pytest.mark.parametrize("many", [5_000, 1])
def test_repeated_bytes(documents, rows, monkeypatch, many):
    monkeypatch.setattr(repeats, "MANY_RUNS", many)  # 1: all windows are compared by rows
    texts = {i: (t or "").encode() for i, t, *_ in rows}
    count = Counter(t[k:k + 400] for t in texts.values() for k in range(len(t) - 399))
    expected = set()
    for i, t in texts.items():
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 399):
            if count[t[k:k + 400]] > 1:
                gone[k:k + 400] = True
        spans = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        kept = bytes(b for b, g in zip(t, gone) if not g)
        expected.add((i, len(t), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    assert set(map(tuple, repeats.cut_repeated_bytes(documents).collect())) == expected


@pytest.mark.parametrize("kind", [repeats.WORDS, repeats.BYTES])
def test_runs_of_an_anchor_are_compared_together(spark, monkeypatch, kind):
    """A run that comes in a later batch than the others of its anchor still meets them."""
    monkeypatch.setattr(repeats, "BATCH_BYTES", 2_000)
    rows = [(anchor, doc, 0, bytearray(anchor.to_bytes(8, "little") if kind.words else bytes([anchor]) * kind.window))
            for doc, anchor in enumerate([1, 1, 1, 2, 2, 2, 2])]
    runs, batch_rows = spark.createDataFrame(rows, "anchor long, doc_id long, first int, windows binary"), "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch_rows)
    spark.conf.set(batch_rows, "2")
    try:
        found = {r.doc_id for r in repeats._compared(runs, kind).collect()}
    finally:
        spark.conf.set(batch_rows, before)
    assert found == ({1, 2, 4, 5, 6} if kind.keep_first else set(range(7)))


def test_near_duplicates(documents, nothing, rows):
    bags = {i: Counter(zip(*[w[k:] for k in range(5)]) if len(w := lowered(t)) > 4 else [tuple(w)]) for i, t, *_ in rows if lowered(t)}

    def alike(a, b):
        every = a.keys() | b.keys()
        return sum(1 / sum(max(a[e] / a[d], b[e] / b[d]) for e in every) for d in a.keys() & b.keys())

    group = {i: i for i, *_ in rows}
    for i in bags:
        for j in bags:
            if j < i and bags[i].keys() & bags[j].keys() and alike(bags[i], bags[j]) >= 0.8:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    assert dict(map(tuple, near_duplicates.duplicate_groups(documents).collect())) == group
    assert near_duplicates.duplicate_groups(nothing).count() == 0
    kept = near_duplicates.distinct_documents(documents)
    assert kept.columns == documents.columns and kept.count() == len(set(group.values()))


def test_one_row_stays_of_copies_with_equal_or_no_ids(spark):
    rng = random.Random(6)
    a, b, c, d = (prose(rng, 80) for _ in range(4))
    rows = [(1, a), (1, a), (None, a), (None, b), (None, b), (3, c), (2, c + " end"), (2, d), (None, None)]
    kept = near_duplicates.distinct_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, a), (None, b), (2, c + " end"), (2, d), (None, None)])


def test_leftover_pairs_of_a_large_bucket(spark):
    """Every similar pair of a bucket is found, repeats of shingles included, and few others."""
    rng, bags = np.random.default_rng(5), []
    for i in range(90):
        bag = np.arange(1, 151) + 1000 * (i % 3)  # three texts, each much copied and changed
        changed = rng.choice(150, rng.integers(0, 45), replace=False)
        bag[changed] = rng.integers(10_000, 11_500, len(changed))
        bags.append(np.sort(np.concatenate([bag, np.repeat(bag[:5], 4 * (i % 2))])).astype(np.uint32))
    rows = [(i, bytearray(b.tobytes()), len(np.unique(b)), len(np.unique(b)) == len(b)) for i, b in enumerate(bags)]
    texts = spark.createDataFrame(rows, "node long, bag binary, size long, plain boolean")
    found = near_duplicates._remaining_pairs(texts.selectExpr("1L bucket", "node", "node root"), texts, 0.8).collect()
    similar = {(a, b) for b in range(90) for a in range(b) if near_duplicates.similarity(bags[a], bags[b]) >= 0.8}
    assert len(similar) > 50 and similar <= {tuple(r) for r in found}
    assert len(found) < 90 * 89 / 4


def test_leftover_pairs_are_ruled_out_without_rare_shingles(spark):
    """Texts of common shingles only, most of them too different: pairs come up once, and few but the similar ones."""
    rng, bags = np.random.default_rng(7), []
    for i in range(90):
        bag = rng.choice(250, 150, replace=False) if i % 9 else np.r_[0:145, rng.choice(np.arange(145, 250), 5, replace=False)]
        bags.append(np.sort(np.concatenate([bag, np.repeat(bag[:2], i % 3)])).astype(np.uint32))
    rows = [(i, bytearray(b.tobytes()), len(np.unique(b)), len(np.unique(b)) == len(b)) for i, b in enumerate(bags)]
    texts = spark.createDataFrame(rows, "node long, bag binary, size long, plain boolean")
    placed = texts.selectExpr("explode(array(1L, 2L, 3L)) bucket", "node", "node root")
    found = near_duplicates._remaining_pairs(placed, texts, 0.8).collect()
    similar = {(a, b) for b in range(90) for a in range(b) if near_duplicates.similarity(bags[a], bags[b]) >= 0.8}
    assert len(similar) > 30 and similar <= {tuple(r) for r in found}
    assert len(found) < 2 * len(similar)


def test_registers_estimate_weighted_similarity():
    rng = np.random.default_rng(3)
    one, other = np.repeat(np.arange(1, 60), rng.integers(1, 4, 59)), np.repeat(np.arange(15, 75), rng.integers(1, 4, 60))
    hashes = np.concatenate([one, other]).astype(np.uint64)
    registers = near_duplicates.signatures(hashes, np.repeat([0, 1], [len(one), len(other)]), 2, 4096)
    exact = near_duplicates.similarity(one.astype(np.uint32), other.astype(np.uint32))
    assert abs((registers[0] == registers[1]).mean() - exact) < 0.04


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {tuple(r) for r in components(links).collect()} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}


def test_merging_groups_follows_only_links_between_them(spark, monkeypatch):
    followed, plain = [], groups.components
    monkeypatch.setattr(groups, "components", lambda links: followed.append(links.where("a_root != b_root").count()) or plain(links))
    before = spark.createDataFrame([(i, i // 10 * 10) for i in range(40)], "node long, root long")
    links = spark.createDataFrame([(i, i + 1) for i in range(9)] + [(5, 15), (12, 17)], "a long, b long")
    after = groups.merged(before, links).collect()
    assert sorted(map(tuple, after)) == [(i, 0 if i < 20 else i // 10 * 10) for i in range(40)]
    assert followed == [1]


@pytest.mark.parametrize("block", [1 << 20, 600])
def test_benchmark_leaks(spark, documents, rows, block):
    items = [(1, " ".join(rows[3][1].split()[:25])), (2, rows[2][1].upper()), (3, "word"), (4, None), (5, "never seen"), (None, rows[4][1]), (2, rows[2][1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    patterns: dict[tuple, set] = {}
    for i, t in items:
        if w := lowered(t):
            n = min(10, len(w))
            for k in range(len(w) - n + 1):
                patterns.setdefault(tuple(w[k:k + n]), set()).add(i)
    expected = set()
    for i, t, *_ in rows:
        words, hit, found = lowered(t), set(), set()
        for n in {len(p) for p in patterns}:
            for k in range(len(words) - n + 1):
                if own := patterns.get(tuple(words[k:k + n])):
                    hit.update(range(k, k + n))
                    found |= own
        expected.add((i, len(words), len(hit), tuple(sorted(str(f) for f in found if f is not None))))
    got = benchmark_leaks.find_leaks(documents, benchmark, ["doc_id"], block_bytes=block).collect()
    assert {(r.document.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in got} == expected


def test_licenses():
    base, found = license_scan.scan("released under the gnu lesser general public license version 3 or the mit license mit license")
    assert base == [(5, "gpl"), (12, "mit"), (14, "mit")]
    assert [label for *_, label, _ in found] == ["lgpl-3.0", "mit", "mit"]
    assert license_scan.scan("spdx license identifier bsd 3 clause")[1][0][2:] == ("bsd-3-clause", 1.0)
    assert license_scan.scan("a submit license") == ([], [])
    assert all(license_scan.scan(f"{space}mit license{space}") == ([], []) for space in "\u00a0\u0085\u3000")


def test_license_table(spark, nothing):
    texts = [None, "Under the MIT\nLicense, or\tApache-License!", "No such word; só\u00a0there", "a \u00a0MIT license"]
    found = license_scan.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ["doc_id"])
    assert {r.document.doc_id: tuple(r)[1:7] for r in found.collect()} == {
        0: (0, 0, None, None, "", ""), 1: (7, 2, 2, 5, "apache,mit", "apache,mit"), 2: (4, 0, None, None, "", ""), 3: (3, 0, None, None, "", "")}
    assert license_scan.find_licenses(nothing, nothing.columns).count() == 0


def test_secrets(spark):
    # made-up credentials, for this test only
    rng = random.Random(1)
    token = "".join(rng.choice("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghkmnpqrstuvwxyz0123456789") for _ in range(40))
    text = f"é {prose(rng, 50)} Password = 'abc123xyz' AKIA{'Q7' * 9} {'0f' * 14} {token} ordinarylongidentifier"
    documents = spark.createDataFrame([(1, text, 5), (2, None, 5), (3, prose(rng, 900), 5)], "doc_id long, text string, secrets int")
    ratios = secret_scan.train_models(documents.where("doc_id != 1"))
    spans = {r.document.doc_id: [(s.kind, text[s.start:s.end]) for s in r.secrets] for r in secret_scan.find_secrets(documents, ratios, ["doc_id"]).collect()}
    assert spans[1] == [("assign", "Password = 'abc123xyz"), ("access", f"AKIA{'Q7' * 9}"), ("hex", "0f" * 14), ("random", token)]
    assert spans[2] == spans[3] == []
    clean = {r.doc_id: r.text for r in secret_scan.without_secrets(documents).collect()}
    assert clean[1].count("[secret]") >= 3 and "abc123xyz" not in clean[1] and clean[1].startswith("é ") and clean[1].endswith("ordinarylongidentifier")
    assert clean[2] is None


def test_text_statistics(documents, rows):
    expected = set()
    for i, t, *_ in rows:
        words = PLAIN.findall(t or "")
        count, hit = Counter(zip(words, words[1:], words[2:])), set()
        for k in range(len(words) - 2):
            if count[tuple(words[k:k + 3])] > 1:
                hit.update((k, k + 1, k + 2))
        lines = [x for x in (t or "").split("\n") if PLAIN.search(x)]
        expected.add((i, len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(hit)))
    got = quality_rules.text_statistics(documents, ["doc_id"]).select("document.doc_id", *quality_rules.COUNTS[:5])
    assert set(map(tuple, got.collect())) == expected


def test_rules_are_learned_in_order():
    rng = np.random.default_rng(5)
    x = {"a": rng.random(3000), "b": rng.random(3000), "noise": rng.random(3000)}
    poor = (x["a"] > 0.9) | ((x["b"] < 0.2) & (x["a"] < 0.5))
    rules = quality_rules.learn_rules(x, poor)
    named = np.any([quality_rules._covers(r, x, 3000) for r in rules], axis=0)
    assert (named == poor).mean() > 0.98
    assert quality_rules.learn_rules(x, np.zeros(3000, bool)) == []


def test_mix_meets_targets(spark, nothing):
    rng = random.Random(2)
    rows = [(i, prose(rng, rng.randint(1, 60)), rng.choice(["a"] * 6 + ["b", "c", None])) for i in range(900)] + [(-1, None, "a")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = source_mix.mix_plan(documents).collect()
    size, weight = Counter(), {"a": 5, "b": 2, "c": 1, None: 5}
    for _, t, s in rows:
        size[s] += len((t or "").split())
    target, open_ = {}, set(size)
    while open_:  # deal out by weight, cap, and deal the rest again
        level = (sum(size.values()) - sum(target.values())) / sum(weight[s] for s in open_)
        over = {s for s in open_ if level * weight[s] > 3 * size[s]}
        target |= {s: 3 * size[s] for s in over} if over else {s: level * weight[s] for s in open_}
        open_ = open_ - over if over else set()
    taken = Counter()
    for r in plan:
        assert r.target == pytest.approx(target[r.source]) and r.source_size == size[r.source] and 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size
    assert all(taken[s] == pytest.approx(target[s], rel=0.05) for s in size)
    assert sorted(map(str, source_mix.mix_plan(documents.repartition(7)).collect())) == sorted(map(str, plan))
    assert source_mix.mixed_documents(documents).count() == sum(r.copies for r in plan)
    assert source_mix.mix_plan(nothing).count() == 0


def test_rows_with_equal_or_no_ids_are_mixed_each(spark):
    rng = random.Random(3)
    rows = [(rng.choice([None, 1, 2, i]), prose(rng, rng.randint(1, 60)), rng.choice("aaaabc")) for i in range(300)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    planned = Counter()
    for r in source_mix.mix_plan(documents, keep=("text",)).collect():
        planned[r.doc_id, r.text, r.source] += r.copies
    mixed = Counter(map(tuple, source_mix.mixed_documents(documents.repartition(5)).collect()))
    assert mixed == +planned and any(doc_id is None for doc_id, *_ in mixed)


def test_texts_stay_in_place_when_rows_are_picked(spark):
    """Picking 20,000 rows takes a table small enough to broadcast, so their texts are not shuffled."""
    documents = spark.range(20_000).selectExpr("id doc_id", "concat('word ', id) text", "'a' source")
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "30000")
    try:
        mixed = source_mix.mixed_documents(documents)
        assert "SortMergeJoin" not in mixed._jdf.queryExecution().executedPlan().toString()
        assert mixed.count() == mixed.distinct().count() == 20_000
    finally:
        spark.conf.set(setting, before)


def test_toxicity_on_held_out_rows(spark):
    # invented texts; "zugblat" stands for a slur
    rng = random.Random(4)
    rows = [(i, " ".join(w if i % 4 or k % 25 else "zugblat" for k, w in enumerate(prose(rng, 100).split())), int(i % 4 == 0)) for i in range(600)]
    documents = spark.createDataFrame([*((i, t) for i, t, _ in rows), (9999, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows if i < 400], "doc_id long, toxic int")
    models, curve = toxicity.train(documents, labels)
    score = {r.document.doc_id: r.score for r in toxicity.toxicity(documents, models, curve, ["doc_id"]).collect()}
    assert np.mean([(score[i] >= toxicity.TOXIC_SCORE) == bool(x) for i, _, x in rows if i >= 400]) > 0.95
    assert 0 <= score[9999] < toxicity.TOXIC_SCORE


def test_a_common_insult_is_learned(spark):
    """Made-up texts: the toxic ones hold one phrase, always after the same words, in otherwise ordinary prose."""
    rng = random.Random(8)
    rows = [(i, " ".join([prose(rng, 40), "you are a moron" if i % 2 else "you are a friend", prose(rng, 40)]), i % 2) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    models, curve = toxicity.train(table.select("doc_id", "text"), table.where("doc_id < 400").select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in toxicity.toxicity(table, models, curve, ["doc_id"]).select("document.doc_id", "score").collect()}
    called = [i for i in range(400, 600) if scores[i] >= toxicity.TOXIC_SCORE]
    assert sum(i % 2 for i in called) >= 95 and sum(i % 2 == 0 for i in called) <= 2


def test_repeats_of_rows_that_share_an_id(spark):
    rng = random.Random(9)
    passage = prose(rng, 120)
    rows = [(1, passage), (2, passage + " end"), (2, "short"), (3, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert repeats.cut_repeated_bytes(table).count() == repeats.cut_repeated_words(table).count() == 4


def test_urls(spark):
    urls = ["https://A.Example.net/en/1?q", "http://example.net/de/", "x://example.com/de/a#b", "http://www.good.org/fr/", "http://bad.biz/1",
            "http://badexample.net", None, "no scheme", "http://b.net?x=/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([("bad.biz", 1)] * 200 + [("www.good.org", 0)] * 400 + [("new.biz", 1)], "host string, poor int")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_reputation.judge_urls(pages, url_reputation.host_reputation(outcomes)).collect()}
    assert got == {
        0: ("a.example.net", "/en/1", "example.net/en/", "allow"), 1: ("example.net", "/de/", "net/", "block"),
        2: ("example.com", "/de/a", "example.com/de/", "block"), 3: ("www.good.org", "/fr/", "org/fr/", "allow"),
        4: ("bad.biz", "/1", None, "block"), 5: ("badexample.net", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
        8: ("b.net", "", None, "allow")}
