"""Whole jobs over small tables on disk, every fixed column against a plain restatement of its rule."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from panelkit.llm import (benchmark_leaks, license_scan, quality_rules, repeats, secret_scan, source_mix, toxicity,
                          url_reputation)
from tests.llm.test_text_operators import ALNUM, PLAIN, prose

LICENSES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# made-up credentials that only look like real ones
SECRETS = ['password = "hunter2-hunter2"', "API_KEY: abc", "token=abcdef", "AKIA" + "Q7" * 9, "AKIA12", "0123456789abcdef" * 2, "secret: 'deadbeefdeadbeefdeadbeef'"]
KINDS = {"assign": (r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A, lambda m: len(m[2]) >= 6),
         "access": (r"AKIA[A-Z0-9]+", 0, lambda m: len(m[0]) >= 20), "hex": (r"[0-9a-f]+", 0, lambda m: len(m[0]) >= 24)}


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """(folder, documents by id, benchmark items, urls) with nulls, empty texts, copies, ties and an extra column."""
    rng = random.Random(11)
    items = [(f"i{k}", prose(rng, n)) for k, n in enumerate([40, 12, 10, 4])] + [("empty", ""), (None, None), ("i0", prose(rng, 15))]
    passage = prose(rng, 100)
    texts = [prose(rng, rng.choice([8, 70, 150, 400])) for _ in range(50)]
    texts += [f"{prose(rng, 60)} {passage} {prose(rng, 30)}" for _ in range(3)] + [texts[3], texts[3], None, "", " \n", "word"]
    texts += [f"{prose(rng, 60)}\nthe MIT License\nApache  license, GNU General Public\nLicense mit-license mitlicense\n{prose(rng, 9)}",
              f"{prose(rng, 70)} {items[0][1]} {prose(rng, 3)}", f"{items[1][1].upper()}", items[3][1], "same line\nsame line\n\nsame line\n" * 30,
              f"{prose(rng, 55)}\n" + "\n".join(SECRETS), "a | b # c $ d " * 20, "ab cd ef gh " * 4000]
    rng.shuffle(texts)
    rows = [(k, t, rng.choice(["a", "b", "c", None]), "en", len(t or ""), "x") for k, t in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("tables"))
    urls = ["https://WWW.Example.net/en/a?q", "http://net/", "https://example.net/de", "ftp://a.example.com/de/x#y", "http://org/fr/", "http://notorg/fr/", "nothing", None, "x://"]
    made = {"documents": (rows, "doc_id long, text string, source string, lang string, n_chars long, row string"),
            "benchmark": (items, "item_id string, text string"),
            "labels": ([(k, k % 2, int(k % 5 == 0)) for k in range(0, len(rows), 2)], "doc_id long, quality int, toxic int"),
            "pages": ([(k, u, "<p>some text</p>") for k, u in enumerate(urls)], "page_id long, url string, html string")}
    for name, (data, schema) in made.items():
        spark.createDataFrame(data, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder, {r[0]: r[1] for r in rows}, items, urls


def test_leak_report(spark, tables):
    folder, docs, items, _ = tables
    windows = defaultdict(set)
    for item, text in items:
        w = ALNUM.findall(lower(text))
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k:k + 10])].add(item)
    found = set()
    for r in benchmark_leaks.benchmark_leaks(spark, folder).collect():
        w = ALNUM.findall(lower(docs[r.doc_id]))
        hit, held = set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k:k + n]) in windows:
                    hit |= set(range(k, k + n))
                    held |= windows[tuple(w[k:k + n])]
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (len(w), len(hit), len(held), sha(",".join(sorted(held))), bool(hit)), r.doc_id
        found.add(r.doc_id)
    assert found == set(docs)


def test_license_report(spark, tables):
    folder, docs, *_ = tables
    rows = license_scan.license_scan(spark, folder).collect()
    assert {r.doc_id for r in rows} == set(docs)
    for r in rows:
        w = ALNUM.findall(lower(docs[r.doc_id]))
        places = [(k, label) for phrase, label in LICENSES.items() for k in range(len(w)) if w[k:k + phrase.count(" ") + 1] == phrase.split()]
        starts, labels = [k for k, _ in places], {label for _, label in places}
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(w), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted(labels)) and labels <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_quality_report(spark, tables):
    folder, docs, *_ = tables
    rows = quality_rules.quality_verdicts(spark, folder).collect()
    assert {r.doc_id for r in rows} == set(docs)
    for r in rows:
        text = docs[r.doc_id] or ""
        w, lines = PLAIN.findall(text), [x for x in text.split("\n") if PLAIN.search(x)]
        triples = Counter(zip(w, w[1:], w[2:]))
        again = {k + j for k in range(len(w) - 2) if triples[tuple(w[k:k + 3])] > 1 for j in range(3)}
        failed = len(w) < 50 or 100 * len(again) > 50 * len(w)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again), failed)
        assert not (failed and r.kept)


def test_mix_report(spark, tables):
    folder, docs, *_ = tables
    rows = source_mix.source_mix(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(docs)
    for r in rows:
        assert r.size == len(PLAIN.findall(docs[r.doc_id] or "")) and r.taken <= 3 * r.size and r.target <= 3 * r.source_size
        assert r.taken % max(r.size, 1) == 0


def test_secret_report(spark, tables):
    folder, docs, *_ = tables
    rows = secret_scan.secret_scan(spark, folder).collect()
    assert {r.doc_id for r in rows} == set(docs)
    for r in rows:
        found = [(m.start(), n, f"{kind}:{m.start()}:{m.end()}") for n, (kind, (rule, flags, fits)) in enumerate(KINDS.items())
                 for m in re.finditer(rule, docs[r.doc_id] or "", flags) if fits(m)]
        base = [span for *_, span in sorted(found)]
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(n == k for _, n, _ in found) for k in range(3)]
        assert r.base_sha256 == sha(",".join(base)) and set(base) <= set(r.spans.split(",")) | {""}


def test_repeat_reports(spark, tables):
    folder, docs, *_ = tables
    first, words = {}, {i: PLAIN.findall(t or "") for i, t in docs.items()}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k:k + 13]), i)
    for r in repeats.repeated_words(spark, folder).collect():
        w = words[r.doc_id]
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < r.doc_id for j in range(13)}
        assert (r.n_words, r.n_removed, r.kept_sha256) == (len(w), len(gone), sha(" ".join(x for k, x in enumerate(w) if k not in gone)))
    data = {i: (t or "").encode() for i, t in docs.items()}
    times = Counter(hash(b[k:k + 400]) for b in data.values() for k in range(len(b) - 399))
    for r in repeats.repeated_bytes(spark, folder).collect():
        b, kept, spans, end = data[r.doc_id], bytearray(), 0, 0
        for k in range(len(b)):
            if k + 400 <= len(b) and times[hash(b[k:k + 400])] > 1:
                spans += end < k or not end
                end = k + 400
            if k >= end:
                kept.append(b[k])
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (len(b), len(b) - len(kept), spans, sha(bytes(kept))), r.doc_id


def test_toxicity_and_url_reports(spark, tables):
    import zlib
    folder, docs, _, urls = tables
    rows = toxicity.toxicity_scores(spark, folder).collect()
    assert {r.doc_id for r in rows} == set(docs)
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.7)
    got = {urls[r.page_id]: (r.host, r.path, r.rule) for r in url_reputation.url_verdicts(spark, folder).collect()}
    assert got == {urls[0]: ("www.example.net", "/en/a", "example.net/en/"), urls[1]: ("net", "/", "net/"), urls[2]: ("example.net", "/de", "net/"),
                   urls[3]: ("a.example.com", "/de/x", "example.com/de/"), urls[4]: ("org", "/fr/", "org/fr/"), urls[5]: ("notorg", "/fr/", None),
                   urls[6]: ("", "", None), None: ("", "", None), urls[8]: ("", "", None)}


def test_pipeline(spark, tables):
    folder, docs, items, _ = tables
    mixed = corpus_pipeline.run(spark, folder)
    assert mixed.columns[:3] == ["doc_id", "text", "source"] and "row" in mixed.columns
    rows = mixed.collect()
    assert rows and {r.doc_id for r in rows} <= set(docs)
    assert not any(items[0][1] in r.text or "hunter2-hunter2" in r.text for r in rows)
    kept = {r.doc_id for r in rows}
    assert len({docs[i] for i in kept}) == len(kept)
