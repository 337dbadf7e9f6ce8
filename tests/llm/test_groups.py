"""Similarity join, conversation trie and spelling variants against brute-force versions, on small tables built here."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from panelkit.llm import conversation_trie, shingle_join, spelling_variants

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def family(conv_id):
    return conv_id - F.pmod(conv_id, F.lit(5)), F.crc32(conv_id.cast("string").cast("binary")) % 9


def plain_trie(rows):
    turns = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    turns = {c: [(r, t) for _, r, t in sorted(v)] for c, v in turns.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(turns):
        head = zlib.crc32(str(c).encode()) % 9
        rebuilt = tuple(turns.get(c - c % 5, [])[:head] + turns[c][head:])
        for d in range(len(rebuilt) + 1):
            members[rebuilt[:d]].append(c)
        ends[rebuilt].append(c)
    children, leaves, saved = Counter(k[:-1] for k in members if k), Counter(), Counter()
    for node, convs in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted((c[0], len(n), members[n[:-1]][0] if n else None, len(c), children[n], leaves[n], saved[n],
                   hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n, c in members.items())


@pytest.mark.parametrize("bases", [conversation_trie.BASES, (1, 1)])  # 1 ignores the order of turns, so products clash
def test_prefix_trie(spark, bases):
    """Made-up turns: long and short conversations, one that fills several tasks, many equal ones, ties and nulls."""
    rng = random.Random(1)
    rows = [(c, t, rng.choice("ua"), rng.choice(["x", "yé", None])) for c in range(60) for t in range(rng.choice([1, 3, 9, 30]))]
    rows += [(7, t, "u", "x") for t in range(150)] + [(10_000 + i, 0, "u", "same") for i in range(6_000)]
    rows += [(61, None, None, "b"), (61, None, None, "a"), (61, 1, "u", "z"), (61, 1, "u", "z"), (None, 1, "u", "left out"), (63, 0, "u", "word " * 50_000)]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn int, role string, text string, depth string").repartition(13)
    small = {"spark.sql.execution.arrow.maxRecordsPerBatch": "100", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in small}
    for k, v in small.items():
        spark.conf.set(k, v)
    try:
        assert sorted(map(tuple, conversation_trie.prefix_trie(table, family, bases).collect())) == plain_trie(rows)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_prefix_trie_without_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert conversation_trie.prefix_trie(empty, family).count() == 0


def shingle_set(text):
    words = [w for w in re.split("[\x20\x09-\x0D]+", (text or "").translate(LOWER)) if w]
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


@pytest.mark.parametrize("seed", [1, 2])
def test_similar_groups(spark, seed):
    """Made-up texts of all lengths with up to five edits, many of them just above or below the limit."""
    rng, words = random.Random(seed), [f"w{i}" for i in range(3000)]
    base = [[rng.choice(words) for _ in range(rng.choice([0, 1, 4, 6, 8, 9, 12, 18, 20, 25, 40, 70, 100, 200, 500]))] for _ in range(60)]
    rows = []
    for i in range(1200):
        text = list(rng.choice(base[:8] if i % 3 == 0 else base))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 5])):
            at, kind = rng.randrange(len(text) + 1), rng.random()
            text[at:at + (kind < 0.7)] = [rng.choice(words)] if kind < 0.4 or kind > 0.7 else []
        rows.append((i, " ".join(text) if text or i % 2 else None, "clash"))
    rows += [(5000, "long " * 40_000, "clash"), (5001, " \n\t", "clash"), (5002, "Ünï Ab\x0bcd", "clash"), (5003, "Ünï ab cd", "clash"), (None, "Ünï ab cd", "clash")]
    sets, parent, holders = {i: shingle_set(t) for i, t, _ in rows if i is not None}, {}, defaultdict(list)

    def root(i):
        while parent.get(i, i) != i:
            i = parent[i]
        return i
    for i, own in sets.items():
        for j, common in Counter(j for s in own for j in holders[s]).items():
            if 100 * common >= 80 * (len(own) + len(sets[j]) - common):
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
        for s in own:
            holders[s].append(i)
    expected = sorted([(i, len(s), root(i)) for i, s in sets.items()] + [(-1, 1, 5002)])
    table = spark.createDataFrame(rows, "doc_id long, text string, size string").repartition(5)
    assert sorted((-1 if r[0] is None else r[0], *r[1:]) for r in shingle_join.similar_groups(table).collect()) == expected
    if seed == 1:
        assert shingle_join.similar_groups(table.limit(0)).count() == 0


def test_large_group_of_texts_below_the_limit(spark, monkeypatch):
    """Made-up copies of one text, each with six other words: few pairs are similar, and few are compared."""
    rng, compared = random.Random(3), []
    base, rows = [f"w{i}" for i in range(150)], []
    for i in range(300):
        text = list(base)
        for at in rng.sample(range(150), 6):
            text[at] = f"x{rng.randrange(20)}"
        rows.append((i, " ".join(text)))
    check = shingle_join._linked
    monkeypatch.setattr(shingle_join, "_linked", lambda pairs, sets: compared.append(pairs.count()) or check(pairs, sets))
    sets, least = [shingle_set(t) for _, t in rows], list(range(300))
    similar = [(a, b) for b in range(300) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in range(300):
        for a, b in similar:
            least[a] = least[b] = min(least[a], least[b])
    found = shingle_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [(i, len(sets[i]), least[i]) for i in range(300)]
    assert sum(compared) < 3 * 300 + len(similar)


def edits(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + c + b for a, b in cuts for c in letters}) - {word}


def plain_forms(counts):
    letters = set("".join(counts))
    near = {w: edits(w, letters) & counts.keys() for w in counts}
    form = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: f if f and counts[f] >= 10 * counts[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w
    return sorted(((w, n, len(near[w]), form[w] or "", counts[form[w]] if form[w] else 0, root(w)) for w, n in counts.items()))


def test_spelling_variants(spark):
    """Made-up words with edits, counted in texts where one word of 31 loses a letter."""
    rng = random.Random(4)
    stems = ["".join(rng.choice("abéü") for _ in range(rng.randint(6, 9))) for _ in range(40)]
    words = stems * 60 + [w for s in stems for w in rng.sample(sorted(edits(s, "abé")), 12) for _ in range(rng.choice([1, 2, 5]))]
    rng.shuffle(words)
    rows = [(i, " ".join(words[k:k + 50]).title() + "1x2_") for i, k in enumerate(range(0, len(words), 50))] + [(900, None), (901, ""), (902, "×÷" * 4 + " ×÷" + "×÷" * 3)]
    counts = Counter()
    for i, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(LOWER)
            h = zlib.crc32(f"{i}:{run}".encode())
            counts[run[:h % len(run)] + run[h % len(run) + 1:] if h % 31 == 0 else run] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    vocabulary = spelling_variants.vocabulary(spelling_variants.altered_words(spark.createDataFrame(rows, "doc_id long, text string")))
    assert dict(map(tuple, vocabulary.collect())) == counts
    got = spelling_variants.spelling_forms(vocabulary).select("word", "n", "n_near", F.coalesce("form", F.lit("")), F.coalesce("form_n", F.lit(0)), "root")
    assert sorted(map(tuple, got.collect())) == plain_forms(counts)


def test_spelling_chains_and_blocks(spark):
    """A chain of ever more frequent forms, an empty vocabulary, and groups compared in small blocks."""
    chain = {"aaaaaaa": 1, "aaaaaab": 10, "aaaaabb": 100, "aaaabbb": 1000, "aaaabbbb": 10_000, "zzzzzzz": 3}
    words = spark.createDataFrame(list(chain.items()), "word string, n long")
    got = {r.word: (r.form, r.root) for r in spelling_variants.spelling_forms(words).collect()}
    assert got == {w: (plain[3] or None, plain[5]) for w, *_ in chain.items() for plain in plain_forms(chain) if plain[0] == w}
    assert got["aaaaaaa"] == ("aaaaaab", "aaaabbbb")
    assert spelling_variants.spelling_forms(words.limit(0)).count() == 0
    pairs = {tuple(r) for r in spelling_variants.near_words(words).collect()}
    assert pairs == {tuple(r) for r in spelling_variants.near_words(words, block=1).collect()} and len(pairs) == 8
