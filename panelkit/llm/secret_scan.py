"""Secret scan: fixed patterns, and character Markov models that tell random strings from identifiers.

Both models hold how often a character follows another. The model of random strings is trained on the
values that the fixed patterns find, the model of ordinary identifiers on all other words of letters and
digits; every text of the corpus is counted. A long word that no pattern covers is a secret when it is
much likelier under the first model than under the second.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.words import Words, annotate
from panelkit.sources.tables import read_table

#: kind: (expression, group whose length counts, least length), in the order in which ties are listed.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}
_ASSIGN_HINTS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_BYTES = np.arange(256)
_HEX = np.isin(_BYTES, list(b"0123456789abcdef"))
_ALPHABET = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_CODES = np.zeros(256, np.intp)
_CODES[list(_ALPHABET)] = np.arange(1, len(_ALPHABET) + 1)
_SIZE = len(_ALPHABET) + 1

#: Shorter words are never judged by the models.
LEAST_LENGTH = 16
#: A word is a secret when its log-likelihood ratio is above this for each character.
LEAST_RATIO = 0.5


def pattern_spans(text: str) -> list[tuple[int, str, int, int]]:
    """(start, kind, end, start of the value) of the patterns' matches, in order."""
    order = list(PATTERNS)
    found = [(m.start(), order.index(kind), m.end(), m.start(group)) for kind, (pattern, group, least) in PATTERNS.items()
             for m in pattern.finditer(text) if len(m[group]) >= least]
    return [(start, order[k], end, value) for start, k, end, value in sorted(found)]


def _hinted(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each document may hold a match of a pattern."""
    raw = data.tobytes()
    lower = raw.lower()
    hits = np.array([any(lower.find(h, a, b) >= 0 for h in _ASSIGN_HINTS) or raw.find(b"AKIA", a, b) >= 0
                     for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())], bool)
    runs = Words(data, offsets, _HEX, lower=False)
    hits[runs.owners()[runs.ends - runs.starts >= PATTERNS["hex"][2]]] = True
    return hits


def _candidates(data: np.ndarray, offsets: np.ndarray) -> Words:
    return Words(data, offsets, _CODES > 0, lower=False)


def _pairs(data: np.ndarray, words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all neighbouring characters within the chosen words, and where each word's begin."""
    starts, lengths = words.starts[chosen], (words.ends - words.starts)[chosen] - 1
    first = np.cumsum(lengths) - lengths
    at = np.arange(lengths.sum()) + np.repeat(starts - first, lengths)
    return _CODES[data[at]] * _SIZE + _CODES[data[at + 1]], first


def _count(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
    """Character pairs of the patterns' values and of all other words of at least two characters."""
    words = _candidates(data, offsets)
    pairs, _ = _pairs(data, words, np.flatnonzero(words.ends - words.starts > 1))
    every, secret = np.bincount(pairs, minlength=_SIZE ** 2), np.zeros(_SIZE ** 2, np.int64)
    for i in np.flatnonzero(_hinted(data, offsets)):
        text = data[offsets[i]:offsets[i + 1]].tobytes().decode()
        for _, _, end, value in pattern_spans(text):
            codes = _CODES[np.frombuffer(text[value:end].encode(), np.uint8)]
            np.add.at(secret, codes[:-1] * _SIZE + codes[1:], 1)
    return [pa.array([x, *[None] * (len(offsets) - 2)], pa.list_(pa.int64())) for x in (secret, np.maximum(every - secret, 0))]


def train_models(documents: DataFrame) -> np.ndarray:
    """Log-likelihood ratio, random string to identifier, of every pair of neighbouring characters.

    Counts come from all texts and are added up by Spark; only the sums, one for each pair of characters,
    reach the driver. Without any known
    secret, random strings pair all characters alike.
    """
    counts = annotate(documents, ["doc_id"], _count, "secret array<long>, other array<long>").where("secret is not null")
    each = counts.select(F.posexplode(F.arrays_zip("secret", "other")).alias("pair", "n"))
    sums = each.groupBy("pair").agg(F.sum("n.secret").alias("secret"), F.sum("n.other").alias("other")).collect()
    tables = np.zeros((2, _SIZE, _SIZE))
    for pair, secret, other in sums:
        tables[:, pair // _SIZE, pair % _SIZE] = secret, other
    tables[0] += 5  # random strings may pair any characters, identifiers mostly common ones
    common = tables[1].sum(axis=0) + 1
    tables[1] += 20 * common / common.sum()
    tables /= tables.sum(axis=2, keepdims=True)
    return np.log(tables[0] / tables[1]).ravel()


def find_secrets(documents: DataFrame, ratios: np.ndarray, keep: list[str], least_ratio: float = LEAST_RATIO) -> DataFrame:
    """(document, secrets): an array of (start, kind, end) for every document, in characters.

    Kinds are those of the patterns and ``random`` for words that only the models find. Null and empty
    texts have none; repeated rows are each scanned.
    """
    def work(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        words = _candidates(data, offsets)
        chosen = np.flatnonzero(words.ends - words.starts >= LEAST_LENGTH)
        pairs, first = _pairs(data, words, chosen)
        if len(chosen):
            lengths = (words.ends - words.starts)[chosen]
            chosen = chosen[np.add.reduceat(ratios[pairs], first) > least_ratio * lengths]
        owners = words.owners()[chosen]
        hinted = _hinted(data, offsets)
        hinted[owners] = True
        rows: list[list[dict]] = [[] for _ in hinted]
        for i in np.flatnonzero(hinted):
            text = data[offsets[i]:offsets[i + 1]]
            characters = np.concatenate([[0], np.cumsum((text & 0xC0) != 0x80)])  # before each byte
            own = chosen[slice(*np.searchsorted(owners, [i, i + 1]))]
            starts, ends = (characters[x[own] - offsets[i]] for x in (words.starts, words.ends))
            spans = [(start, kind, end) for start, kind, end, _ in pattern_spans(text.tobytes().decode())]
            if spans:  # of the spans that begin before a word ends, does one end after it begins?
                before = np.searchsorted([s for s, _, _ in spans], ends)
                reach = np.maximum.accumulate([0, *(e for _, _, e in spans)])
                starts, ends = (x[reach[before] <= starts] for x in (starts, ends))
            spans += [(a, "random", b) for a, b in zip(starts.tolist(), ends.tolist())]
            rows[i] = [{"start": a, "kind": kind, "end": b} for a, kind, b in sorted(spans, key=lambda x: x[0])]
        kind = pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())])
        return [pa.array(rows, pa.list_(kind))]

    return annotate(documents, keep, work, "secrets array<struct<start:long,kind:string,end:long>>")


def without_secrets(documents: DataFrame) -> DataFrame:
    """The documents with every secret in their texts replaced by ``[secret]``; all columns are kept.

    Where two secrets overlap, the text from the first one's start to the last one's end is replaced once.
    """
    found = find_secrets(documents, train_models(documents), documents.columns)
    # walk through the spans in order: the text up to each one, then the mark, unless it began inside the last
    step = F.aggregate(
        "secrets", F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at")),
        lambda state, s: F.struct(
            F.when(s["start"] >= state["at"], F.concat(state["done"], F.substring("document.text", state["at"] + 1, s["start"] - state["at"]), F.lit("[secret]")))
            .otherwise(state["done"]).alias("done"), F.greatest(state["at"], s["end"]).alias("at")),
        lambda state: F.concat(state["done"], F.substring("document.text", state["at"] + 1, F.length("document.text"))))
    text = F.when(F.size("secrets") == 0, F.col("document.text")).otherwise(step)
    return found.select(*[text.alias("text") if c == "text" else F.col(f"document.`{c}`") for c in documents.columns])


def _listed(secrets: Column) -> Column:
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: how many of each pattern, and all spans."""
    documents = read_table(spark, base_dir, "documents")
    found = find_secrets(documents, train_models(documents), ["doc_id"])
    kinds = F.transform("secrets", lambda s: s["kind"])
    count = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    base = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("document.doc_id", *count, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
