"""Benchmark decontamination: find benchmark passages in documents by Wu-Manber search over words.

Every ten consecutive words of a benchmark item are a pattern (a shorter item is one pattern). A table
tells for each pair of words how far its last word stands from the end of a pattern, at least; pairs that
no pattern has let the search jump almost a whole pattern ahead. Where the distance is zero, the patterns
that end in this pair are compared word by word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.tables import stored
from panelkit.llm.words import ALNUM, Words, annotate, mix
from panelkit.sources.tables import read_table

WINDOW = 10
#: Bytes of benchmark text searched for in one pass over the documents; this bounds what is broadcast.
BLOCK_BYTES = 16 << 20
#: A search position serves so many words, so that many positions move at once.
STRETCH = 256


class PatternSet:
    """Wu-Manber tables for patterns of one length, given as rows of word hashes with their items."""

    def __init__(self, patterns: np.ndarray, items: np.ndarray):
        self.length = patterns.shape[1]
        ends = self._pairs(patterns[:, -1], patterns[:, -2] if self.length > 1 else None)
        order = np.argsort(ends, kind="stable")
        self.ends, self.patterns, self.items = ends[order], patterns[order], items[order]
        self.bits = np.uint64(64 - max(10, int(8 * patterns.size).bit_length()))
        self.shifts = np.full(1 << (64 - int(self.bits)), max(1, self.length - 1), np.uint8)
        for k in range(1 if self.length > 1 else 0, self.length):
            pairs = self._pairs(patterns[:, k], patterns[:, k - 1] if self.length > 1 else None)
            np.minimum.at(self.shifts, pairs >> self.bits, self.length - 1 - k)

    @staticmethod
    def _pairs(last: np.ndarray, before: np.ndarray | None) -> np.ndarray:
        return mix(last if before is None else last + before * np.uint64(0xD6E8FEB86659FD93))

    def search(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Last words of all occurrences in documents that start at ``bounds``, and the items they are from."""
        first = bounds[:-1] + self.length - 1
        stretches = np.maximum(0, -(-(bounds[1:] - first) // STRETCH))
        within = np.arange(stretches.sum()) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        at = np.repeat(first, stretches) + within * STRETCH
        until = np.minimum(at + STRETCH, np.repeat(bounds[1:], stretches))
        found = []
        while len(at):
            pairs = self._pairs(words[at], words[at - 1] if self.length > 1 else None)
            shift = self.shifts[pairs >> self.bits]
            found.append((at[shift == 0], pairs[shift == 0]))
            at = at + np.maximum(shift, 1)
            at, until = at[at < until], until[at < until]
        places, pairs = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, np.uint64))
        bucket, stop = np.searchsorted(self.ends, pairs, "left"), np.searchsorted(self.ends, pairs, "right")
        hits, items = [np.zeros(0, int)], [self.items[:0]]
        while len(places := places[bucket < stop]):
            bucket, stop = bucket[bucket < stop], stop[bucket < stop]
            same = np.ones(len(places), bool)
            for k in range(self.length):
                same &= words[places - k] == self.patterns[bucket, self.length - 1 - k]
            hits.append(places[same])
            items.append(self.items[bucket[same]])
            bucket = bucket + 1
        return np.concatenate(hits), np.concatenate(items)


def pattern_sets(items: list[tuple[str | None, str | None]], window: int = WINDOW) -> tuple[list[PatternSet], np.ndarray]:
    """Tables for the windows of all items, one for each pattern length, and the items' ids."""
    texts = [(text or "").encode() for _, text in items]
    offsets = np.cumsum([0, *map(len, texts)])
    found = Words(np.frombuffer(b"".join(texts), np.uint8), offsets, ALNUM, lower=True)
    words, counts = found.hashes(), found.counts()
    sets = []
    for length in np.unique(np.minimum(counts[counts > 0], window)):
        own = counts == length if length < window else counts >= window
        starts = np.concatenate([np.arange(found.bounds[i], found.bounds[i + 1] - length + 1) for i in np.flatnonzero(own)])
        owner = np.searchsorted(found.bounds, starts, "right") - 1
        sets.append(PatternSet(words[starts[:, None] + np.arange(length)], owner))
    return sets, np.array([None if i is None else str(i) for i, _ in items], object)


def _search(tables, data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray, list[list[str]]]:
    """Words of the documents, whether each is hit, and the ids of the items found in each document."""
    sets, ids = tables
    text = Words(data, offsets, ALNUM, lower=True)
    words, edge = text.hashes(), np.zeros(len(text) + 1, int)
    found: list[set[str]] = [set() for _ in range(len(offsets) - 1)]
    for patterns in sets:
        last, items = patterns.search(words, text.bounds)
        np.add.at(edge, last - patterns.length + 1, 1)
        np.add.at(edge, last + 1, -1)
        owner = np.searchsorted(text.bounds, last, "right") - 1
        for document, item in set(zip(owner.tolist(), items.tolist())):
            if ids[item] is not None:
                found[document].add(ids[item])
    return text, np.cumsum(edge[:-1]) > 0, [sorted(x) for x in found]


def find_leaks(documents: DataFrame, benchmark: DataFrame, keep: list[str], window: int = WINDOW,
               block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(document, n_words, n_hit, items): words inside benchmark passages, and the items they are from.

    Lower-cased words are compared. Null and empty texts have no words; items without words match nothing,
    and an item without an id hits words but isn't listed. A benchmark above ``block_bytes`` is searched
    for in several passes over the documents, each with a part of its items.
    """
    spark = documents.sparkSession
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    item = F.col("item_id").cast("string")
    benchmark = benchmark.select(item.alias("item_id"), "text", F.pmod(F.xxhash64(item, "text"), F.lit(blocks)).alias("block"))
    if blocks > 1:
        benchmark = stored(benchmark, "benchmark-blocks")
        documents = documents.withColumn("_id", F.monotonically_increasing_id())
        documents = stored(documents, "benchmark-documents")
    found = None
    for block in range(blocks):
        tables = spark.sparkContext.broadcast(pattern_sets([tuple(r) for r in benchmark.where(F.col("block") == block).select("item_id", "text").collect()], window))

        def work(data: np.ndarray, offsets: np.ndarray, tables=tables) -> list[pa.Array]:
            text, hit, items = _search(tables.value, data, offsets)
            places = [np.flatnonzero(hit[a:b]) for a, b in zip(text.bounds[:-1], text.bounds[1:])]
            n_hit = pa.array([len(p) for p in places], pa.int64())
            return [pa.array(text.counts(), pa.int64()), n_hit, pa.array(items, pa.list_(pa.string())),
                    pa.array([p if blocks > 1 else None for p in places], pa.list_(pa.int64()))]

        part = annotate(documents, keep if blocks == 1 else ["_id"], work, "n_words long, n_hit long, items array<string>, places array<long>")
        found = part if found is None else found.union(part)
    if blocks == 1:
        return found.drop("places")
    merged = (found.where("n_hit > 0").groupBy("document._id")
              .agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"),  # one row for each block at most
                   F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")))
    counts = part.select("document._id", "n_words")
    return (documents.join(counts, "_id").join(merged, "_id", "left")
            .select(F.struct(*keep).alias("document"), "n_words", F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def clean_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no passage with the benchmark, with all their columns."""
    return find_leaks(documents, benchmark, documents.columns).where("n_hit = 0").select("document.*")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and which items it holds."""
    found = find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"), ["doc_id"])
    return found.select("document.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
