"""Exact similarity join of texts on their sets of word shingles, by partitioning the universe of shingles.

Two sets that are 80% similar differ in at most a ninth of their sizes' sum, so there is a largest number of
differences for each band of sizes. Shingles are dealt by hash into more segments than that: similar sets must then agree
in some segments, and only these subsets of a set are indexed. Short sets get few segments and also every subset
that one shingle is missing from, so that a segment may hold one difference; long ones would need an entry for every shingle,
and get more segments instead.

What a set is looked up by depends on the cost. Differences are counted first where no other set agrees, which costs nothing;
if these are too many, the set has no partner. Otherwise it keeps its rarest subsets, just enough that no partner can
differ in all of them. Candidates are compared on their whole sets: first with the set that has most in common with others,
then with everything in their buckets that is not linked to them yet. Sketches of the sets rule out most of the latter inside
the join: where two differ in more bits than linked sets can differ in shingles, the pair goes no further.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.components import merged
from panelkit.llm.near_duplicates import SKETCH, differing_bits, shingles, sketches
from panelkit.llm.tables import stored
from panelkit.llm.words import NON_BLANK, annotate, mix, pieces
from panelkit.sources.tables import read_table

#: Sets link if 100 times their common shingles are at least so many times all their shingles.
PERCENT = 80
#: Largest set of the first band; each band reaches twice as far as the one before.
FIRST_BAND = 8
#: In bands that allow for at most so many differences, a segment may hold one.
FEW_DIFFERENCES = 3
#: Segments of the other bands, for each difference to be ruled out.
SEGMENTS = 1.25


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text and the texts they belong to, in order."""
    hashes, owners = shingles(data, offsets, NON_BLANK)
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    new = np.r_[True, (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])] if len(hashes) else order
    return hashes[new], owners[new]


def _sums(values: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    out = np.zeros(size, np.uint64)
    np.add.at(out, places, values)
    return out


def set_codes(hashes: np.ndarray, owners: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """An even 64-bit code of every set."""
    return mix(_sums(mix(hashes + np.uint64(1)), owners, len(sizes)) + sizes.astype(np.uint64)) & ~np.uint64(1)


def differences(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many shingles linked sets of these sizes can differ in."""
    return (100 - PERCENT) * (one + other) // (100 + PERCENT)


class Bands:
    """How sets of given sizes are cut into segments, with partners in their own band or in the next one."""

    def __init__(self, sizes: np.ndarray, following: bool):
        largest = sizes * 100 // PERCENT  # of any partner
        own, beyond = (np.ceil(np.log2(np.maximum(n, 1) / FIRST_BAND)).clip(0).astype(np.int64) for n in (sizes, largest))
        self.band = beyond if following else own
        reach = FIRST_BAND << self.band
        most = differences(reach, reach)
        self.used = (differences(sizes, largest) > 0) & ((beyond > own) | (not following))
        self.loose = most <= FEW_DIFFERENCES
        self.segments = np.where(self.loose, most // 2 + 1, np.ceil(SEGMENTS * (most + 1)).astype(np.int64)) * self.used
        self.most = differences(sizes, np.minimum(largest, reach))


def _cut(hashes: np.ndarray, owners: np.ndarray, bands: Bands) -> tuple[np.ndarray, ...]:
    """The shingles in use, their segments, and the segments' owners and sizes."""
    used = bands.used[owners]
    hashes, owners = hashes[used], owners[used]
    start = np.cumsum(bands.segments) - bands.segments
    segment = start[owners] + (mix(hashes + np.uint64(2)) % bands.segments[owners].astype(np.uint64)).astype(np.int64)
    holder = np.repeat(np.arange(len(start)), bands.segments)
    return hashes, segment, holder, start, np.bincount(segment, minlength=len(holder))


def subset_keys(hashes: np.ndarray, owners: np.ndarray, bands: Bands) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the subsets that every set is indexed by, and the sets they belong to."""
    hashes, segment, holder, start, filled = _cut(hashes, owners, bands)
    codes = mix(hashes + np.uint64(3))
    sums = _sums(codes, segment, len(holder))
    place = mix((np.arange(len(holder)) - start[holder]).astype(np.uint64) + (bands.band[holder].astype(np.uint64) << np.uint64(40)))
    # empty segments say little: a set has them as a last resort
    lacking = (bands.most + 1 - np.bincount(holder[filled > 0], minlength=len(start)))[holder]
    empty = np.cumsum(filled == 0)
    rank = empty - np.r_[0, empty][start[holder]]
    kept = (filled > 0) | bands.loose[holder] | (rank <= lacking)
    fewer = bands.loose[holder][segment]
    return (np.r_[mix(sums + place)[kept], mix(sums[segment] - codes + place[segment])[fewer]], np.r_[holder[kept], holder[segment][fewer]])


def _described(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
    """Size, code and, for both bands, how many filled segments a set has beyond the differences it allows for."""
    hashes, owners = shingle_sets(data, offsets)
    sizes = np.bincount(owners, minlength=len(offsets) - 1)
    out = [pa.array(sizes), pa.array(set_codes(hashes, owners, sizes).view(np.int64), mask=sizes == 0)]
    for following in (False, True):
        bands = Bands(sizes, following)
        _, _, holder, start, filled = _cut(hashes, owners, bands)
        beyond = np.bincount(holder[filled > 0], minlength=len(start)) - bands.most
        out.append(pa.array(np.where(bands.loose, 0, beyond)))
    return out


def _index(documents: DataFrame) -> DataFrame:
    """(key, node) of all subsets in the index. A node is a set's code, plus 1 for entries among larger sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in pieces(batches):
            hashes, owners = shingle_sets(data, offsets)
            sizes = np.bincount(owners, minlength=len(offsets) - 1)
            codes = set_codes(hashes, owners, sizes)
            first = np.zeros(len(sizes), bool)
            first[np.unique(codes, return_index=True)[1]] = True
            hashes, owners = hashes[first[owners]], owners[first[owners]]
            for following in (False, True):
                keys, holder = subset_keys(hashes, owners, Bands(np.where(first, sizes, 0), following))
                yield pa.RecordBatch.from_pydict({"key": keys.view(np.int64), "node": (codes[holder] + np.uint64(following)).view(np.int64)})

    return documents.select("text").mapInArrow(run, "key long, node long")


def _buckets(documents: DataFrame, described: DataFrame) -> DataFrame:
    """(bucket, node, times, weight): the subsets that each set with possible partners is looked up by."""
    rows = _index(documents).repartition("key")
    even = F.col("node").bitwiseAND(F.lit(-2))
    shared = rows.groupBy("key").agg(F.count("*").alias("times"), F.min(even).alias("low"), F.max(even).alias("high")).where("low < high")
    found = stored(rows.join(shared.select("key", "times"), "key").distinct(), "join-shared")
    beyond = F.when(F.col("node").bitwiseAND(F.lit(1)) == 0, F.col("beyond_own")).otherwise(F.col("beyond_next"))
    # of all subsets in order of rarity, the first differences + 1 must hold one that a partner has too
    per_set = found.groupBy("node").agg(F.count("*").alias("n"), F.sum("times").alias("weight")).withColumn("code", even)
    wanted = per_set.join(described, "code").select("node", "weight", "size", (F.col("n") - beyond + 1).alias("wanted")).where("wanted > 0")
    ranked = found.join(wanted, "node").selectExpr("*", "row_number() OVER (PARTITION BY node ORDER BY times, key) AS rank")
    return ranked.where("rank <= wanted").select(F.col("key").alias("bucket"), even.alias("node"), "times", "weight", "size").distinct()


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("members").alias("one")), "a").join(sets.select(F.col("node").alias("b"), F.col("members").alias("other")), "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(batch.column("one"), batch.column("other")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                common = len(np.intersect1d(x, y, assume_unique=True))
                good.append(100 * common >= PERCENT * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return both.select("a", "b", "one", "other").mapInArrow(compare, "a long, b long")


def _members(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
    hashes, owners = shingle_sets(data, offsets)
    cuts = np.searchsorted(owners, np.arange(len(offsets)))
    words = sketches(hashes, owners, len(offsets) - 1).view(np.int64)
    return [pa.array([hashes[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()), *map(pa.array, words.T.copy())]


def _open_pairs(placed: DataFrame) -> DataFrame:
    """Pairs (a, b) that share a bucket but no group yet, and whose sizes and sketches allow for a link."""
    words = [f"word{k}" for k in range(SKETCH)]
    one, other = (placed.select("bucket", *[F.col(c).alias(f"{side}_{c}") for c in ("node", "root", "size", *words)]) for side in "ab")
    fits = f"""a_node < b_node AND a_root != b_root AND 100 * least(a_size, b_size) >= {PERCENT} * greatest(a_size, b_size)
               AND {100 + PERCENT} * {differing_bits('a_', 'b_')} <= {100 - PERCENT} * (a_size + b_size)"""
    return one.join(other, "bucket").where(fits).select(F.col("a_node").alias("a"), F.col("b_node").alias("b")).distinct()


def similar_groups(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document: its set's size and the least id that links lead to.

    A text of 1 to 4 words is one shingle. Null texts and texts without words have none and are linked with nothing. Rows that
    share an id are looked at one by one, and a row without an id has no say in its group's least id. Sets are known by
    64-bit hashes. An empty table gives no rows, and columns beyond doc_id and text are ignored.
    """
    texts = documents.select("doc_id", "text")
    rows = stored(annotate(texts, ["doc_id"], _described, "size long, code long, beyond_own long, beyond_next long").select("document.doc_id", "size", "code", "beyond_own", "beyond_next"), "join-sets")
    first = F.min("doc_id").alias("first")
    described = stored(rows.where("code is not null").groupBy("code").agg(first, *[F.first(c).alias(c) for c in ("size", "beyond_own", "beyond_next")]), "join-codes")
    entries = stored(_buckets(texts, described), "join-buckets")

    wanted = entries.select(F.col("node").alias("code")).distinct().join(described, "code").select("code", F.col("first").alias("doc_id"))
    sets = stored(annotate(texts.join(wanted, "doc_id"), ["code"], _members, "members binary, " + ", ".join(f"word{k} long" for k in range(SKETCH)))
                  .withColumn("node", F.col("document.code")).drop("document"), "join-members")

    # each set meets the one with most in common with others, in any of its buckets, and that of its rarest bucket
    leaders = entries.groupBy("bucket").agg(F.max(F.struct("weight", "node")).alias("leader"))
    met = entries.join(leaders, "bucket").where("node != leader.node").groupBy("node").agg(F.max("leader").alias("top"), F.min(F.struct("times", "leader")).alias("rare"))
    pairs = met.select("node", F.explode(F.array_distinct(F.array("top.node", "rare.leader.node"))).alias("other"))
    least, most = F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")
    links = stored(_linked(pairs.select(least, most).distinct(), sets), "join-links")
    roots = stored(merged(entries.select("node", F.col("node").alias("root")).distinct(), links), "join-roots")

    placed = entries.join(roots, "node")
    apart = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("bucket")
    placed = stored(placed.join(apart, "bucket").select("bucket", "node", "root", "size").join(sets.drop("members"), "node"), "join-apart")
    more = stored(_linked(_open_pairs(placed), sets), "join-links")
    if not more.isEmpty():
        roots = merged(roots, more)

    named = described.join(roots.withColumnRenamed("node", "code"), "code", "left").select("code", "first", F.coalesce("root", "code").alias("root"))
    groups = named.join(named.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("code", "component_id")
    return rows.join(groups, "code", "left").select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def linked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The groups of all documents that share at least 80% of their five-word shingles, over any number of links."""
    return similar_groups(read_table(spark, base_dir, "documents"))
