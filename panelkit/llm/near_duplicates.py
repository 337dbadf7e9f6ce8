"""Near-duplicate texts by ProbMinHash over weighted word shingles, banding and exact verification.

A shingle is five consecutive lower-cased words, weighted by how often it stands in the text. Every shingle
sends arrivals of a Poisson process, at the rate of its weight, to random registers; a register keeps the
shingle that arrives first. Two texts agree in a register with their probability Jaccard similarity. A
shingle stops as soon as its next arrival comes later than all registers of its text have been reached.

Texts that agree in all registers of a band meet in a bucket, which has one leader in each round. A text is
compared with one of its leaders, then with one of each group that its leaders belong to. What is still apart is paired with the rest of its bucket, unless rare shingles that
the two don't share, or sketches of all their shingles, rule that out. So a text of a large group costs a few comparisons,
and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.llm.components import merged
from panelkit.llm.tables import numbered, picked, row_blocks, stored, stored_alone
from panelkit.llm.words import ALNUM, Words, annotate, mix, window_hashes
from panelkit.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
#: With 20 bands of 5 registers, two texts of similarity 0.8 share no bucket in 1 of 2,800 cases.
BANDS, ROWS = 20, 5
#: Rounds in which texts are compared with leaders of their buckets.
LEADERS = 3
#: A shingle in at most so many of the texts left after these rounds is rare; all pairs that share one are looked at.
RARE = 8
#: 64-bit words of a sketch.
SKETCH = 16


def shingles(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray = ALNUM) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles and the documents they stand in; a text of 1 to 4 words is one shingle."""
    text = Words(data, offsets, letters, lower=True)
    words, owners, counts = text.hashes(), text.owners(), text.counts()
    hashes = window_hashes(words, SHINGLE)
    whole = owners[SHINGLE - 1:] == owners[:len(hashes)]
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    few = [mix(np.cumsum(mix(words[text.bounds[i]:text.bounds[i + 1]] + np.arange(counts[i], dtype=np.uint64)))[-1:]) for i in short]
    return np.concatenate([hashes[whole], *few]), np.concatenate([owners[:len(hashes)][whole], short])


def _uniform(h: np.ndarray) -> np.ndarray:
    return ((h >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


def signatures(hashes: np.ndarray, owners: np.ndarray, documents: int, size: int) -> np.ndarray:
    """``size`` registers for each document: the shingle whose arrival came first, 0 without shingles."""
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    new = np.flatnonzero(np.r_[True, (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])]) if len(hashes) else order
    weight = np.diff(np.r_[new, len(hashes)]).astype(np.float64)
    element, owner, time = hashes[new], owners[new], np.zeros(len(new))
    first, winner, step = np.full(documents * size, np.inf), np.zeros(documents * size, np.uint64), 0
    while len(element):
        ahead = 1 if step < 3 else 16  # few shingles are left after the first arrivals
        draws = mix(element[:, None] + np.arange(step + 1, step + ahead + 1, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))
        times = time[:, None] + np.cumsum(-np.log(_uniform(draws)) / weight[:, None], axis=1)
        register = (owner[:, None] * size + (mix(draws) % np.uint64(size)).astype(np.int64)).ravel()
        np.minimum.at(first, register, times.ravel())
        won = first[register] == times.ravel()
        winner[register[won]] = np.repeat(element, ahead)[won]
        last = first.reshape(documents, size).max(axis=1)
        live = times[:, -1] < last[owner]
        element, owner, weight, time, step = element[live], owner[live], weight[live], times[live, -1], step + ahead
    return winner.reshape(documents, size)


def _bands(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
    hashes, owners = shingles(data, offsets)
    n = len(offsets) - 1
    registers = signatures(hashes, owners, n, BANDS * ROWS).reshape(n, BANDS, ROWS)
    keys = np.zeros((n, BANDS), np.uint64)
    for row in range(ROWS):
        keys = mix(keys + registers[:, :, row])
    keys = mix(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)  # a bucket belongs to one band
    full = np.bincount(owners, minlength=n) > 0
    return [pa.array([k if f else None for k, f in zip(keys, full)], pa.list_(pa.int64()))]


def _weights(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
    hashes, owners = shingles(data, offsets)
    hashes = (hashes >> np.uint64(32)).astype(np.uint32)
    order = np.lexsort((hashes, owners))
    cuts = np.searchsorted(owners[order], np.arange(len(offsets)))
    bags = [hashes[order[a:b]] for a, b in zip(cuts[:-1], cuts[1:])]
    sizes = [len(np.unique(bag)) for bag in bags]
    return [pa.array([bag.tobytes() for bag in bags], pa.binary()), pa.array(sizes, pa.int64()), pa.array([n == len(bag) for n, bag in zip(sizes, bags)])]


def sketches(hashes: np.ndarray, owners: np.ndarray, documents: int) -> np.ndarray:
    """``SKETCH`` words for each set: every shingle flips one bit, so two sets differ in at least as many shingles as bits."""
    bits = mix(hashes + np.uint64(4)) % np.uint64(64 * SKETCH)
    out = np.zeros(documents * SKETCH, np.uint64)
    np.bitwise_xor.at(out, owners * SKETCH + (bits >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bits & np.uint64(63)))
    return out.reshape(documents, SKETCH)


def differing_bits(one: str, other: str) -> str:
    """SQL for the number of bits in which two sketches differ, with their words in columns of these prefixes."""
    return "(" + " + ".join(f"bit_count({one}word{k} ^ {other}word{k})" for k in range(SKETCH)) + ")"


def similarity(one: np.ndarray, other: np.ndarray) -> float:
    """Probability Jaccard similarity of two bags of shingles."""
    (x, a), (y, b) = (np.unique(bag, return_counts=True) for bag in (one, other))
    if len(x) == len(one) and len(y) == len(other):  # nothing repeats: the plain Jaccard similarity
        same = len(np.intersect1d(x, y, assume_unique=True))
        return same / max(1, len(x) + len(y) - same)
    every = np.union1d(x, y)
    left, right = np.zeros(len(every)), np.zeros(len(every))
    left[np.searchsorted(every, x)], right[np.searchsorted(every, y)] = a, b
    ratio = np.divide(left, right, out=np.full(len(every), np.inf), where=right > 0)
    order = np.argsort(ratio)
    left, right, ratio = left[order], right[order], ratio[order]
    common = (left > 0) & (right > 0)
    # a common shingle counts 1 / sum of max(left / its left, right / its right) over all shingles
    above = np.cumsum(left[::-1])[::-1]
    below = np.cumsum(right) - right
    return float((1 / (above[common] / left[common] + below[common] / right[common])).sum())


def _verified(pairs: DataFrame, bags: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose texts are at least ``least`` similar."""
    both = (pairs.join(bags.select(F.col("node").alias("a"), F.col("bag").alias("bag_a")), "a")
            .join(bags.select(F.col("node").alias("b"), F.col("bag").alias("bag_b")), "b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = zip(batch.column("bag_a").to_pylist(), batch.column("bag_b").to_pylist())
            same = [similarity(np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32)) >= least for x, y in bags]
            yield batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))

    return both.select("a", "b", "bag_a", "bag_b").mapInArrow(compare, "a long, b long")


def _sketched(bags: DataFrame) -> DataFrame:
    """``bags`` with a sketch of each and its ``repeated`` weight, that of shingles it holds more than once.

    The second and later copies of a shingle count as shingles of their own, so sketches tell bags apart by their counts too.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            repeated, words = [], []
            for bag in batch.column("bag").to_pylist():
                bag, times = np.unique(np.frombuffer(bag, np.uint32), return_counts=True)
                copy = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                single = np.repeat(bag, times) + (copy.astype(np.uint64) << np.uint64(32))
                words.append(sketches(single, np.zeros(len(single), np.int64), 1)[0])
                repeated.append(int(times[times > 1].sum()))
            columns = np.array(words, np.uint64).reshape(-1, SKETCH).view(np.int64).T.copy()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(repeated, pa.int64()), *map(pa.array, columns)], names)

    added = ["repeated", *[f"word{k}" for k in range(SKETCH)]]
    schema = T.StructType([*bags.schema.fields, *[T.StructField(c, T.LongType()) for c in added]])
    names = schema.names
    return bags.mapInArrow(run, schema)


def _rare_shingles(bags: DataFrame) -> DataFrame:
    """(shingle, node, times, n): shingles that stand in at most ``RARE`` of the texts, n, and how often in each."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, bag in zip(batch.column("node").to_pylist(), batch.column("bag").to_pylist()):
                shingle, times = np.unique(np.frombuffer(bag, np.uint32), return_counts=True)
                yield pa.RecordBatch.from_pydict({"shingle": shingle.view(np.int32), "node": np.full(len(shingle), node), "times": times})

    rows = bags.select("node", "bag").mapInArrow(unpack, "shingle int, node long, times long")
    return rows.join(rows.groupBy("shingle").agg(F.count("*").alias("n")).where(F.col("n") <= RARE), "shingle")


def _may_match(left: DataFrame, right: DataFrame, key: str, part: str, least: float) -> DataFrame:
    """Pairs (a, b) of the same ``key``, not yet in one group, that may be similar without their ``part`` shingles in common.

    Where texts come with a list of all their ``keys``, a pair that shares several comes up at the least of them only.

    If p of the x shingles of one text and q of the y of another are not in common, repeats included, the two
    are at most 1 / (1 + p / (x - p) + q / (y - q)) similar. Where no text repeats a shingle, the smaller
    rest over the size of the union is a bound too.

    Sketches that differ in d bits stand for at least d differences, which leave (x + y - d) / 2 shingles in common out of
    (x + y + d) / 2. A common shingle that stands equally often in both texts adds its share of the latter; others add at most
    their share of the shorter text, and make up no more than half of what the two texts repeat.
    """
    odds = F.when(F.col("weight") > F.col(f"{part}_weight"), F.col(f"{part}_weight") / (F.col("weight") - F.col(f"{part}_weight")))
    limit = 1 / least - 1 + 1e-9
    listed = ["keys"] if "keys" in left.columns else []
    kept = ["node", "root", "odds", "plain", "size", "weight", "repeated", *listed, *[f"word{k}" for k in range(SKETCH)]]
    a, b = (side.withColumn("odds", odds).where(F.col("odds") <= limit)
            .select(F.col(key).alias(f"{name}_key"), *[F.col(c).alias(f"{name}_{c}") for c in kept], F.col(part).alias(f"{name}_part"))
            for name, side in (("a", left), ("b", right)))
    weight, repeated = "(a_weight + b_weight)", "(a_repeated + b_repeated)"
    rest = f"({least - 1e-9} - {repeated} / 2 / least(a_weight, b_weight))"  # what shingles of equal counts have to add
    fits = F.expr(f"""a_key = b_key AND a_root > b_root AND a_odds + b_odds <= {limit} AND (NOT (a_plain AND b_plain)
                  OR least(a_size - a_part, b_size - b_part) >= {least} * greatest(a_size + b_part, b_size + a_part))
                  AND {differing_bits("a_", "b_")} * (1 + {rest}) <= {weight} * (1 - {rest}) - {repeated}
                  {"AND a_key = array_min(array_intersect(a_keys, b_keys))" if listed else ""}""")
    return a.join(b, fits).select(F.least("a_node", "b_node").alias("a"), F.greatest("a_node", "b_node").alias("b"))


def _remaining_pairs(placed: DataFrame, bags: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) that share a bucket but no group yet and may be similar enough.

    Two texts either share a rare shingle, and such pairs are few, or all their rare shingles are not in common.
    This and the texts' sketches rule out nearly all pairs of a large bucket inside the join.
    """
    mixed = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("bucket", "low")
    entries = placed.join(mixed, "bucket")
    texts = stored(_sketched(bags.join(entries.select("node", "root").distinct(), "node")), "duplicate-open")
    rare = stored(_rare_shingles(texts), "duplicate-rare")
    own = F.col("n") == 1
    counts = rare.groupBy("node").agg(F.count("*").alias("rare"), F.sum("times").alias("rare_weight"), F.count_if(own).alias("own"),
                                      F.sum(F.when(own, F.col("times")).otherwise(0)).alias("own_weight"))
    sizes = stored(texts.withColumn("weight", F.octet_length("bag") / 4).drop("bag")
                   .join(counts, "node", "left").na.fill(0), "duplicate-sizes")
    keys = entries.groupBy("node").agg(F.collect_list("bucket").alias("keys"))  # one for each band at most
    entries = entries.drop("root").join(sizes.join(keys, "node"), "node")
    shared = rare.where(~own).select("shingle", "node").join(sizes, "node")
    return (_may_match(entries.where("root != low"), entries, "bucket", "rare", least)
            .union(_may_match(shared, shared, "shingle", "own", least)).distinct())


def duplicate_groups(documents: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """(doc_id, group_id): the least id among the texts that a document is linked to, over any number of links.

    Texts without words are a group of their own each; rows that share an id share a group, and a row
    without an id has none. An empty table gives no rows.
    """
    texts = documents.where("doc_id is not null").select("doc_id", "text")
    marked = stored(annotate(texts.withColumn("copy", F.unhex(F.md5("text"))), ["doc_id", "copy"], _bands, "bands array<long>")
                    .select("document.*", "bands"), "duplicate-bands")
    # exact copies stand behind the one with the least id
    leaders = stored(marked.where("bands is not null").groupBy("copy").agg(F.min(F.struct("doc_id", "bands")).alias("first"))
                     .select("copy", "first.*"), "duplicate-copies")
    entries = leaders.select(F.col("doc_id").alias("node"), F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    entries = stored(entries.join(shared.select("bucket"), "bucket"), "duplicate-buckets")

    # stored, so that Spark knows how small it is and need not shuffle all texts to find those few
    wanted = stored(entries.select(F.col("node").alias("doc_id")).distinct(), "duplicate-wanted")
    bags = stored(annotate(texts.join(wanted, "doc_id"), ["doc_id"], _weights, "bag binary, size long, plain boolean")
                  .groupBy("document.doc_id").agg(F.min(F.struct("bag", "size", "plain")).alias("least")).select(F.col("doc_id").alias("node"), "least.*"), "duplicate-shingles")
    roots = entries.select("node", F.col("node").alias("root")).distinct()
    for turn in range(LEADERS + 1):
        placed = entries.join(roots, "node")
        if turn == LEADERS:
            pairs = _remaining_pairs(placed, bags, least)
        else:
            rank = F.xxhash64("node", F.lit(turn)) if turn else F.col("node")
            first = placed.groupBy("bucket").agg(F.min(F.struct(rank.alias("rank"), "node", "root")).alias("first"), F.min("root").alias("low"), F.max("root").alias("high"))
            first = first.where("low < high").select("bucket", "first.rank", F.col("first.node").alias("leader"), F.col("first.root").alias("leader_root"))
            apart = placed.join(first, "bucket").where("root != leader_root")
            # first one leader for each text, then one of each group it may belong to
            chosen = apart.groupBy("node", *["leader_root"][:turn]).agg(F.min(F.struct("rank", "leader")).getField("leader").alias("leader"))
            pairs = chosen.select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()
        found = stored(_verified(pairs, bags, least), "duplicate-links")
        if not found.isEmpty():
            roots = stored(merged(roots, found), "duplicate-roots")
    groups = (marked.where("bands is not null").join(leaders.select("copy", F.col("doc_id").alias("node")), "copy")
              .join(roots, "node", "left").groupBy("doc_id").agg(F.min(F.coalesce("root", "node")).alias("group_id")))
    return documents.select("doc_id").join(groups, "doc_id", "left").select("doc_id", F.coalesce("group_id", "doc_id").alias("group_id"))


def distinct_documents(documents: DataFrame) -> DataFrame:
    """One row of each group of near-duplicates, that with the least id, with all columns.

    Rows are grouped by their texts alone, so copies go also where they have the same id or none. A row without
    an id only stays if its whole group has none. Texts without words all stay.
    """
    rows = numbered(documents, "distinct-rows")

    def first_rows() -> DataFrame:
        groups = duplicate_groups(rows.select(F.col("row").alias("doc_id"), "document.text")).withColumnRenamed("doc_id", "row")
        ids = rows.select("row", F.col("document.doc_id").alias("id"), F.xxhash64("document.text").alias("digest"))
        first = groups.join(ids, "row").groupBy("group_id").agg(F.min(F.struct(F.isnull("id").alias("no_id"), "id", "digest", "row")).alias("first"))
        return first.select("first.row")

    return picked(rows, stored_alone(lambda: row_blocks(first_rows()), "distinct-first"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near-duplicate texts that every document belongs to."""
    return duplicate_groups(read_table(spark, base_dir, "documents"))
