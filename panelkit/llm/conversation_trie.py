"""Prefix trie of conversations, some of which take over the first turns of another one.

A conversation is known by the product of its turns: each prefix is an element of a monoid (its length and a
polynomial hash), and elements are combined and divided without looking at the turns again. So the scan of the
turns may split a conversation anywhere, and a conversation that goes on from the head of another is the product of
that head and its own suffix; its text is never put together. Every element keeps a reference to its last turn.
Prefixes with equal products form a node, once their last turns have been compared as well.

Sums over subtrees jump towards the root in steps of 1, 2, 4, ... turns, so long conversations take few rounds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.tables import stored
from panelkit.sources.tables import read_table

#: Two odd bases of the polynomial hashes, where turn i of a prefix adds its code times base^(i-1); every retry takes other ones.
BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
NODE = ["depth", "a", "b"]
#: Conversations ending in one node are listed in pieces of so many ids.
PIECE_BITS = 12

Branch = Callable[[Column], tuple[Column, Column]]


@lru_cache(maxsize=16)
def _powers(base: int) -> list[np.ndarray]:
    """base^(d * 65536^k) modulo 2^64 for every digit d below 65536 and k = 0, 1, 2."""
    steps = [pow(base, 1 << shift, 1 << 64) for shift in (0, 16, 32)]
    return [np.cumprod(np.r_[np.uint64(1), np.full((1 << 16) - 1, step, np.uint64)], dtype=np.uint64) for step in steps]


def shifted(base: int, values: np.ndarray, by: np.ndarray) -> np.ndarray:
    """``values`` times base^by modulo 2^64; ``by`` may be negative."""
    out, size = values.copy(), np.abs(by)
    back = np.any(by < 0)
    for k, powers in enumerate(_powers(base)):
        digit = (size >> (16 * k)) & 0xFFFF
        out *= np.where(by < 0, _powers(pow(base, -1, 1 << 64))[k][digit], powers[digit]) if back else powers[digit]
    return out


def _ints(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).fill_null(0).to_numpy().view(np.uint64)


def _scan(turns: DataFrame, bases: tuple[int, ...]) -> DataFrame:
    """(conv_id, pos, a, b, x, y, size, final) of every turn: its place from 1, the prefix up to it, and its own code.

    Turns are sorted over all tasks, so one conversation may fill many of them. Each task starts from nothing;
    what the tasks before it hold of its first conversation is multiplied in afterwards.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    rows = turns.where("conv_id is not null").select("conv_id", "turn", role.alias("role"), text.alias("text"))
    rows = (rows.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)).alias("code"),
                    F.octet_length("text").cast("long").alias("size")))
    kind = "part int, conv_id long, pos long, a long, b long, x long, y long, size long, final boolean, edge boolean"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, conv, count, sums, held = TaskContext.get().partitionId(), None, 0, [np.uint64(0)] * 2, None
        for batch in batches:
            if not len(batch):
                continue
            ids = batch.column("conv_id").to_numpy()
            start = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
            group = np.repeat(np.arange(len(start)), np.diff(np.r_[start, len(ids)]))
            goes_on = ids[0] == conv
            pos = np.arange(len(ids)) - start[group] + np.where((group == 0) & goes_on, count, 0)
            codes = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint64).reshape(len(ids), -1)[:, :2]
            lanes = []
            for lane in range(2):
                total = np.cumsum(shifted(bases[lane], codes[:, lane], pos), dtype=np.uint64)
                before = np.r_[np.uint64(0), total][start]
                lanes.append(total - before[group] + np.where((group == 0) & goes_on, sums[lane], np.uint64(0)))
            final = np.r_[ids[1:] != ids[:-1], False]
            out = [np.full(len(ids), part, np.int32), ids, pos + 1, *(x.view(np.int64) for x in (*lanes, codes[:, 0].copy(), codes[:, 1].copy())),
                   batch.column("size").to_numpy(), final, np.zeros(len(ids), bool)]
            if held is not None:
                held[8][:] = not goes_on
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in held], [f.split()[0] for f in kind.split(", ")])
            # the last row waits, as only the next batch shows whether its conversation goes on
            held = [c[-1:].copy() for c in out]
            yield pa.RecordBatch.from_arrays([pa.array(c[:-1]) for c in out], [f.split()[0] for f in kind.split(", ")])
            conv, count, sums = ids[-1], int(pos[-1]) + 1, [x[-1] for x in lanes]
        if held is not None:
            held[9][:] = True
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in held], [f.split()[0] for f in kind.split(", ")])

    scanned = stored(rows.mapInArrow(run, kind), "trie-scan")
    # one row for each task: its last turn, and its first conversation
    firsts = {r["part"]: r["conv_id"] for r in scanned.groupBy("part").agg(F.min("conv_id").alias("conv_id")).collect()}
    before, ends, carry = None, set(), {}
    for last in scanned.where("edge").orderBy("part").collect():
        part, here = last["part"], (last["conv_id"], last["pos"], last["a"], last["b"])
        if before is not None and before[1][0] == firsts[part]:
            carry[part] = before[1]
            if here[0] == firsts[part]:
                a, b = (int(shifted(bases[k], np.array([here[2 + k]]).view(np.uint64), np.array([before[1][1]]))[0]) + before[1][2 + k] for k in range(2))
                here = (here[0], here[1] + before[1][1], *(((v + (1 << 63)) % (1 << 64)) - (1 << 63) for v in (a, b)))
        elif before is not None:
            ends.add(before[0])
        before = (part, here)
    if before is not None:
        ends.add(before[0])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, ids, pos = (batch.column(c).to_numpy().copy() for c in ("part", "conv_id", "pos"))
            lanes = [_ints(batch, c).copy() for c in "ab"]
            for one in np.unique(part):
                if int(one) in carry:
                    conv, count, *sums = carry[int(one)]
                    rows = np.flatnonzero((part == one) & (ids == conv))
                    for lane in range(2):
                        lanes[lane][rows] = shifted(bases[lane], lanes[lane][rows], np.full(len(rows), count)) + np.array([sums[lane]]).view(np.uint64)
                    pos[rows] += count
            final = batch.column("final").to_numpy(zero_copy_only=False) | (batch.column("edge").to_numpy(zero_copy_only=False) & np.isin(part, list(ends)))
            yield pa.RecordBatch.from_pydict({"conv_id": ids, "pos": pos, "a": lanes[0].view(np.int64), "b": lanes[1].view(np.int64), "x": batch.column("x"),
                                              "y": batch.column("y"), "size": batch.column("size"), "final": final})

    return stored(scanned.mapInArrow(join, "conv_id long, pos long, a long, b long, x long, y long, size long, final boolean"), "trie-turns")


def _members(turns: DataFrame, branch: Branch, bases: tuple[int, ...]) -> tuple[DataFrame, DataFrame]:
    """Every non-empty prefix of every rebuilt conversation, and one row for each conversation."""
    base, head = (c.cast("long") for c in branch(F.col("conv_id")))
    lengths = turns.where("final").select("conv_id", F.col("pos").alias("length"), base.alias("base"), head.alias("head"))
    heads = (lengths.where("head > 0").join(turns.withColumnRenamed("conv_id", "base"), "base").where("pos <= head")
             .select("conv_id", F.col("pos").alias("depth"), "a", "b", "x", "y", "size", (F.col("length") <= F.col("head")).alias("whole"),
                     (F.col("final") | (F.col("pos") == F.col("head"))).alias("last")))
    heads = stored(heads, "trie-heads")
    tops = heads.where("last").select("conv_id", F.struct("depth", "a", "b").alias("top"))
    cuts = turns.where(F.col("pos") == head).select("conv_id", F.struct("a", "b").alias("cut"))
    places = stored(lengths.join(tops, "conv_id", "left").join(cuts, "conv_id", "left"), "trie-places")
    own = turns.where(F.col("pos") > head).join(places.drop("length", "base"), "conv_id")
    shift = F.coalesce("top.depth", F.lit(0)) - F.col("head")
    none = F.lit(0).cast("long")
    own = own.select("conv_id", (F.col("pos") + shift).alias("depth"), "a", "b", "x", "y", "size", "final", shift.cast("long").alias("shift"),
                     *[F.coalesce(f"{s}.{lane}", none).alias(f"{s}_{lane}") for s in ("top", "cut") for lane in "ab"])
    heads = heads.select("conv_id", "depth", "a", "b", "x", "y", "size", (F.col("last") & F.col("whole")).alias("final"), none.alias("shift"),
                         *[none.alias(f"{s}_{lane}") for s in ("top", "cut") for lane in "ab"])

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            depth, shift = batch.column("depth").to_numpy(), batch.column("shift").to_numpy()
            out = {"conv_id": batch.column("conv_id"), "depth": depth}
            for lane, (name, code) in enumerate(zip("ab", "xy")):
                here = _ints(batch, f"top_{name}") + shifted(bases[lane], _ints(batch, name) - _ints(batch, f"cut_{name}"), shift)
                out[name] = here.view(np.int64)
                out["up_" + name] = (here - shifted(bases[lane], _ints(batch, code), depth - 1)).view(np.int64)
            yield pa.RecordBatch.from_pydict(out | {c: batch.column(c) for c in ("x", "y", "size", "final")})

    kind = "conv_id long, depth long, a long, up_a long, b long, up_b long, x long, y long, size long, final boolean"
    return stored(heads.unionByName(own).mapInArrow(combine, kind), "trie-members"), places


def _subtree_sums(shared: DataFrame) -> DataFrame:
    """Add up ``leaves`` and ``saved`` over the subtrees below all nodes (depth, a, b, up_a, up_b) but the root."""
    deepest, step = shared.agg(F.max("depth")).first()[0] or 0, 1
    while step < deepest:
        # what a node has gathered so far goes to the node ``step`` turns above it
        higher = shared.where(F.col("depth") > step)
        gains = higher.groupBy((F.col("depth") - step).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(
            F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        next_up = higher.select((F.col("depth") + step).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("up_a").alias("far_a"), F.col("up_b").alias("far_b"))
        shared = (shared.join(gains, NODE, "left").join(next_up, ["depth", "up_a", "up_b"], "left")
                  .select(*NODE, F.col("far_a").alias("up_a"), F.col("far_b").alias("up_b"), *[(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in ("leaves", "saved")]))
        shared, step = stored(shared, "trie-sums"), step * 2
    return shared.select(*NODE, "leaves", "saved")


def _ends_hashes(ends: DataFrame) -> DataFrame:
    """(depth, a, b, ends_sha256) of the ids of all conversations that end in a node, in ascending order.

    Ids are joined to texts piece by piece; only these texts pass through the hash one after another.
    """
    pieces = (ends.groupBy(*NODE, F.shiftright("conv_id", PIECE_BITS).alias("piece"))
              .agg(F.concat_ws(",", F.sort_array(F.collect_list("conv_id")).cast("array<string>")).alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state, done = None, None, []
        for batch in batches:
            for *here, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids"))):
                if here != node:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = here, hashlib.sha256()
                else:
                    state.update(b",")
                state.update(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [*NODE, "ends_sha256"])
                done = []
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, state.hexdigest())], [*NODE, "ends_sha256"])

    return pieces.repartition(*NODE).sortWithinPartitions(*NODE, "piece").select(*NODE, "ids").mapInArrow(digest, "depth long, a long, b long, ends_sha256 string")


def prefix_trie(conversations: DataFrame, branch: Branch, bases: tuple[int, ...] = BASES) -> DataFrame:
    """One row for each distinct prefix of the rebuilt conversations, from the empty one on.

    ``branch`` maps a conversation's id to (base, head): it is rebuilt from the first ``head`` turns of conversation
    ``base`` (all if there are fewer, none if it is missing) and its own turns after its first ``head``. Turns are
    ordered by number, those without one first, and turns of the same number by role and text. A missing role or
    text is empty; rows without a conversation are left out; repeated rows are turns of their own. An empty table
    gives no rows, and columns beyond conv_id, turn, role and text are ignored.

    A node is named by its smallest conversation and its depth. Returned are its parent's conversation, its
    conversations (n_convs), children, leaves below or at it, the bytes saved by storing each turn of its subtree
    once (saved_tokens), and the SHA-256 of the ids of the conversations that end in it.
    """
    turns = _scan(conversations, bases)
    members, places = _members(turns, branch, bases)
    code = F.struct("x", "y")
    nodes = stored(members.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("up_a").alias("up_a"), F.min("up_b").alias("up_b"), F.min("size").alias("size"),
        F.count_if("final").alias("n_ends"), F.max(F.when(F.col("final"), F.col("conv_id"))).alias("end"), (F.min(code) == F.max(code)).alias("same")), "trie-nodes")
    if not nodes.where("not same").isEmpty():  # different turns met in one node: take other products
        return prefix_trie(conversations, branch, tuple((base * 0x5851F42D4C957F2D + 2) % (1 << 64) | 1 for base in bases))

    children = nodes.groupBy((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(
        F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("lone"))
    nodes = stored(nodes.drop("same").join(children, NODE, "left").na.fill(0, ["n_children", "lone"]), "trie-children")
    # below a node of one conversation there is one leaf, and nothing to save
    saved = (F.col("n_convs") - 1) * F.col("size")
    shared = nodes.where("n_convs > 1").select(*NODE, "up_a", "up_b", (F.col("lone") + (F.col("n_children") == 0).cast("long")).alias("leaves"), saved.alias("saved"))
    sums = _subtree_sums(shared)
    parents = nodes.where("n_children > 0").select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent"))

    zero = [F.lit(0).cast("long").alias(c) for c in NODE]
    root_ends = places.where("top is null and length <= head").select(*zero, "conv_id")
    ends = members.where("final").join(nodes.where("n_ends > 1").select(*NODE), NODE).select(*NODE, "conv_id").union(root_ends)
    hashes = _ends_hashes(ends)
    root = (places.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
            .crossJoin(nodes.agg(F.count_if(F.col("depth") == 1).alias("n_children"), F.count_if(F.col("n_children") == 0).alias("leaves"), F.sum(saved).alias("saved")))
            .select(*zero, "conv_id", F.lit(None).cast("long").alias("parent"), "n_convs", "n_children", F.greatest("leaves", F.lit(1)).alias("leaves"),
                    F.coalesce("saved", F.lit(0)).alias("saved"), F.lit(None).cast("long").alias("end")))
    least = places.agg(F.min("conv_id").alias("least"))
    below = (nodes.join(parents, ["depth", "up_a", "up_b"], "left").join(sums, NODE, "left").crossJoin(F.broadcast(least))
             .select(*NODE, "conv_id", F.coalesce("parent", "least").alias("parent"), "n_convs", "n_children", F.coalesce("leaves", F.lit(1)).alias("leaves"),
                     F.coalesce("saved", F.lit(0)).alias("saved"), "end"))
    single = F.sha2(F.coalesce(F.col("end").cast("string"), F.lit("")), 256)
    return root.unionByName(below).join(hashes, NODE, "left").select(
        "conv_id", "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", single).alias("ends_sha256"))


def conversation_prefixes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trie of all conversations, each continuing from the head of the first one of its family of five."""
    def family(conv_id: Column) -> tuple[Column, Column]:
        return conv_id - F.pmod(conv_id, F.lit(5)), F.crc32(conv_id.cast("string").cast("binary")) % 9

    return prefix_trie(read_table(spark, base_dir, "conversations"), family)
