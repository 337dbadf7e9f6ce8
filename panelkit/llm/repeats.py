"""Find and cut passages that stand in more than one place of a corpus, exactly and at any position.

Both removals look for repeated windows: so many consecutive bytes, or words. A window's anchor is its least
gram by hash, so equal windows have equal anchors, and neighbouring windows mostly share theirs: they
travel as one run. First only the anchors are counted, one small row for each run. The texts of runs whose
anchor stands elsewhere too then meet by anchor, where their windows are compared.

For words, this is the compaction of a De Bruijn graph. Windows are its edges, and a run is a path of edges
that doesn't branch within a document; paths are joined on the anchor they share, and each edge leads back to
the first document it stands in.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.runs import anchored_runs, repeats_itself, run_hashes
from panelkit.llm.tables import stored
from panelkit.llm.words import BYTE_CODES, NON_BLANK, Words, pieces
from panelkit.sources.tables import read_table

#: Anchors with more runs, or more windows in them, are compared by Spark, row by row, instead of in one task.
MANY_RUNS, MANY_WINDOWS = 5_000, 1 << 20
#: Bytes of runs compared at a time; each takes some sixty bytes of memory meanwhile.
BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class Kind:
    """What windows are made of: how many units, how many of them in a gram, and how texts are cut into units."""

    window: int
    gram: int
    words: bool
    #: Whether only windows that also stand in a document with a smaller id count, or those of any other place.
    keep_first: bool

    def units(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of all units, and where each document's begin."""
        if self.words:
            text = Words(data, offsets, NON_BLANK, lower=False)
            return text.hashes(), text.bounds
        return BYTE_CODES[data], offsets - offsets[0]


BYTES = Kind(window=400, gram=200, words=False, keep_first=False)
WORDS = Kind(window=13, gram=5, words=True, keep_first=True)


def _batch(**columns: np.ndarray | list) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in columns.items()})


def _runs(documents: DataFrame, kind: Kind) -> DataFrame:
    """(anchor, doc_id, first, last, places) of every run; positions count units from the document's start."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in pieces(batches):
            codes, bounds = kind.units(data, offsets)
            runs = anchored_runs(codes, bounds, kind.window, kind.gram)
            anchor, owner, first, last = runs
            places = np.ones(len(anchor), np.int32) if kind.keep_first else 1 + repeats_itself(codes, runs, kind.window, kind.gram).astype(np.int32)
            yield _batch(anchor=anchor.view(np.int64), doc_id=rows.column(0).to_numpy()[owner], first=(first - bounds[owner]).astype(np.int32),
                         last=(last - bounds[owner]).astype(np.int32), places=places)

    return documents.mapInArrow(find, "anchor long, doc_id long, first int, last int, places int")


def _windows(texts: DataFrame, kind: Kind) -> DataFrame:
    """(anchor, many, doc_id, first, windows) from texts with their ``runs``: bytes of each run, or its windows' hashes."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in pieces(batches):
            codes, bounds = kind.units(data, offsets) if kind.words else (data, offsets - offsets[0])
            runs = rows.column(2)
            each, owner = runs.flatten(), np.repeat(np.arange(len(rows)), np.diff(runs.offsets.to_numpy()))
            first, last = (each.field(name).to_numpy().astype(np.int64) for name in ("first", "last"))
            own = np.flatnonzero(last + kind.window <= np.diff(bounds)[owner])  # others are of a longer text with the same id
            each, owner, first, last = each.take(pa.array(own)), owner[own], first[own], last[own]
            at, end = first + bounds[owner], last + bounds[owner]
            if kind.words:
                codes, end = run_hashes(codes, kind.window), end + 1
            else:
                end = end + kind.window
            yield _batch(anchor=each.field("anchor"), many=each.field("many"), doc_id=rows.column(0).to_numpy()[owner], first=first.astype(np.int32),
                         windows=pa.array([codes[a:b].tobytes() for a, b in zip(at.tolist(), end.tolist())], pa.binary()))

    return texts.mapInArrow(cut, "anchor long, many boolean, doc_id long, first int, windows binary")


def _sizes(batch: pa.RecordBatch) -> np.ndarray:
    """Bytes of each run."""
    return pc.binary_length(batch.column("windows")).to_numpy(zero_copy_only=False).astype(np.int64)


def _unpacked(batch: pa.RecordBatch | pa.Table, kind: Kind) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, document and position of all windows of the runs in ``batch``."""
    runs = [np.frombuffer(x, np.uint64 if kind.words else np.uint8) for x in batch.column("windows").to_pylist()]
    sizes = np.array([len(x) for x in runs], np.int64)
    hashes = np.concatenate(runs)
    if not kind.words:
        begin = np.cumsum(sizes) - sizes
        sizes = sizes - kind.window + 1
        own = np.arange(sizes.sum()) + np.repeat(begin - (np.cumsum(sizes) - sizes), sizes)
        hashes = run_hashes(BYTE_CODES[hashes], kind.window)[own]
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return hashes, np.repeat(batch.column("doc_id").to_numpy(), sizes), np.repeat(batch.column("first").to_numpy(), sizes) + within


def _spans(doc: np.ndarray, at: np.ndarray, window: int) -> pa.RecordBatch:
    """Units covered by the windows, as (doc_id, first, last) with windows that touch or overlap joined."""
    order = np.lexsort((at, doc))
    doc, at = doc[order], at[order]
    start = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (at[1:] > at[:-1] + window)]) if len(doc) else order
    end = np.r_[start[1:], len(doc)] - 1 if len(doc) else order
    return _batch(doc_id=doc[start], first=at[start].astype(np.int32), last=(at[end] + window).astype(np.int32))


def _compared(runs: DataFrame, kind: Kind) -> DataFrame:
    """(doc_id, first, last) covered by repeated windows; all runs of an anchor are in one partition, side by side."""
    def judge(table: pa.Table) -> pa.RecordBatch:
        hashes, doc, at = _unpacked(table, kind)
        _, group, count = np.unique(hashes, return_inverse=True, return_counts=True)
        if kind.keep_first:
            least = np.full(len(count), np.iinfo(np.int64).max)
            np.minimum.at(least, group, doc)
            again = doc > least[group]
        else:
            again = count[group] > 1
        return _spans(doc[again], at[again], kind.window)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        last, size = None, 0
        for batch in batches:
            if not len(batch):
                continue
            anchors = batch.column("anchor").to_numpy()
            until = np.cumsum(_sizes(batch))
            begins = np.r_[np.flatnonzero(np.r_[anchors[0] != last, anchors[1:] != anchors[:-1]]), len(batch)]
            done = 0
            for here, following in zip(begins[:-1], begins[1:]):
                # an anchor begins, so what waits is complete; judge it before it gets too much
                if size + until[following - 1] - (until[done - 1] if done else 0) > BATCH_BYTES:
                    waiting.append(batch.slice(done, here - done))
                    if sum(map(len, waiting)):
                        yield judge(pa.Table.from_batches(waiting))
                    waiting, done, size = [], here, 0
            waiting.append(batch.slice(done))
            size += until[-1] - (until[done - 1] if done else 0)
            last = anchors[-1]
        if waiting and sum(map(len, waiting)):
            yield judge(pa.Table.from_batches(waiting))

    return runs.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "doc_id long, first int, last int")


def _compared_by_rows(runs: DataFrame, kind: Kind) -> DataFrame:
    """The same for anchors with many runs: one row for each window, counted and joined by Spark."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = np.cumsum(_sizes(batch)) // BATCH_BYTES
            cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True])
            for a, b in zip(cuts[:-1], cuts[1:]):
                hashes, doc, at = _unpacked(batch.slice(a, b - a), kind)
                yield _batch(window=hashes.view(np.int64), doc_id=doc, first=at.astype(np.int32))

    rows = runs.mapInArrow(unpack, "window long, doc_id long, first int")
    known = rows.groupBy("window").agg(F.count("*").alias("n"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    known = known.where("low < high" if kind.keep_first else "n > 1").select("window", "low")
    again = rows.join(known, "window").where("doc_id > low" if kind.keep_first else "true")
    return again.select("doc_id", "first", (F.col("first") + kind.window).alias("last"))


def repeated_spans(documents: DataFrame, kind: Kind) -> DataFrame:
    """(doc_id, spans): the units of every document that repeated windows cover; spans may overlap."""
    texts = documents.select("doc_id", "text")
    known = texts.where("doc_id is not null")
    runs = _runs(known, kind)
    if kind.words:  # there are many: both uses below share this one shuffle, as they read the same rows and columns
        runs = runs.where("anchor is not null and doc_id is not null").repartition("anchor")
    else:
        runs = stored(runs, "repeat-runs")
    anchors = runs.groupBy("anchor").agg((F.count("*") if kind.keep_first else F.sum("places")).alias("n"), F.min("doc_id").alias("low"),
                                          F.max("doc_id").alias("high"), F.sum(F.col("last") - F.col("first") + 1).alias("windows"))
    many = (F.col("n") > MANY_RUNS) | (F.col("windows") > MANY_WINDOWS)
    anchors = anchors.where("low < high" if kind.keep_first else "n > 1").select("anchor", many.alias("many"))
    wanted = runs.join(anchors, "anchor").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "many", "first", "last")).alias("runs"))
    met = stored(_windows(known.join(wanted, "doc_id").select("doc_id", "text", "runs"), kind), "repeat-windows")
    spans = _compared(met.where("not many"), kind).union(_compared_by_rows(met.where("many"), kind))
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def _cut(documents: DataFrame, kind: Kind, fields: str, work: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple]) -> DataFrame:
    """``fields`` from each document's bytes, the offsets of its units and whether each unit is repeated."""
    marked = documents.select("doc_id", "text").join(repeated_spans(documents, kind), "doc_id", "left").select("doc_id", "text", "spans")
    names = [f.split()[0] for f in fields.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in pieces(batches):
            text = Words(data, offsets, NON_BLANK, lower=False) if kind.words else None
            bounds = text.bounds if kind.words else offsets - offsets[0]
            out = []
            for i, spans in enumerate(rows.column(2)):
                edge = np.zeros(bounds[i + 1] - bounds[i] + 1, np.int64)
                if spans.is_valid:
                    for name, step in (("first", 1), ("last", -1)):  # of rows that share an id, another may be longer
                        np.add.at(edge, np.minimum(spans.values.field(name).to_numpy(), len(edge) - 1), step)
                own = slice(bounds[i], bounds[i + 1])
                out.append(work(data if kind.words else data[own], (text.starts[own], text.ends[own]) if kind.words else None, np.cumsum(edge[:-1]) > 0))
            kinds = [pa.string() if f.endswith("string") else pa.int64() for f in fields.split(", ")]
            yield pa.RecordBatch.from_arrays([rows.column(0), *(pa.array(c, k) for c, k in zip(zip(*out), kinds))], ["doc_id", *names])

    return marked.mapInArrow(run, f"doc_id long, {fields}")


def cut_repeated_bytes(documents: DataFrame, kind: Kind = BYTES) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) without any byte of a repeated 400-byte string.

    Every copy goes, also the first; matches stay within a document. A null text is empty. Rows that share an
    id are taken for one document, and a row without an id stays as it is.
    """
    def work(data, _, gone):
        kept = data[~gone].tobytes()
        return len(data), int(gone.sum()), int((gone & ~np.r_[False, gone[:-1]]).sum()) if len(gone) else 0, hashlib.sha256(kept).hexdigest()

    return _cut(documents, kind, "n_bytes long, n_removed long, n_spans long, kept_sha256 string", work)


def cut_repeated_words(documents: DataFrame, kind: Kind = WORDS) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256) without words of 13-word windows that stand in an earlier document.

    Earlier means a smaller id, so the first copy stays. A null text has no words. Rows that share an id are
    taken for one document, and a row without an id stays as it is.
    """
    def work(data, words, gone):
        kept = b" ".join(data[a:b].tobytes() for a, b in zip(words[0][~gone].tolist(), words[1][~gone].tolist()))
        return len(gone), int(gone.sum()), hashlib.sha256(kept).hexdigest()

    return _cut(documents, kind, "n_words long, n_removed long, kept_sha256 string", work)


def repeated_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without long byte strings that stand anywhere else."""
    return cut_repeated_bytes(read_table(spark, base_dir, "documents"))


def repeated_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier documents."""
    return cut_repeated_words(read_table(spark, base_dir, "documents"))
