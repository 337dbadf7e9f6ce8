"""Group spelling variants: words one letter apart, where one is far more frequent than the other.

Two words one edit apart share their first or their last half, so only words of one half are compared. Within
such a group, the vocabulary is indexed by position and letter: one bitset for each pair tells which words have that
letter there. A word is then searched in all others at once. Letter by letter, four bitsets are carried on: words
without an error so far, and those with one letter replaced, inserted (the index is read one position further) or
deleted (one position back).
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.tables import stored
from panelkit.sources.tables import read_table

LETTERS = "[A-Za-zÀ-ÿ]+"
#: A variant's form is at least so many times as frequent.
RATIO = 10
#: Words of a group that are indexed together; larger groups are compared block by block.
BLOCK = 4096


class PositionIndex:
    """Bitsets over a list of words: which of them have a letter at a position, and which have a length."""

    def __init__(self, words: list[str]):
        self.words, self.at, self.long = words, {}, {}
        for i, word in enumerate(words):
            bit = 1 << i
            self.long[len(word)] = self.long.get(len(word), 0) | bit
            for place in enumerate(word):
                self.at[place] = self.at.get(place, 0) | bit

    def near(self, word: str) -> list[int]:
        """Places of all words exactly one inserted, deleted or replaced letter away from ``word``."""
        at, exact = self.at, (1 << len(self.words)) - 1
        replaced = inserted = deleted = 0
        for i, letter in enumerate(word):
            here = at.get((i, letter), 0)
            inserted = (inserted | exact) & at.get((i + 1, letter), 0)
            deleted = (deleted & at.get((i - 1, letter), 0)) | exact
            replaced = (replaced & here) | (exact & ~here)
            exact &= here
        found = (replaced & self.long.get(len(word), 0) | (inserted | exact) & self.long.get(len(word) + 1, 0)
                 | deleted & self.long.get(len(word) - 1, 0))
        out = []
        while found:
            low = found & -found
            out.append(low.bit_length() - 1)
            found ^= low
        return out


def altered_words(documents: DataFrame, every: int = 31) -> DataFrame:
    """Each run of letters in the texts as a word, A-Z in lower case; one in ``every`` loses a letter.

    Whether and which depends on the CRC-32 of the document's id and the word, so typing errors are made up the same way
    in every run. A null text has no words; a document without an id counts as having an empty one.
    """
    run = F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = documents.select("doc_id", F.explode(F.regexp_extract_all(F.col("text").cast("string"), F.lit(LETTERS), F.lit(0))).alias("run"))
    words = words.select(run.alias("word"), F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), run).cast("binary")).alias("h"))
    gone = (F.col("h") % F.char_length("word")).cast("int")
    shorter = F.concat(F.substring("word", F.lit(1), gone), F.substring("word", gone + 2, F.char_length("word")))
    return words.select(F.when(F.col("h") % every == 0, shorter).otherwise(F.col("word")).alias("word"))


def vocabulary(words: DataFrame, least_length: int = 7, least_count: int = 2) -> DataFrame:
    """(word, n) of all words of at least so many letters that occur often enough."""
    return words.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _halves(size: Column) -> Column:
    """The groups of a word as shorter or equal partner (its own size) and as the longer one (one less)."""
    half = (size / 2).cast("int")
    return F.array(*[F.struct(size.alias("size"), F.lit(first).alias("first"), (F.substring("word", F.lit(1), half) if first else F.substring("word", -half, half)).alias("half"))
                     for first in (True, False)])


def near_words(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """(word, near, near_n): all pairs of words of ``words`` (word, n) one edit apart, in both directions.

    Words have at least 3 letters. A pair is found in the group of its first half or, if that differs, its last.
    """
    length = F.char_length("word")
    placed = words.select("word", "n", F.explode(F.concat(_halves(length), _halves(length - 1))).alias("group"))
    groups = placed.groupBy("group").agg(F.count("*").alias("in_group"), F.min(F.char_length("word")).alias("short")).where("in_group > 1 and short = group.size")
    # large groups are dealt into blocks; each block meets every other one in a cell of its own
    blocks = F.ceil(F.col("in_group") / block).cast("int")
    dealt = placed.join(groups.select("group", blocks.alias("blocks")), "group").withColumn("own", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    entry = F.struct("word", "n").alias("entry")
    searched = dealt.select("group", F.col("own").alias("row"), others, entry, F.lit(True).alias("query")).where(F.char_length("entry.word") == F.col("group.size"))
    indexed = dealt.select("group", others, F.col("own").alias("column"), entry, F.lit(False).alias("query")).select("group", F.col("other").alias("row"), F.col("column").alias("other"), "entry", "query")
    cells = searched.union(indexed).groupBy("group", "row", "other").agg(
        *[F.collect_list(F.when(F.col("query") == q, F.col("entry"))).alias(name) for q, name in ((True, "searched"), (False, "indexed"))])
    cells = cells.where("size(searched) > 0 and size(indexed) > 0").select(
        "group.size", "group.first", *[F.col(f"{side}.{field}").alias(f"{side}_{field}") for side in ("searched", "indexed") for field in ("word", "n")])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, first, words, counts, known, known_counts in zip(*(column.to_pylist() for column in batch.columns)):
                index, half, out = PositionIndex(known), size // 2, []
                for word, n in zip(words, counts):
                    for i in index.near(word):
                        other = known[i]
                        if first or word[:half] != other[:half]:
                            out.append((word, other, known_counts[i]))
                            if len(other) > len(word):  # longer words are not searched for in this group
                                out.append((other, word, n))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["word", "near", "near_n"])

    return cells.mapInArrow(search, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the end of the chain of forms from each word that has one. Each round doubles the steps made."""
    ahead = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(ahead.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved")), "spelling-roots")
        ahead = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return ahead


def spelling_forms(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for every row (word, n) of ``words``, which are distinct.

    The form of a word is the most frequent word one edit away (of equal ones the first by code points), if it is at least
    ``ratio`` times as frequent, else null. The root is where following the forms ends, the word itself
    without a form. Forms are ever more frequent, so chains end. An empty vocabulary gives no rows.
    """
    words = stored(words, "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    known = words.join(near, "word", "left").withColumn("form_n", -F.col("best.rank"))
    formed = F.col("form_n") >= ratio * F.col("n")
    known = stored(known.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(formed, F.col("best.near")).alias("form"), F.when(formed, F.col("form_n")).alias("form_n")), "spelling-forms")
    roots = _roots(known.where("form is not null"))
    return known.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spelling variants among the longer words of all documents, with typing errors made up in one word of 31."""
    forms = spelling_forms(vocabulary(altered_words(read_table(spark, base_dir, "documents"))))
    return forms.select("word", "form", "root", "n", "n_near", "form_n")
