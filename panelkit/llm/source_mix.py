"""Mix sources to target weights by systematic sampling.

Every source gets a share of all words in proportion to its weight, but at most ``max_repeats`` times its
own words; what is cut off goes to the others by weight. Each document then expects target / source words
copies. Expected copies are summed along the source's documents ordered by size, one offset is added, and
a document is taken once for every whole number that its stretch of the sum crosses. Neighbours have like
sizes, so the words taken come near the target; of a few spaced offsets, the one that comes nearest counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm.tables import numbered, picked, row_blocks, stored, stored_alone
from panelkit.sources.tables import read_table

#: Weights dealt to the sources in code-point order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
#: Offsets tried for every source.
OFFSETS = 32
#: Documents of a source and size class are numbered in so many separate groups.
GROUPS = 512


def word_count(text: Column) -> Column:
    """Number of runs of characters other than blank, tab, line feed, vertical tab, form feed, return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target) from (source, size) rows; targets add up to the words of all sources.

    A source is capped exactly when the share it would get, with all sources of a lower ratio of cap to
    weight capped, reaches its cap; so one pass in the order of that ratio settles all targets. The two
    windows run over one row per source.
    """
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    by_source = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
                 .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                    (order % len(weights) + 1).cast("int"))))
    cap = F.col("source_size") * float(max_repeats)
    by_ratio = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_ratio.rowsBetween(Window.unboundedPreceding, -1), by_ratio.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    level = by_source.withColumn("level", left / F.sum("weight").over(after))
    # once a source stays below its cap, all later ones get the same level
    level = level.withColumn("open", F.min(F.when(F.col("level") * F.col("weight") <= cap, F.struct(cap / F.col("weight"), F.col("level")).alias("x"))).over(Window.partitionBy()))
    share = F.col("open").getField("level") * F.col("weight")
    return level.select("source", "source_size", F.coalesce(F.least(cap, share), cap).alias("target"))


def mix_plan(documents: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 1, keep: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) of every document, and its ``keep`` columns.

    A null text has size 0 and null is a source of its own. Repeated rows are sampled each. The same
    documents and seed always give the same copies, however they are partitioned.
    """
    sized = stored(documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("digest"), *keep), "mix-sizes")
    # groups of like size, split by a hash of id and text so that no source is numbered by one task
    cell = ["source", "size_class", "part"]
    placed = (sized.withColumn("size_class", F.floor(F.log2(F.col("size") + F.lit(1.0)) * 4))
              .withColumn("part", F.pmod("digest", F.lit(GROUPS))))
    earlier = Window.partitionBy("source").orderBy("size_class", "part").rowsBetween(Window.unboundedPreceding, -1)
    cells = (placed.groupBy(*cell).agg(F.count("*").alias("n"))
             .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
             .join(source_targets(sized, weights, max_repeats).withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
             .select(*[F.col(c).alias("c_" + c) for c in cell], "before", "source_size", "target"))
    ranked = placed.withColumn("rank", F.row_number().over(Window.partitionBy(*cell).orderBy("size", "doc_id", "digest")))
    same = [F.col(c).eqNullSafe(F.col("c_" + c)) for c in cell]
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    placed = ranked.join(cells, same).select("doc_id", "source", "size", "source_size", "target", *keep, rate.alias("rate"),
                                             (F.col("before") + F.col("rank")).alias("upto"))

    # evenly spaced offsets from a random first one; each source keeps the one that meets its target best
    first = F.pmod(F.xxhash64(F.col("source"), F.lit(seed)), F.lit(1_000_003)) / 1_000_003.0
    offsets = [F.pmod(first + F.lit(k / OFFSETS), F.lit(1.0)) for k in range(OFFSETS)]

    def copies(offset: Column) -> Column:
        return (F.floor(F.col("upto") * F.col("rate") + offset) - F.floor((F.col("upto") - 1) * F.col("rate") + offset)).cast("long")

    tried = placed.groupBy("source").agg(F.first("target").alias("t"), *[F.sum(F.col("size") * copies(o)).alias(f"w{k}") for k, o in enumerate(offsets)])
    best = F.array_min(F.array(*[F.struct(F.abs(F.col(f"w{k}") - F.col("t")), o.alias("offset")) for k, o in enumerate(offsets)]))
    chosen = tried.select(F.col("source").alias("s"), best.getField("offset").alias("offset"))
    return (placed.join(chosen, F.col("source").eqNullSafe(F.col("s")))
            .select("doc_id", "source", "size", "source_size", "target", copies(F.col("offset")).alias("copies"), *keep))


def mixed_documents(documents: DataFrame, **settings) -> DataFrame:
    """The mix itself: every row as often as it was taken, with the columns of ``documents``.

    Rows without an id, or with the same one, are each taken by their own number of copies.
    """
    rows = numbered(documents, "mix-rows")

    def copies() -> DataFrame:
        plan = mix_plan(rows.select("row", "document.doc_id", "document.source", "document.text"), keep=("row",), **settings)
        each = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")
        return row_blocks(plan.where("copies > 0").select("row", each), "copy")

    return picked(rows, stored_alone(copies, "mix-copies"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document go into a mix of the sources by weight."""
    plan = mix_plan(read_table(spark, base_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
