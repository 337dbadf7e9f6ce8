"""Exact medians of groups of any size, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Sketches place a value within 1 / ACCURACY of a group's rows.
ACCURACY = 10_000


def exact_medians(rows: DataFrame, key: str, value: str) -> DataFrame:
    """(key, median): the middle value of every group, or the mean of the two middle ones; nulls are ignored.

    A sketch finds two values close to the middle on either side.  Only what
    lies between them, a few rows in ten thousand, is counted by value and put in
    order; of the rest, the number below is enough.
    """
    rows = rows.filter(F.col(value).isNotNull() & F.col(key).isNotNull()).select(key, F.col(value).cast("double").alias("v"))
    near = F.percentile_approx("v", F.array(F.lit(0.5 - 2 / ACCURACY), F.lit(0.5 + 2 / ACCURACY)), ACCURACY)
    bounds = rows.groupBy(key).agg(near.alias("near"), F.count(F.lit(1)).alias("n"))
    placed = rows.join(bounds, key)
    below = placed.groupBy(key).agg(F.count_if(F.col("v") < F.col("near")[0]).alias("below"))
    middle = (placed.filter(F.col("v").between(F.col("near")[0], F.col("near")[1]))
              .groupBy(key, "n", "v").agg(F.count(F.lit(1)).alias("same")).join(below, key))
    until = F.col("below") + F.sum("same").over(Window.partitionBy(key).orderBy("v"))
    first, last = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    ranked = middle.withColumn("until", until).withColumn("after", F.col("until") - F.col("same"))
    pick = [F.max(F.when((F.col("after") < rank) & (rank <= F.col("until")), F.col("v"))) for rank in (first, last)]
    return ranked.groupBy(key).agg(((pick[0] + pick[1]) / 2).alias("median"))
