"""Tables that one step of a job hands to the next."""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.session import job_folder


_made = threading.local()  # the folders that this thread has stored tables in


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    It is computed once, however often it is read, and lost executors cost no more than a re-read.
    """
    spark = df.sparkSession
    path = job_folder(spark, name)
    df.write.parquet(path)
    _made.paths = [*getattr(_made, "paths", []), path]
    return spark.read.schema(df.schema).parquet(path)


def stored_alone(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store the table that ``make`` gives and remove those that ``make`` itself has stored on the way."""
    before = len(getattr(_made, "paths", []))
    result = stored(make(), name)
    *helpers, own = _made.paths[before:]
    jvm, conf = result.sparkSession.sparkContext._jvm, result.sparkSession.sparkContext._jsc.hadoopConfiguration()
    for path in map(jvm.org.apache.hadoop.fs.Path, helpers):
        path.getFileSystem(conf).delete(path, True)
    _made.paths = [*_made.paths[:before], own]
    return result


def numbered(df: DataFrame, name: str) -> DataFrame:
    """(row, document): every row of ``df`` as a struct, with a number of its own.

    The numbers are stored with the rows, so they stay the same however often the table is read.
    """
    return stored(df.select(F.monotonically_increasing_id().alias("row"), F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("document")), name)


def row_blocks(rows: DataFrame, *times: str) -> DataFrame:
    """(block, members): the ``row`` numbers of ``rows``, one bit each, in blocks of 64 neighbours.

    A row that is wanted more than once has a different value of ``times`` for each time.
    """
    bit = F.expr("shiftleft(1L, CAST(row & 63 AS INT))")
    return rows.groupBy(F.shiftright("row", 6).alias("block"), *times).agg(F.bit_or(bit).alias("members")).select("block", "members")


def picked(rows: DataFrame, blocks: DataFrame) -> DataFrame:
    """The documents of those ``numbered`` rows that ``blocks`` hold, once for every block that a row is in.

    Blocks take a bit or so for each document, so they can be broadcast where the documents are far too many to shuffle.
    """
    mine = rows.withColumn("block", F.shiftright("row", 6))
    return mine.join(blocks, "block").where("bit_get(members, CAST(row & 63 AS INT)) = 1").select("document.*")
