"""Reads from the operations database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
              partition_column: str | None = None, lower_bound=None, upper_bound=None,
              num_partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Read a table or a query, split across ``num_partitions`` parallel readers.

    Parallel reads need a numeric, date or timestamp ``partition_column`` with
    bounds; a query is then wrapped as a derived table, because the JDBC
    source cannot combine ``query`` with partitioning.  Filters and column
    selections on the result are pushed into the database's SQL.
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    source = table if table is not None else f"({query}) AS q"
    if partition_column is not None:
        reader = (reader.option("dbtable", source).option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", num_partitions))
    elif query is not None:
        reader = reader.option("query", query)
    else:
        reader = reader.option("dbtable", table)
    return reader.load()
