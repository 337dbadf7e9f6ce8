"""Parquet input tables, read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit import schemas
from panelkit.session import table_path


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table from ``base_dir`` with its declared schema."""
    schema = schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def spread_narrow_scan(df: DataFrame) -> DataFrame:
    """Round-robin a scan that came back as fewer splits than the cluster has task slots.

    Page bodies are expensive to parse, and a small file stored as one row
    group is read by a single task.  Large inputs arrive as many splits and
    are left as they are, so no shuffle is added at scale.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def register_views(spark: SparkSession, base_dir: str, names=None) -> None:
    """Register input tables as temporary views under their own names."""
    for name in names or schemas.TABLES:
        read_table(spark, base_dir, name).createOrReplaceTempView(name)
