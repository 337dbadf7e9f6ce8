"""Streaming reads of the append-only input tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from panelkit import schemas


def table_stream(spark: SparkSession, location: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the files of input table ``name`` with its declared schema.

    ``location`` is either a folder holding ``<name>.parquet`` (one file or a
    folder of files) or the table's own folder.  New files are picked up as
    they land; ``max_files`` bounds how many one micro-batch takes.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    candidate = os.path.join(location, f"{name}.parquet")
    if os.path.isfile(candidate):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(location)
    if os.path.isdir(candidate):
        return reader.parquet(candidate)
    return reader.parquet(location)
