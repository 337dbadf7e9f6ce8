"""Writing to a relational target over JDBC (the operations database)."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", batch_rows: int = 50,
               truncate: bool = True, properties: dict | None = None, max_connections: int = 8) -> None:
    """Append to or replace ``table`` with the rows of ``df``, ``batch_rows`` rows per insert batch.

    Overwrite uses ``truncate`` so the table keeps its definition; the number of
    parallel connections is capped by coalescing to ``max_connections``.
    """
    writer = (df.coalesce(max_connections).write.format("jdbc")
              .option("url", url).option("dbtable", table)
              .option("batchsize", batch_rows).option("truncate", str(truncate).lower())
              .mode(mode))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
