"""A Parquet table that changes only by committing a complete new version.

Data files are written to a fresh folder first. Only after the write has finished (and passed checks such as
"not empty") is a commit prepared aside and renamed to its version number. Readers use the latest complete
commit, so a failed or interrupted write is never visible and the old rows stay readable. A number can be
taken once: of two writers that started from the same version, the second gets a ``ConcurrentWriteError``
and changes nothing. Appends commit the previous paths plus the new folder, so earlier rows are never
rewritten. This gives replace, append, update and delete on plain Parquet without a table format.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.session import list_subfolders, path_exists, rename_new

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("paths", T.ArrayType(T.StringType())),
    T.StructField("n_rows", T.LongType()),
    T.StructField("operation", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
])


class EmptyInputError(ValueError):
    """Raised when a replace would leave the table empty and that was not allowed."""


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has committed since this one read the table."""


class VersionedTable:
    """A Parquet table changed only by committing complete new versions."""
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    @property
    def _commit_dir(self) -> str:
        return f"{self.root}/_commits"

    def head(self):
        """(number for the next commit, newest complete commit row or None)."""
        names = sorted((n for n in list_subfolders(self.spark, self._commit_dir) if n.startswith("v=")), reverse=True)
        following = int(names[0][2:]) + 1 if names else 0
        for name in names:
            path = f"{self._commit_dir}/{name}"
            if path_exists(self.spark, f"{path}/_SUCCESS"):
                rows = self.spark.read.schema(COMMIT_SCHEMA).parquet(path).collect()
                if rows:
                    return following, rows[0]
        return following, None

    def latest_commit(self):
        """The newest complete commit row, or None for a table never written."""
        return self.head()[1]

    def read(self) -> DataFrame:
        commit = self.latest_commit()
        if commit is None or not commit["paths"]:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*commit["paths"]).select(*self.schema.fieldNames())

    def _stage(self, df: DataFrame, max_rows_per_file: int | None = None,
               partition_by: str | None = None) -> tuple[str, int]:
        path = f"{self.root}/data/{uuid.uuid4().hex}"
        obs = Observation("staged")
        out = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).observe(
            obs, F.count(F.lit(1)).alias("n"))
        writer = out.write.mode("errorifexists")
        if max_rows_per_file:
            writer = writer.option("maxRecordsPerFile", max_rows_per_file)
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
        return path, int(obs.get["n"])

    def _commit(self, paths: list[str], n_rows: int, operation: str, version: int) -> None:
        """Publish ``version``, the number that ``head`` gave when the table was read."""
        row = (version, paths, n_rows, operation, dt.datetime.now(dt.timezone.utc))
        aside = f"{self._commit_dir}/staged-{uuid.uuid4().hex}"
        self.spark.createDataFrame([row], COMMIT_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(aside)
        if not rename_new(self.spark, aside, f"{self._commit_dir}/v={version:012d}"):
            raise ConcurrentWriteError(f"{self.root} has changed since it was read; nothing was written")

    def replace(self, df: DataFrame, allow_empty: bool = False, version: int | None = None) -> int:
        """Make ``df`` the whole content of the table; refuse an empty input unless allowed.

        ``version`` is the number from ``head`` when ``df`` was derived from the table's rows.
        """
        version = self.head()[0] if version is None else version
        path, n = self._stage(df)
        if n == 0 and not allow_empty:
            raise EmptyInputError(f"refusing to replace {self.root} with no rows")
        self._commit([path], n, "replace", version)
        return n

    def append(self, df: DataFrame, batch_rows: int | None = None, partition_by: str | None = None) -> int:
        """Add the rows of ``df`` (matched by column name), files of at most ``batch_rows`` rows."""
        version, last = self.head()
        named = df.select(*[F.col(name) for name in self.schema.fieldNames()])
        path, n = self._stage(named, batch_rows, partition_by)
        previous = list(last["paths"]) if last is not None else []
        total = (last["n_rows"] if last is not None else 0) + n
        self._commit(previous + [path], total, "append", version)
        return n

    def update_where(self, predicate, assignments: dict) -> int:
        """Rows where ``predicate`` is true get the assigned values; a null predicate keeps the row."""
        version = self.head()[0]
        current = self.read()
        hit = F.coalesce(predicate, F.lit(False))
        cols = [F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
                for c in current.columns]
        return self.replace(current.select(*cols), allow_empty=True, version=version)

    def delete_where(self, predicate) -> int:
        """Remove rows where ``predicate`` is true; rows where it is false or null stay."""
        version = self.head()[0]
        current = self.read()
        return self.replace(current.filter(~F.coalesce(predicate, F.lit(False))), allow_empty=True, version=version)


class PartitionedVersionedTable(VersionedTable):
    """A versioned table whose commits can replace a few partitions at a time.

    Each write goes to a fresh folder partitioned by ``part_col``; the commit
    swaps the paths of exactly the partitions written and keeps the others,
    so the cost of a write follows the partitions it touches, not the table.
    ``part_col`` is stored both as the folder key and as a data column.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, part_col: str):
        super().__init__(spark, root, schema)
        self.part_col = part_col

    def read(self) -> DataFrame:
        commit = self.latest_commit()
        if commit is None or not commit["paths"]:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*commit["paths"]).select(*self.schema.fieldNames())

    def read_partitions(self, values: list) -> DataFrame:
        commit = self.latest_commit()
        wanted = [p for p in (commit["paths"] if commit is not None else []) if self._value_of(p) in
                  {str(v) for v in values}]
        if not wanted:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*wanted).select(*self.schema.fieldNames())

    def _value_of(self, path: str) -> str:
        return path.rsplit("/", 1)[-1].split("=", 1)[1]

    def _write_partitions(self, df: DataFrame) -> list[str]:
        path = f"{self.root}/data/{uuid.uuid4().hex}"
        key = f"_{self.part_col}_dir"
        out = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).withColumn(
            key, F.col(self.part_col))
        out.write.mode("errorifexists").partitionBy(key).parquet(path)
        return [f"{path}/{name}" for name in list_subfolders(self.spark, path) if name.startswith(f"{key}=")]

    def append_partitioned(self, df: DataFrame) -> None:
        """Add the rows of ``df``; earlier files are kept as they are."""
        version, last = self.head()
        new_paths = self._write_partitions(df)
        if new_paths:
            self._commit((list(last["paths"]) if last is not None else []) + new_paths, -1, "append", version)

    def replace_partitions(self, df: DataFrame, values: list) -> None:
        """Make ``df`` the full content of the partitions ``values`` (all rows of df must lie in them)."""
        version, last = self.head()
        new_paths = self._write_partitions(df)
        touched = {str(v) for v in values}
        kept = [p for p in (last["paths"] if last is not None else []) if self._value_of(p) not in touched]
        self._commit(kept + new_paths, -1, "replace_partitions", version)
