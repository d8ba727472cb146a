"""Stored warehouse tables: Parquet in published versions, facts partitioned
by season, and the published CSV form.

Each write of a table goes to a new folder ``version=<n>``. Which versions
count is stated in one small list, written after all tables of a run, so
readers see either the tables of the last whole run or those of the new one,
and a run that was stopped changes nothing. A version of a fact holds only the
seasons that were written; every other season is read from the newest version
that has it. Earlier versions stay until the owner of the folder removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _file_system(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the session's file system."""
    fs, p = _file_system(spark, path)
    return fs.exists(p)


def file_status(spark: SparkSession, path: str):
    """The file system's record of a path: kind, size, time of change."""
    fs, p = _file_system(spark, path)
    return fs.getFileStatus(p)


def complete(spark: SparkSession, path: str) -> bool:
    """Whether a table was written there to the end; a write that was stopped
    half-way leaves a folder without the marker of success."""
    return exists(spark, f"{path}/_SUCCESS")


def _folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the folders in ``path`` that start with ``prefix``, in order."""
    fs, p = _file_system(spark, path)
    if not fs.exists(p):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
    return sorted(n for n in names if n.startswith(prefix))


def publish(df: DataFrame, path: str, partition_by: str | None = None) -> str:
    """Write ``df`` as the next version of the table at ``path``; its name."""
    versions = _folders(df.sparkSession, path, "version=")
    number = int(versions[-1].removeprefix("version=")) + 1 if versions else 1
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(f"{path}/version={number:08d}")
    return f"version={number:08d}"


def published(spark: SparkSession, path: str, partition_by: str | None = None, versions: list[str] | None = None) -> DataFrame | None:
    """The table at ``path`` from the named versions, oldest first, or else from
    all complete ones; None if there is none.

    With ``partition_by`` each partition comes from the newest version that
    has it. Columns are those of the newest version; where an older partition
    lacks one, it is null.
    """
    if versions is None:
        versions = [v for v in _folders(spark, path, "version=") if complete(spark, f"{path}/{v}")]
    paths = [f"{path}/{v}" for v in reversed(versions)]
    if not partition_by:
        return spark.read.parquet(paths[0]) if paths else None
    newest: dict[str, str] = {}
    for version in paths:
        for part in _folders(spark, version, f"{partition_by}="):
            newest.setdefault(part, f"{version}/{part}")
    if not newest:
        return None
    latest = next(v for v in paths if _folders(spark, v, f"{partition_by}="))
    schema = spark.read.parquet(latest).schema
    return spark.read.schema(schema).option("basePath", path).parquet(*newest.values()).select(*schema.names)


class TableSet:
    """The tables below ``root`` as one run sees them.

    It reads the versions that count when it is made and those that it has
    written itself; others see the latter, all at once, after :meth:`commit`.
    ``partitioned`` names the partition column of the tables that have one.
    """

    def __init__(self, spark: SparkSession, root: str, partitioned: dict[str, str]):
        self.spark, self.root, self.partitioned = spark, root, partitioned
        listed = published(spark, f"{root}/table_versions")
        self.versions: dict[str, list[str]] = {}
        for row in listed.orderBy("version").collect() if listed is not None else ():  # a few rows for each table
            self.versions.setdefault(row["table_name"], []).append(row["version"])

    def read(self, name: str) -> DataFrame | None:
        """The table, or None if it was never written."""
        return published(self.spark, f"{self.root}/{name}", self.partitioned.get(name), self.versions.get(name, []))

    def write(self, name: str, rows: DataFrame) -> None:
        """Replace the table, or those of its partitions that ``rows`` has."""
        version = publish(rows, f"{self.root}/{name}", self.partitioned.get(name))
        self.versions[name] = [*(self.versions.get(name, []) if name in self.partitioned else []), version]

    def commit(self) -> None:
        """Let everything that was written count."""
        rows = [(name, version) for name, versions in self.versions.items() for version in versions]
        publish(self.spark.createDataFrame(rows, "table_name string, version string").coalesce(1), f"{self.root}/table_versions")


def write_csv(df: DataFrame, path: str) -> int:
    """Overwrite ``path`` with CSV: one header row, comma separator, quotes
    doubled inside quoted fields, nulls as empty fields. Returns the number
    of data rows read back from the folder."""
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    back = df.sparkSession.read.option("header", True).option("escape", '"').option("multiLine", True).csv(path)
    return back.count()


def with_season(df: DataFrame, key: str) -> DataFrame:
    """Add a ``season_year`` partition column from a gameweek or match key."""
    div = 100 if key == "gw_id" else 10000
    return df.withColumn("season_year", F.floor(F.col(key) / div).cast("int"))
