"""Staging table, document stores and CSV sinks.

The staging table is a folder of versions. A replace writes a complete new
version beside the old ones; Spark's committer marks it with ``_SUCCESS``
only when every task has committed, and readers always take the newest
marked version. A reader therefore sees the old rows or all of the new ones,
never a mix, on any Hadoop-compatible file system. Old versions are kept;
retention is left to the operator.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfcast.session import run_stamp

VERSION_PREFIX = "v="

# CSV options that keep values exactly: blanks are not trimmed, quotes are
# doubled inside quoted fields, NULL is an empty field and an empty string
# is a quoted empty field.
# With \n alone ending a row, a carriage return inside a value stays part of it.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
}
# On reading, an unquoted empty field is NULL and a quoted one is empty text;
# the null token is set to a character that never occurs so the two differ.
CSV_READ_OPTIONS = {"header": "true", "lineSep": "\n", "quote": '"', "escape": '"', "encoding": "UTF-8",
                    "nullValue": "\u0000", "emptyValue": ""}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def new_version(root: str, prefix: str = VERSION_PREFIX) -> str:
    """A fresh, never reused version folder under ``root``."""
    return f"{root.rstrip('/')}/{prefix}{run_stamp()}"


def folder_names(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Names of the folders in ``root`` that start with ``prefix``."""
    fs, p = _fs(spark, root)
    found = fs.listStatus(p) if fs.exists(p) else []
    return [s.getPath().getName() for s in found if s.isDirectory() and s.getPath().getName().startswith(prefix)]


def committed_versions(spark: SparkSession, root: str, prefix: str = VERSION_PREFIX, marker: str = "_SUCCESS") -> list[str]:
    """Version folders under ``root`` whose ``marker`` is committed, oldest first."""
    return [f"{root.rstrip('/')}/{name}" for name in sorted(folder_names(spark, root, prefix))
            if path_exists(spark, f"{root.rstrip('/')}/{name}/{marker}")]


def latest_version(spark: SparkSession, root: str, prefix: str = VERSION_PREFIX,
                   marker: str = "_SUCCESS") -> str | None:
    """The newest version folder under ``root`` whose ``marker`` is committed."""
    for name in sorted(folder_names(spark, root, prefix), reverse=True):
        if path_exists(spark, f"{root.rstrip('/')}/{name}/{marker}"):
            return f"{root.rstrip('/')}/{name}"
    return None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is at ``path``, in whatever store it names."""
    fs, p = _fs(spark, path)
    return fs.exists(p)


class StagingTable:
    """A table replaced as a whole, one committed version at a time."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def replace(self, rows: DataFrame) -> str:
        """Write ``rows`` as the new current version; returns its path."""
        path = new_version(self.root)
        rows.select(*[f.name for f in self.schema.fields]).write.mode("errorifexists").parquet(path)
        return path

    def current_path(self) -> str | None:
        return latest_version(self.spark, self.root)

    def read(self) -> DataFrame:
        path = self.current_path()
        if path is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(path)


def put_in_place(spark: SparkSession, fresh: str, place: str) -> None:
    """Make the finished output ``fresh`` what is found at ``place``.

    An earlier output there is renamed, with the time until which it counted;
    nothing is deleted.
    """
    fs, target = _fs(spark, place)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    if fs.exists(target) and not fs.rename(target, path(f"{place}.until-{run_stamp()}")):
        raise OSError(f"the earlier output at {place} can't be renamed")
    if not fs.rename(path(fresh), target):
        raise OSError(f"{fresh} can't be put at {place}")


def write_csv(rows: DataFrame, place: str) -> None:
    """Write a headed CSV output to the folder ``place``, replacing the previous output.

    An empty input still yields a header-only file.
    """
    place = place.rstrip("/")
    path = f"{place}.new-{run_stamp()}"
    rows.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)
    spark = rows.sparkSession
    fs, p = _fs(spark, path)
    parts = [s for s in fs.listStatus(p) if s.getPath().getName().startswith("part-")]
    if not parts:
        out = fs.create(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, "part-00000-header.csv"))
        out.write(bytearray((",".join(rows.columns) + "\n").encode("utf-8")))
        out.close()
    put_in_place(spark, path, place)


def read_csv(spark: SparkSession, place: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV output."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(place)


@dataclass(frozen=True)
class DocumentStore:
    """A store outside Spark, chosen by the name and options of its data source.

    With a ``path`` among the options a collection is a folder in it, such as
    one of JSON documents. Other sources get the collection's name as the
    option ``collection`` and replace its content themselves.
    """

    source: str = "json"
    options: dict[str, str] = field(default_factory=dict)

    def replace(self, rows: DataFrame, collection: str) -> None:
        """Make ``rows`` the whole content of the collection."""
        if "path" not in self.options:
            rows.write.format(self.source).options(**self.options, collection=collection).mode("overwrite").save()
            return
        place = f"{self.options['path'].rstrip('/')}/{collection}"
        fresh = f"{place}.new-{run_stamp()}"
        rows.write.format(self.source).options(**self._others()).save(fresh)
        put_in_place(rows.sparkSession, fresh, place)

    def read(self, spark: SparkSession, collection: str, schema: T.StructType) -> DataFrame:
        """The collection's rows in the columns of ``schema``; what else the store adds is left out."""
        if "path" not in self.options:
            return spark.read.format(self.source).schema(schema).options(**self.options, collection=collection).load()
        return spark.read.format(self.source).schema(schema).options(**self._others()).load(f"{self.options['path'].rstrip('/')}/{collection}")

    def _others(self) -> dict[str, str]:
        return {k: v for k, v in self.options.items() if k != "path"}
