"""Reading upload batches from folders of CSV files.

Produces the two tables the validation jobs take: a manifest with one row
per file (from a file-system listing, so zero-byte files and names starting
with ``_`` or ``.`` are included) and the files' numbered lines.

Lines are read with Spark's text source, split on ``\\n`` only so a CRLF
line keeps its ``\\r``. Line numbers come without a per-file window: each
file block's rows are contiguous in one partition, so a row's place in its
block is its row id minus the block's smallest row id, and a block's offset
is the line count of the file's earlier blocks (a small per-block table).

Spark's file sources skip names starting with ``_`` or ``.`` even when named
explicitly; those rare files are read by a vectorised task per file through
Arrow's file systems instead.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("dir_path", T.StringType()),
    T.StructField("file_name", T.StringType()), T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_ms", T.LongType()),
])
LINE_SCHEMA = "path string, line_no int, line string"


@dataclass
class BatchFolders:
    manifest: DataFrame  # file_id, batch_id, path, dir_path, file_name, size_bytes, modified_at
    lines: DataFrame     # file_id, line_no, line


def is_hidden(name: str) -> bool:
    """Names Spark's file sources skip: those starting with '_' or '.'."""
    return name.startswith("_") or name.startswith(".")


def list_files(spark: SparkSession, folders: list[str]) -> list[tuple]:
    """(path, folder, name, size, modification ms) of every file directly in each folder."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for folder in folders:
        p = jvm.org.apache.hadoop.fs.Path(folder)
        fs = p.getFileSystem(conf)
        for status in fs.listStatus(p):
            if status.isFile():
                path = status.getPath()
                out.append((path.toString(), folder, path.getName(), int(status.getLen()),
                            int(status.getModificationTime())))
    return out


def numbered_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """(path, line_no, line) of visible files, numbered without a per-file window."""
    if not paths:
        return spark.createDataFrame([], LINE_SCHEMA)
    # The reader gives paths percent-encoded, the listing as they are; a plus stands for itself in them.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    as_named = [re.sub(r"([\\{}\[\]*?])", r"\\\1", p) for p in paths]  # not as patterns
    raw = (spark.read.option("lineSep", "\n").text(as_named)
           .select(F.col("value").alias("line"), path.alias("path"),
                   F.col("_metadata.file_block_start").alias("block"),
                   F.monotonically_increasing_id().alias("_row")))
    blocks = raw.groupBy("path", "block").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    # The lines stay in the reader's even parts: dealing them out again would put those of the largest files together.
    return (raw.join(F.broadcast(offsets), ["path", "block"], "inner")
            .select("path", (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("int").alias("line_no"),
                    "line"))


def hidden_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """(path, line_no, line) of files Spark's sources skip, one task per file.

    The reader is defined here so that it travels to the workers by value and
    needs nothing but pandas and pyarrow there.
    """
    if not paths:
        return spark.createDataFrame([], LINE_SCHEMA)

    def _read_whole_files(batches):
        from urllib.parse import quote

        import pandas as pd
        import pyarrow.fs as pafs

        for pdf in batches:
            rows = []
            for path in pdf["path"]:
                local = path.startswith("file:/") and not path.startswith("file:///")
                uri = "file://" + path[len("file:"):] if local else path
                fs, inner = pafs.FileSystem.from_uri(quote(uri, safe="/:@"))
                with fs.open_input_stream(inner) as f:
                    data = f.read()
                parts = data.split(b"\n")
                if data.endswith(b"\n"):
                    parts = parts[:-1]
                rows.extend((path, i + 1, part.decode("utf-8", errors="replace")) for i, part in enumerate(parts))
            yield pd.DataFrame(rows, columns=["path", "line_no", "line"])

    listing = spark.createDataFrame([(p,) for p in paths], "path string").repartition(len(paths))
    return listing.mapInPandas(_read_whole_files, LINE_SCHEMA)


def read_batch_folders(spark: SparkSession, folders: list[str]) -> BatchFolders:
    """Manifest and numbered lines of every file in the given batch folders.

    ``file_id`` is a hash of the full path and ``batch_id`` a hash of the folder.
    """
    listing = list_files(spark, folders)
    manifest = spark.createDataFrame(listing, MANIFEST_SCHEMA).select(
        F.xxhash64("path").alias("file_id"), F.xxhash64("dir_path").alias("batch_id"), "path", "dir_path",
        "file_name", "size_bytes", F.timestamp_millis("modified_ms").alias("modified_at"))
    visible = [r[0] for r in listing if not is_hidden(r[2]) and r[3] > 0]
    hidden = [r[0] for r in listing if is_hidden(r[2]) and r[3] > 0]
    lines = numbered_lines(spark, visible).unionByName(hidden_lines(spark, hidden))
    return BatchFolders(manifest, lines.select(F.xxhash64("path").alias("file_id"), "line_no", "line"))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV read with types inferred from its values; blanks, case and carriage returns kept."""
    return (spark.read.option("header", "true").option("inferSchema", "true").option("lineSep", "\n")
            .option("quote", '"').option("escape", '"').option("nanValue", "NaN")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .csv(path))
