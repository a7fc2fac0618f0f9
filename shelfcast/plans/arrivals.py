"""A lasting table of accepted rows, to which each run adds the files that arrived since the run before.

A run writes what became of each new file, the lines of rejected files, and
last the rows that it adds. It counts once Spark's committer has marked those
rows complete. A run that stops before that is ignored by readers, and the next
one takes its files again, so a file's rows are added together and only once.
One run at a time may write to a table.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.operators import validation as V
from shelfcast.plans.ingest import BatchInput, batch_input, staged_schema
from shelfcast.session import area
from shelfcast.sources.staging import committed_versions, new_version, path_exists
from shelfcast.sources.tables import table_path

REPEAT = "repeat"
FILES_SCHEMA = "file_id long, batch_id long, file_name string, status string, reason string, content string, repeat_of long"
QUARANTINE_SCHEMA = "file_id long, file_name string, line_no int, line string, reason string"


def file_contents(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """``file_id, content``: a text that is the same for files with the same bytes, and no others.

    Every line is hashed with its number, so a long file needn't be read in order by one task.
    """
    hashes = [F.bit_xor(F.xxhash64(F.lit(i), "line_no", "line")).alias(f"hash{i}") for i in range(2)]
    return manifest.join(lines.groupBy("file_id").agg(*hashes), "file_id", "left").select(
        "file_id", F.concat_ws("/", "size_bytes", "hash0", "hash1").alias("content"))


def mark_repeats(judged: DataFrame, earlier: DataFrame) -> DataFrame:
    """Give accepted files that hold what an earlier accepted one holds the status ``repeat`` and that file's id.

    ``judged`` are new files with status, content and ``modified_at``; ``earlier`` those of past runs.
    """
    accepted = F.col("status") == V.ACCEPTED
    before = earlier.where(accepted).select("content", F.col("file_id").alias("_before"))
    first = judged.where(accepted).groupBy("content").agg(F.min(F.struct("modified_at", "file_id"))["file_id"].alias("_first"))
    source = F.coalesce("_before", "_first")
    is_repeat = accepted & (source != F.col("file_id"))
    return judged.join(first, "content", "left").join(before, "content", "left").select(
        "file_id", "batch_id", "file_name", F.when(is_repeat, REPEAT).otherwise(F.col("status")).alias("status"), "reason", "content",
        F.when(is_repeat, source).alias("repeat_of"))


@dataclass(frozen=True)
class GrowingTable:
    place: str
    schema: T.StructType

    def _read(self, spark: SparkSession, part: str, schema: T.StructType | str) -> DataFrame:
        runs = committed_versions(spark, self.place, "run=", "rows/_SUCCESS")
        paths = [f"{run}/{part}" for run in runs if path_exists(spark, f"{run}/{part}")]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows added so far."""
        return self._read(spark, "rows", self.schema)

    def files(self, spark: SparkSession) -> DataFrame:
        """Every file taken so far: accepted, rejected with its reason, or a repeat of which file."""
        return self._read(spark, "files", FILES_SCHEMA)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """Every line of every rejected file, with the reason."""
        return self._read(spark, "quarantine", QUARANTINE_SCHEMA)

    def take_in(self, inp: BatchInput) -> str | None:
        """Add the rows of files in ``inp`` that no run has taken yet; returns the run's folder, if there were any.

        Of new files with the same content, the one that arrived first counts (``modified_at``, then ``file_id``).
        """
        spark = inp.manifest.sparkSession
        taken = self.files(spark)
        new = inp.manifest.join(taken.select("file_id"), "file_id", "left_anti")
        if new.isEmpty():
            return None
        lines = inp.lines.join(new.select("file_id"), "file_id", "left_semi")
        run = new_version(self.place, "run=")
        # Written at once, so that the checks run once.
        (V.file_verdicts(new, lines, inp.contract).join(file_contents(new, lines), "file_id")
         .join(new.select("file_id", "modified_at"), "file_id").write.parquet(f"{run}/judged"))
        mark_repeats(spark.read.parquet(f"{run}/judged"), taken).write.parquet(f"{run}/files")
        files = spark.read.schema(FILES_SCHEMA).parquet(f"{run}/files")
        if not files.where(F.col("status") == V.REJECTED).isEmpty():
            V.quarantine_rows(lines, files, run).drop("run_id").write.parquet(f"{run}/quarantine")
        V.accepted_rows(new, lines, files, inp.contract).write.parquet(f"{run}/rows")
        return run


def arrivals_table(spark: SparkSession, data_dir: str) -> GrowingTable:
    """The lasting table of the files that arrive in ``data_dir``; it stays the same one as they do."""
    contract = batch_input(spark, data_dir).contract
    name = hashlib.sha1(table_path(data_dir, "batch_files").encode()).hexdigest()[:16]
    return GrowingTable(area(spark, "arrivals", name), staged_schema(contract))


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in the files that arrived since the last run, and return all rows of the lasting table."""
    table = arrivals_table(spark, data_dir)
    table.take_in(batch_input(spark, data_dir))
    return table.read(spark)
