"""Readers for the Parquet tables a job starts from.

Each table is one Parquet dataset named ``<name>.parquet`` inside a data
folder. Reads select only the columns a job needs so the scan prunes the
rest, and filters stay pushable to the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of a named table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over the cluster when it yields fewer partitions than cores.

    A table stored as one unsplittable row group is read by one task; every
    later stage would then run on one core. Large inputs already have many
    partitions and pass through unchanged, so this never adds a shuffle at
    scale. Filters and column pruning still reach the scan below it.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None,
               spread_scan: bool = True) -> DataFrame:
    """Read a table, keeping only ``columns`` when given, spread over the cores when tiny."""
    df = spark.read.parquet(table_path(data_dir, name))
    df = df.select(*columns) if columns else df
    return spread(df) if spread_scan else df


def sales_history(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Labelled item-outlet records."""
    return read_table(spark, data_dir, "sales_history", columns)


def batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing of incoming CSV files: one row per file (metadata, not spread)."""
    return read_table(spark, data_dir, "batch_files", spread_scan=False)


def batch_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the incoming files: (file_id, line_no, line)."""
    return read_table(spark, data_dir, "batch_lines", ["file_id", "line_no", "line"])


def feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message log of the record feed."""
    return read_table(spark, data_dir, "feed_messages")


def form_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-record scoring requests with text fields."""
    return read_table(spark, data_dir, "form_requests")


def file_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The file contract, one row per column (fixed and tiny, not spread)."""
    return read_table(spark, data_dir, "file_contract", spread_scan=False)
