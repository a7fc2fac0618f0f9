"""Numbers rows in a global order without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.session import shared_dir


def with_rank(rows: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """``rows`` with their place in ``order``, from 1, as the long column ``name``.

    Rows are sorted in ranges, which are written to the checkpoint folder, so
    that a range read again has the same rows. Only the number of rows in each
    range is summed up in one place. ``rows`` should be narrow.
    """
    shared_dir(rows.sparkSession)  # makes sure that there is a folder for checkpoints
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    placed = ranged.withColumns({"_range": F.spark_partition_id(),
                                 "_place": F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))})
    ends = placed.groupBy("_range").agg(F.count("*").alias("_n"))
    before = ends.select("_range", (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")).alias("_before"))
    # One row for each range: a broadcast of bounded size.
    return (placed.join(F.broadcast(before), "_range")
            .withColumn(name, F.col("_before") + F.col("_place") + 1).drop("_range", "_place", "_before"))
