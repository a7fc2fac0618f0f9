"""Record-level relational steps: projection, role split, split, preview, zip.

All are plain DataFrame transformations; the only step that needs a global
order (``positional_zip``) numbers rows with a range partition and
per-partition offsets instead of a single-partition window.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.spec import RETAIL, RecordSpec


def drop_columns(df: DataFrame, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """Remove columns; the others keep their order and values."""
    return df.drop(*columns)


def replace_columns(df: DataFrame, names: list[str], suffix: str) -> DataFrame:
    """Drop each listed column and rename ``<name><suffix>`` to ``<name>``.

    A listed column with no suffixed twin simply disappears.
    """
    out = df.drop(*names)
    renames = {f"{n}{suffix}": n for n in names if f"{n}{suffix}" in df.columns}
    return out.withColumnsRenamed(renames) if renames else out


def project_roles(cleaned: DataFrame, spec: RecordSpec = RETAIL) -> DataFrame:
    """Keys, features and label of labelled rows; unlabelled rows are left out."""
    features = [spec.prefix_column, spec.fat_column, "Outlet_Type", "Outlet_Location_Type",
                spec.size_column, "Item_Weight", spec.sentinel_column, "Item_MRP", spec.age_column]
    return (cleaned.where(F.col(spec.label).isNotNull())
            .select(spec.key, spec.item_id, spec.outlet_id, *features, spec.label))


def first_rows(df: DataFrame, n: int, order: list[str]) -> DataFrame:
    """The first ``n`` rows under an explicit order (a top-n, not a full sort)."""
    return df.orderBy(*order).limit(n)


def hash_unit(*cols: Column) -> Column:
    """A value in [0, 1) that is a fixed function of the given columns."""
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 40)).cast("double") / float(1 << 40)


def test_flag(key: Column, seed: int = 100, test_fraction: float = 0.2) -> Column:
    """True for test records: a fixed function of the key and seed only."""
    return hash_unit(F.lit(seed), key) < F.lit(test_fraction)


def fold_of(key: Column, folds: int = 3, seed: int = 100) -> Column:
    """Cross-validation fold in [0, folds): a fixed function of the key and seed."""
    return F.floor(hash_unit(F.lit(seed), F.lit("fold"), key) * folds).cast("int")


def train_test_split(df: DataFrame, key: str = "record_id", seed: int = 100,
                     test_fraction: float = 0.2) -> DataFrame:
    """Add ``is_test``; copies of a record always fall on the same side."""
    return df.withColumn("is_test", test_flag(F.col(key), seed, test_fraction))


def with_position(df: DataFrame, order: list[str], name: str = "pos") -> DataFrame:
    """Add a dense 1-based position under ``order`` without a one-partition window.

    Rows are range-partitioned and sorted on the order, numbered inside each
    partition, and shifted by the row count of all earlier partitions. Only
    one count per partition reaches the driver.
    """
    # No fixed partition count: adaptive execution sizes the range partitions and
    # only ever merges neighbouring ranges, so partition order stays key order.
    ranged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id()))
    # Both the per-partition counts and the numbered rows come from one
    # materialisation, so the two always agree.
    ranged = ranged.persist(StorageLevel.MEMORY_AND_DISK)
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect()
    offsets, running = {}, 0
    for row in sorted(counts, key=lambda r: r["_part"]):
        offsets[row["_part"]] = running
        running += row["n"]
    if not offsets:
        return df.withColumn(name, F.lit(None).cast("long")).limit(0)
    offset_map = F.create_map(*[x for p, o in offsets.items() for x in (F.lit(p), F.lit(o))])
    return ranged.withColumn(name, (offset_map[F.col("_part")] + local + 1).cast("long")).drop("_part", "_mono")


def positional_zip(left: DataFrame, left_order: list[str], right: DataFrame,
                   right_order: list[str]) -> DataFrame:
    """Put two tables side by side by position; rows past the shorter side are lost."""
    return with_position(left, left_order).join(with_position(right, right_order), "pos", "inner")
