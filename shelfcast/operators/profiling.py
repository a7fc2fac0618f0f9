"""Data-quality and distribution profiles of the labelled history.

Each profile is one aggregation pass. Counts that must be exact use plain
aggregates (partial aggregation before the shuffle keeps hot groups cheap);
distinct counts that may be estimates use DataSketches HLL sketches, and
percentiles use Spark's approximate percentile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.functions.cleaning import code_prefix, override_when_prefix, recode_synonyms
from shelfcast.spec import RETAIL, RecordSpec

# lgConfigK of the HLL sketches: relative standard error about 0.8%.
HLL_LG_K = 14
_BLANK_EDGE = r"(?U)^\s|\s$"


def approx_distinct(c: Column) -> Column:
    """Sketch-based distinct count of non-NULL values (exact strings).

    Sketches skip the empty text, so it is counted apart.
    """
    has_empty = F.coalesce(F.max((c == "").cast("bigint")), F.lit(0))
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, HLL_LG_K)) + has_empty


def category_cardinality(df: DataFrame, columns: list[str]) -> DataFrame:
    """Estimated distinct non-NULL values per categorical column, in one pass."""
    row = df.agg(*[approx_distinct(F.col(c)).alias(c) for c in columns])
    stacked = ", ".join(f"'{c}', `{c}`" for c in columns)
    return row.selectExpr(f"stack({len(columns)}, {stacked}) as (column_name, approx_distinct)")


def label_quantiles(df: DataFrame, group: str, label: str, accuracy: int = 10000) -> DataFrame:
    """n and the 10th, 50th and 90th label percentiles per group (rank error 1/accuracy)."""
    q = F.percentile_approx(F.col(label), [0.1, 0.5, 0.9], accuracy)
    return (df.where(F.col(label).isNotNull())
            .groupBy(group)
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select(group, "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90")))


def items_per_outlet(df: DataFrame, outlet: str, item: str) -> DataFrame:
    """Exact rows and estimated distinct items per outlet."""
    return df.groupBy(outlet).agg(
        F.count(F.lit(1)).alias("rows"), approx_distinct(F.col(item)).alias("approx_items"))


def _is_double(dt: T.DataType) -> bool:
    return isinstance(dt, (T.DoubleType, T.FloatType))


def _is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, T.NumericType)


def quality_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls, NaN, zeros, blank-edged strings and distinct values."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    fields = df.schema.fields
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        nan = F.count_if(F.isnan(c)) if _is_double(f.dataType) else F.lit(0).cast("long")
        zero = F.count_if(c == F.lit(0)) if _is_numeric(f.dataType) else F.lit(0).cast("long")
        blank = (F.count_if((c == F.lit("")) | c.rlike(_BLANK_EDGE))
                 if isinstance(f.dataType, T.StringType) else F.lit(0).cast("long"))
        aggs += [F.count_if(c.isNull()).alias(f"n{i}"), nan.alias(f"a{i}"), zero.alias(f"z{i}"),
                 blank.alias(f"b{i}"), F.count_distinct(c).alias(f"d{i}")]
    wide = df.agg(*aggs)
    parts = ", ".join(f"'{f.name}', n{i}, a{i}, z{i}, b{i}, d{i}" for i, f in enumerate(fields))
    return wide.selectExpr(
        "_rows as rows",
        f"stack({len(fields)}, {parts}) as (column_name, nulls, nans, zeros, blanks, distinct_values)",
    ).select("column_name", "rows", "nulls", "nans", "zeros", "blanks", "distinct_values")


def fat_content_audit(df: DataFrame, spec: RecordSpec = RETAIL) -> DataFrame:
    """Each raw fat spelling per item family, its count and its cleaned value."""
    prefix = code_prefix(F.col(spec.item_id), spec.prefix_length)
    grouped = (df.select(F.col(spec.fat_column).alias("raw_value"), prefix.alias("item_prefix"))
               .groupBy("raw_value", "item_prefix").agg(F.count(F.lit(1)).alias("rows")))
    cleaned = override_when_prefix(recode_synonyms(F.col("raw_value"), spec.fat_synonyms),
                                   F.col("item_prefix"), spec.override_prefix, spec.override_value)
    return grouped.select("raw_value", "item_prefix", "rows", cleaned.alias("cleaned_value"))


def item_attribute_conflicts(df: DataFrame, spec: RecordSpec = RETAIL) -> DataFrame:
    """Items whose weight, price or category disagree across their records."""
    w = F.col("Item_Weight")
    usable_w = F.when(~F.isnan(w), w)
    out = df.groupBy(spec.item_id).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(usable_w).alias("weights"),
        F.count_distinct(F.col("Item_MRP")).alias("prices"),
        F.count_distinct(F.col("Item_Type")).alias("types"),
        F.count_if(w.isNull() | F.isnan(w)).alias("missing_weight"),
    )
    return out.where("weights > 1 OR prices > 1 OR types > 1")


def duplicate_records(df: DataFrame, key: str) -> DataFrame:
    """Keys loaded more than once, their copies, and whether all copies are equal.

    Keys are counted first, so only repeated records are compared. Equality
    per column is checked with min, max and non-NULL counts, all partial
    aggregates, so no row of a hot key is ever gathered in one place.
    """
    repeated = df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    df = df.join(repeated, F.col(key).eqNullSafe(F.col("_key")), "left_semi")
    others = [c for c in df.columns if c != key]
    aggs = [F.count(F.lit(1)).alias("copies")]
    for i, c in enumerate(others):
        col = F.col(f"`{c}`")
        aggs += [F.count(col).alias(f"c{i}"), F.min(col).alias(f"lo{i}"), F.max(col).alias(f"hi{i}")]
    grouped = df.groupBy(key).agg(*aggs).where("copies > 1")
    same = [
        ((F.col(f"c{i}") == 0) | ((F.col(f"c{i}") == F.col("copies"))
                                  & F.col(f"lo{i}").eqNullSafe(F.col(f"hi{i}"))))
        for i in range(len(others))
    ]
    identical = same[0]
    for s in same[1:]:
        identical = identical & s
    return grouped.select(key, "copies", identical.alias("identical"))
