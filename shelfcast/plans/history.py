"""Jobs over the labelled history: cleaning steps, splits and profiles.

Every job takes a session and the folder holding the tables and returns a
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions import cleaning as C
from shelfcast.operators import profiling, records
from shelfcast.sources.tables import form_requests, sales_history
from shelfcast.spec import RETAIL

S = RETAIL
KEY = S.key


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """History without the free-text item category."""
    return records.drop_columns(sales_history(spark, data_dir), S.dropped)


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visibility with the zero sentinel turned into NULL."""
    df = sales_history(spark, data_dir, [KEY, S.sentinel_column])
    return df.select(KEY, C.zero_as_null(F.col(S.sentinel_column)).alias(S.sentinel_column))


def recode_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fat content with its known synonyms folded."""
    df = sales_history(spark, data_dir, [KEY, S.fat_column])
    return df.select(KEY, C.recode_synonyms(F.col(S.fat_column), S.fat_synonyms).alias(S.fat_column))


def code_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item family from the first two characters of the item code."""
    df = sales_history(spark, data_dir, [KEY, S.item_id])
    return df.select(KEY, S.item_id, C.code_prefix(F.col(S.item_id), S.prefix_length).alias(S.prefix_column))


def age_from_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlet age in the reference year."""
    df = sales_history(spark, data_dir, [KEY, S.year_column])
    return df.select(KEY, C.age_from_year(F.col(S.year_column), S.as_of_year).alias(S.age_column))


def conditional_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fat content forced to 'Non Edible' for non-consumable items."""
    df = sales_history(spark, data_dir, [KEY, S.item_id, S.fat_column])
    cols = C.cleaned_record_columns(S)
    return df.select(KEY, cols[S.prefix_column].alias(S.prefix_column), cols[S.fat_column].alias(S.fat_column))


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlet size as an ordinal number."""
    df = sales_history(spark, data_dir, [KEY, S.size_column])
    return df.select(KEY, C.ordinal(F.col(S.size_column), S.size_levels).alias(S.size_column))


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaning rule in one projection."""
    return C.clean_records(sales_history(spark, data_dir), S, keep=(KEY,))


def replace_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swap fat content and size for upper- and lower-cased replacements; the price has none."""
    df = sales_history(spark, data_dir)
    df = df.withColumns({
        f"{S.fat_column}_new": F.upper(F.col(S.fat_column)),
        f"{S.size_column}_new": F.lower(F.col(S.size_column)),
    })
    return records.replace_columns(df, [S.fat_column, S.size_column, "Item_MRP"], "_new")


def project_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys, features and label of the labelled cleaned rows."""
    return records.project_roles(clean_records(spark, data_dir), S)


def round_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rounded to four places, halves to even, as single requests report them."""
    from shelfcast.functions.numbers import round_half_even

    df = sales_history(spark, data_dir, [KEY, S.label])
    return df.select(KEY, round_half_even(F.col(S.label), 4).alias(S.label))


def first_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first n records by record id."""
    return records.first_rows(sales_history(spark, data_dir), n, [KEY])


def train_test_split(spark: SparkSession, data_dir: str, seed: int = 100) -> DataFrame:
    """Reproducible 80/20 assignment of each labelled record id."""
    df = sales_history(spark, data_dir, [KEY, S.label]).where(F.col(S.label).isNotNull())
    return records.train_test_split(df.select(KEY).distinct(), KEY, seed)


def positional_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """History by record id beside requests by request id, position by position."""
    left = sales_history(spark, data_dir, [KEY, S.label])
    right = form_requests(spark, data_dir).select("request_id", S.item_id)
    out = records.positional_zip(left, [KEY], right, ["request_id"])
    return out.select("pos", KEY, S.label, "request_id", S.item_id)


def category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values of each raw categorical column."""
    cols = [S.item_id, S.fat_column, "Item_Type", S.outlet_id, S.size_column,
            "Outlet_Location_Type", "Outlet_Type"]
    return profiling.category_cardinality(sales_history(spark, data_dir, cols), cols)


def label_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate sales percentiles per outlet type."""
    return profiling.label_quantiles(sales_history(spark, data_dir, ["Outlet_Type", S.label]),
                                     "Outlet_Type", S.label)


def items_per_outlet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and estimated assortment width of each outlet."""
    return profiling.items_per_outlet(sales_history(spark, data_dir, [S.outlet_id, S.item_id]),
                                      S.outlet_id, S.item_id)


def raw_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values, NaN, zeros, blanks and distinct counts of every column."""
    return profiling.quality_profile(sales_history(spark, data_dir))


def fat_content_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw fat spellings per item family with counts and cleaned values."""
    return profiling.fat_content_audit(sales_history(spark, data_dir, [S.item_id, S.fat_column]), S)


def item_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items whose weight, price or category disagree across records."""
    df = sales_history(spark, data_dir, [S.item_id, "Item_Weight", "Item_MRP", "Item_Type"])
    return profiling.item_attribute_conflicts(df, S)


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records loaded more than once."""
    return profiling.duplicate_records(sales_history(spark, data_dir), KEY)
