"""The record specification that drives every job.

A :class:`RecordSpec` names the columns of an item-outlet record and the
rules that clean and encode it. ``RETAIL`` is the preset for retail demand
data; every operator takes a spec so another table with other column names
can reuse the same jobs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The eleven record columns in file (contract) order, with their value types.
RETAIL_RECORD_COLUMNS: tuple[tuple[str, str], ...] = (
    ("Item_Identifier", "string"),
    ("Item_Weight", "double"),
    ("Item_Fat_Content", "string"),
    ("Item_Visibility", "double"),
    ("Item_Type", "string"),
    ("Item_MRP", "double"),
    ("Outlet_Identifier", "string"),
    ("Outlet_Establishment_Year", "int"),
    ("Outlet_Size", "string"),
    ("Outlet_Location_Type", "string"),
    ("Outlet_Type", "string"),
)

# Spellings of fat content folded into a canonical value (exact, case-sensitive match).
RETAIL_FAT_SYNONYMS: dict[str, str] = {"low fat": "Low Fat", "LF": "Low Fat", "reg": "Regular"}

# Outlet sizes in ordinal order: Small is 0, Medium 1, High 2.
RETAIL_SIZE_LEVELS: tuple[str, ...] = ("Small", "Medium", "High")

# Field texts that count as a missing value in incoming CSV files (exact match, case as written).
MISSING_TOKENS: tuple[str, ...] = (
    "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None", "#N/A", "<NA>",
)


@dataclass(frozen=True)
class RecordSpec:
    """Column roles and cleaning constants for one kind of record."""

    record_columns: tuple[tuple[str, str], ...] = RETAIL_RECORD_COLUMNS
    key: str = "record_id"
    item_id: str = "Item_Identifier"
    outlet_id: str = "Outlet_Identifier"
    label: str = "Item_Outlet_Sales"
    dropped: tuple[str, ...] = ("Item_Type",)
    weight_column: str = "Item_Weight"
    price_column: str = "Item_MRP"
    location_column: str = "Outlet_Location_Type"
    format_column: str = "Outlet_Type"
    sentinel_column: str = "Item_Visibility"
    fat_column: str = "Item_Fat_Content"
    fat_synonyms: dict[str, str] = field(default_factory=lambda: dict(RETAIL_FAT_SYNONYMS))
    prefix_column: str = "Item_Prefix"
    prefix_length: int = 2
    override_prefix: str = "NC"
    override_value: str = "Non Edible"
    year_column: str = "Outlet_Establishment_Year"
    age_column: str = "Outlet_Age"
    as_of_year: int = 2013
    size_column: str = "Outlet_Size"
    size_levels: tuple[str, ...] = RETAIL_SIZE_LEVELS
    categorical: tuple[str, ...] = (
        "Item_Prefix", "Item_Fat_Content", "Outlet_Identifier", "Outlet_Type", "Outlet_Location_Type",
    )
    imputed: tuple[str, ...] = ("Item_Weight", "Item_Visibility", "Item_MRP", "Outlet_Age", "Outlet_Size")
    scaled: tuple[str, ...] = ("Item_Weight", "Item_Visibility", "Item_MRP", "Outlet_Age")
    ordinal_feature: str = "Outlet_Size"
    missing_tokens: tuple[str, ...] = MISSING_TOKENS

    @property
    def record_names(self) -> list[str]:
        return [name for name, _ in self.record_columns]

    @property
    def numeric_record_columns(self) -> list[tuple[str, str]]:
        return [(n, t) for n, t in self.record_columns if t != "string"]

    def record_schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, _spark_type(t)) for n, t in self.record_columns])

    def labelled_schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(self.key, T.LongType())]
            + list(self.record_schema().fields)
            + [T.StructField(self.label, T.DoubleType())]
        )

    @property
    def cleaned_columns(self) -> list[str]:
        """Column order of a cleaned record (without key and label)."""
        return [
            self.item_id, self.prefix_column, self.weight_column, self.fat_column, self.sentinel_column,
            self.price_column, self.outlet_id, self.age_column, self.size_column,
            self.location_column, self.format_column,
        ]


def _spark_type(name: str) -> T.DataType:
    return {"string": T.StringType(), "double": T.DoubleType(), "int": T.IntegerType(),
            "bigint": T.LongType()}[name]


RETAIL = RecordSpec()
