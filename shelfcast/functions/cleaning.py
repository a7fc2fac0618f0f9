"""Column expressions that clean one item-outlet record.

Every function returns a :class:`~pyspark.sql.Column`, so a whole cleaning
step compiles to one projection inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.spec import RETAIL, RecordSpec


def zero_as_null(c: Column) -> Column:
    """A value equal to 0 (either sign) becomes NULL; NaN and others stay."""
    return F.when(c == F.lit(0.0), F.lit(None).cast("double")).otherwise(c)


def recode_synonyms(c: Column, synonyms: dict[str, str]) -> Column:
    """Replace exact spellings by their canonical value; others pass through."""
    out = c
    expr = None
    for raw, canonical in synonyms.items():
        expr = (F.when(c == F.lit(raw), F.lit(canonical)) if expr is None
                else expr.when(c == F.lit(raw), F.lit(canonical)))
    return expr.otherwise(out) if expr is not None else out


def code_prefix(c: Column, length: int = 2) -> Column:
    """The first ``length`` characters of a code; shorter codes stay whole."""
    return F.substring(c, 1, length)


def age_from_year(year: Column, as_of: int) -> Column:
    """Age in the reference year; negative for later years, NULL for NULL."""
    return (F.lit(as_of) - year).cast("int")


def override_when_prefix(value: Column, prefix: Column, match: str, replacement: str) -> Column:
    """``replacement`` when the prefix is exactly ``match`` (even for NULL values)."""
    return F.when(prefix == F.lit(match), F.lit(replacement)).otherwise(value)


def ordinal(c: Column, levels: tuple[str, ...]) -> Column:
    """Position of an exact level in ``levels`` as int; anything else is NULL."""
    expr = None
    for i, level in enumerate(levels):
        expr = (F.when(c == F.lit(level), F.lit(i)) if expr is None
                else expr.when(c == F.lit(level), F.lit(i)))
    return expr.cast("int")


def cleaned_record_columns(spec: RecordSpec = RETAIL) -> dict[str, Column]:
    """The cleaned record, column by column, from raw record columns."""
    prefix = code_prefix(F.col(spec.item_id), spec.prefix_length)
    fat = override_when_prefix(
        recode_synonyms(F.col(spec.fat_column), spec.fat_synonyms),
        prefix, spec.override_prefix, spec.override_value,
    )
    return {
        spec.item_id: F.col(spec.item_id),
        spec.prefix_column: prefix,
        spec.weight_column: F.col(spec.weight_column).cast("double"),
        spec.fat_column: fat,
        spec.sentinel_column: zero_as_null(F.col(spec.sentinel_column).cast("double")),
        spec.price_column: F.col(spec.price_column).cast("double"),
        spec.outlet_id: F.col(spec.outlet_id),
        spec.age_column: age_from_year(F.col(spec.year_column), spec.as_of_year),
        spec.size_column: ordinal(F.col(spec.size_column), spec.size_levels),
        spec.location_column: F.col(spec.location_column),
        spec.format_column: F.col(spec.format_column),
    }


def clean_records(df: DataFrame, spec: RecordSpec = RETAIL, keep: tuple[str, ...] = ()) -> DataFrame:
    """Drop the free-text category, null the sentinel, recode, derive prefix and age, encode size.

    ``keep`` lists pass-through columns (keys, label, timestamps) placed before
    the cleaned record; the label, when present and not listed, comes last.
    """
    cols = cleaned_record_columns(spec)
    # Ids pass through cleaning unchanged, so a kept id is not repeated.
    front = [F.col(k) for k in keep if k not in cols]
    tail = [F.col(spec.label)] if spec.label in df.columns and spec.label not in keep else []
    return df.select(*front, *[expr.alias(name) for name, expr in cols.items()], *tail)
