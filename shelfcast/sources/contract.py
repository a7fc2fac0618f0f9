"""The file contract: column list, value types and the file-name rule.

The contract table has one row per column. It is tiny and fixed, so it is
read once into a :class:`FileContract` that every reader and check uses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Declared contract types and the value type each becomes.
VALUE_TYPES: dict[str, str] = {"varchar": "string", "float": "double", "int": "int"}


@dataclass(frozen=True)
class FileContract:
    columns: tuple[tuple[str, str], ...]  # (name, value type) in position order
    name_prefix: str
    date_stamp_len: int
    time_stamp_len: int
    column_count: int

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def name_pattern(self) -> str:
        return name_pattern(self.name_prefix, self.date_stamp_len, self.time_stamp_len)


def name_pattern(prefix: str, date_len: int, time_len: int) -> str:
    """Whole-name rule: prefix, '_', date digits, '_', time digits, '.csv'."""
    quoted = "".join(f"[{ch}]" if ch in ".^$*+?()[]{}|\\" else ch for ch in prefix)
    return f"^{quoted}_[0-9]{{{date_len}}}_[0-9]{{{time_len}}}[.]csv\\z"


def contract_columns(contract_rows: DataFrame) -> DataFrame:
    """Typed column list with the name rule; an unknown declared type is an error."""
    value_type = None
    for declared, vt in VALUE_TYPES.items():
        cond = F.col("declared_type") == F.lit(declared)
        value_type = F.when(cond, F.lit(vt)) if value_type is None else value_type.when(cond, F.lit(vt))
    value_type = value_type.otherwise(F.raise_error(
        F.concat(F.lit("unknown declared type "), F.col("declared_type"), F.lit(" for column "),
                 F.col("column_name"))))
    prefix = F.regexp_replace(F.col("name_prefix"), r"([.^$*+?()\[\]{}|\\])", "[$1]")
    pattern = F.concat(F.lit("^"), prefix, F.lit("_[0-9]{"), F.col("date_stamp_len").cast("string"),
                       F.lit("}_[0-9]{"), F.col("time_stamp_len").cast("string"), F.lit("}[.]csv\\z"))
    return contract_rows.select("position", "column_name", "declared_type",
                                value_type.alias("value_type"), pattern.alias("name_pattern"))


def load_contract(contract_rows: DataFrame) -> FileContract:
    """Read the (small, fixed) contract table into a :class:`FileContract`."""
    rows = sorted(contract_rows.collect(), key=lambda r: r["position"])
    if not rows:
        raise ValueError("the file contract has no columns")
    positions = [r["position"] for r in rows]
    if positions != list(range(1, len(rows) + 1)):
        raise ValueError(f"contract positions must run 1..n without gaps, got {positions}")
    names = [r["column_name"] for r in rows]
    if len(set(names)) != len(names):
        raise ValueError("contract column names must be distinct")
    columns = []
    for r in rows:
        if r["declared_type"] not in VALUE_TYPES:
            raise ValueError(f"unknown declared type {r['declared_type']!r} for column {r['column_name']}")
        columns.append((r["column_name"], VALUE_TYPES[r["declared_type"]]))
    first = rows[0]
    return FileContract(tuple(columns), first["name_prefix"], int(first["date_stamp_len"]),
                        int(first["time_stamp_len"]), int(first["column_count"]))

