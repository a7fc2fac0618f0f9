"""Column expressions for CSV lines and strict number parsing.

Lines are split on commas that lie outside double quotes; quote characters
are then removed from each field. Numbers are parsed strictly: a field must
be a whole decimal number (or a NaN / infinity token) to count, so texts such
as ``1.5d`` or ``0x10`` that Java's parser would accept are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Commas outside quotes become this character and a comma; the character itself gets a letter.
_MARK = "\u0001"
_ESCAPED = _MARK + "m"

# Strict decimal: optional sign, digits with at most one point, optional exponent.
_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# Special double tokens accepted in any case.
_SPECIAL_DOUBLE = r"^(?i)([+-]?(inf|infinity)|nan)$"
_INTEGER = r"^[+-]?[0-9]+$"
# Surrounding white space, Unicode-aware.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_one_cr(line: Column) -> Column:
    """Remove one trailing carriage return."""
    # \z is the very end of the text; $ would also match before a final \r.
    return F.regexp_replace(line, "\r\\z", "")


def csv_fields(line: Column) -> Column:
    """Fields of a CSV line: split on commas outside double quotes, quotes removed.

    Reading left to right, the text between quote characters alternates
    between outside and inside a quoted section (an unclosed quote runs to
    the end of the line). Splitting on the quote character gives those
    pieces; commas in the outside pieces are the separators. Linear in the
    line length.
    """
    pieces = F.split(F.replace(line, F.lit(_MARK), F.lit(_ESCAPED)), '"', -1)
    marked = F.transform(pieces, lambda p, i: F.when(i % 2 == 0, F.replace(p, F.lit(","), F.lit(_MARK + ",")))
                         .otherwise(p))
    fields = F.split(F.array_join(marked, ""), _MARK + ",", -1)
    return F.transform(fields, lambda f: F.replace(f, F.lit(_ESCAPED), F.lit(_MARK)))


def has_open_quote(line: Column) -> Column:
    """True when the line holds an odd number of double quotes."""
    return ((F.length(line) - F.length(F.regexp_replace(line, '"', ""))) % 2) == 1


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space, Unicode white space included."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def parse_double(text: Column, trim: bool = True) -> Column:
    """Strict text-to-double: a decimal number, NaN or infinity, else NULL."""
    t = strip_space(text) if trim else text
    ok = t.rlike(_DECIMAL) | t.rlike(_SPECIAL_DOUBLE)
    return F.when(ok, t.try_cast("double"))


def parse_int(text: Column, trim: bool = True) -> Column:
    """Strict text-to-int: an optionally signed run of digits in int range, else NULL."""
    t = strip_space(text) if trim else text
    return F.when(t.rlike(_INTEGER), t.try_cast("int"))


def parse_typed(text: Column, value_type: str, trim: bool = True) -> Column:
    """Parse a field to the contract value type ('string', 'double' or 'int')."""
    if value_type == "string":
        return text
    if value_type == "double":
        return parse_double(text, trim)
    if value_type == "int":
        return parse_int(text, trim)
    raise ValueError(f"unknown value type {value_type!r}")


def null_if_missing(text: Column, tokens: tuple[str, ...]) -> Column:
    """NULL for an empty field or one of the missing-value tokens."""
    return F.when((text == F.lit("")) | text.isin(*tokens), F.lit(None).cast("string")).otherwise(text)
