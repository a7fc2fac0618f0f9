"""Cleaning expressions on hand-built odd values."""

import math

from shelfcast.functions import cleaning as C
from shelfcast.spec import RETAIL


def test_sentinel_recode_prefix_override_ordinal(spark):
    rows = [
        ("NC001", "Regular", 0.0, "Small", 2015),
        ("NC002", None, -0.0, "medium", 1999),
        ("FD003", "lf", float("nan"), "Large", None),
        ("FD004", "LF", 0.5, " Medium", 2013),
        ("DR005", "low fat", None, "High", 1985),
        ("D", "reg", 1.0, None, 2000),
        (None, "REG", 2.0, "Medium", 2001),
    ]
    df = spark.createDataFrame(rows, "Item_Identifier string, Item_Fat_Content string, "
                                     "Item_Visibility double, Outlet_Size string, Outlet_Establishment_Year int")
    cols = C.cleaned_record_columns(RETAIL)
    out = df.select(cols["Item_Prefix"].alias("p"), cols["Item_Fat_Content"].alias("f"),
                    cols["Item_Visibility"].alias("v"), cols["Outlet_Size"].alias("s"),
                    cols["Outlet_Age"].alias("a")).collect()
    assert [r["p"] for r in out] == ["NC", "NC", "FD", "FD", "DR", "D", None]
    assert [r["f"] for r in out] == ["Non Edible", "Non Edible", "lf", "Low Fat", "Low Fat", "Regular", "REG"]
    v = [r["v"] for r in out]
    assert v[0] is None and v[1] is None and math.isnan(v[2]) and v[3] == 0.5 and v[4] is None
    assert [r["s"] for r in out] == [0, None, None, None, 2, None, 1]
    assert [r["a"] for r in out] == [-2, 14, None, 0, 28, 13, 12]
