"""Feature and decoding rules on made-up rows."""

import math

from shelfcast.functions.cleaning import clean_records
from shelfcast.operators import features as FE
from shelfcast.operators import regression as R
from shelfcast.spec import RETAIL

RECORD = "Item_Identifier string, Item_Weight double, Item_Fat_Content string, Item_Visibility double, " \
         "Item_Type string, Item_MRP double, Outlet_Identifier string, Outlet_Establishment_Year int, " \
         "Outlet_Size string, Outlet_Location_Type string, Outlet_Type string, Item_Outlet_Sales double"


def records(spark):
    rows = [
        ("FD1", 10.0, "Low Fat", 0.1, "x", 100.0, "ST1", 2000, "Medium", "Tier 1", "Grocery Store", 1.0),
        ("FD2", None, "Regular", 0.0, "x", 200.0, "ST1", 2010, "Medium", "Tier 1", "Grocery Store", 2.0),
        ("NC3", float("nan"), None, 0.3, "x", 300.0, "ST2", 1990, "Small", "Tier 2", "Supermarket Type1", 3.0),
        ("FD4", 20.0, "Low Fat", None, "x", 400.0, "ST2", 2012, None, "Tier 2", "Supermarket Type1", 4.0),
        ("DR5", 30.0, "Regular", 0.5, "x", 500.0, "ST2", 2013, "Large", "Tier 2", "Supermarket Type1", 5.0),
    ]
    return spark.createDataFrame(rows, RECORD)


def test_integer_means_are_cut_toward_zero_and_vectors_have_fixed_width(spark):
    cleaned = clean_records(records(spark), RETAIL)
    model = FE.fit_features(cleaned, RETAIL)
    means = FE.imputed_means(model, RETAIL)
    # sizes 1, 1, 0 -> mean 0.667 becomes 0; ages 13, 3, 23, 1, 0 -> mean 8
    out = model.transform(cleaned).orderBy("Item_Identifier").collect()
    filled = {r["Item_Identifier"]: r for r in out}
    assert abs(means["Outlet_Size"] - 2 / 3) < 1e-12
    assert filled["FD4"]["Outlet_Size" + FE.IMP] == 0
    assert filled["FD2"]["Item_Weight" + FE.IMP] == 20.0  # mean of 10, 20, 30 ignoring NULL and NaN
    assert filled["NC3"]["Item_Weight" + FE.IMP] == 20.0
    vocab = FE.vocabulary(model, RETAIL)
    width = 5 + sum(len(v) for v in vocab.values())
    assert {len(r["features"]) for r in out} == {width}


def test_grid_tie_goes_to_the_earlier_point():
    res = R._grid(((10, 5), (10, 10), (20, 5)), [0.5, 0.7, 0.7])
    assert [g.chosen for g in res] == [False, True, False]
    res = R._grid(((10, 5), (10, 10)), [float("nan"), 0.1])
    assert [g.chosen for g in res] == [False, True]
