"""Estimated distinct counts and percentiles stay within their stated error."""

import pytest
from pyspark.sql import functions as F

from shelfcast.plans import history
from shelfcast.sources.tables import sales_history


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_estimates(spark, data_root, scale):
    sf = f"{data_root}/{scale}"
    table = sales_history(spark, sf)
    for r in history.category_cardinality(spark, sf).collect():
        exact = table.select(r["column_name"]).where(F.col(r["column_name"]).isNotNull()).distinct().count()
        assert r["approx_distinct"] == exact if exact <= 100 else abs(r["approx_distinct"] - exact) <= 0.05 * exact
    exact_items = {r[0]: r[1] for r in table.groupBy("Outlet_Identifier")
                   .agg(F.count_distinct("Item_Identifier")).collect()}
    for r in history.items_per_outlet(spark, sf).collect():
        assert abs(r["approx_items"] - exact_items[r["Outlet_Identifier"]]) <= 0.05 * exact_items[r["Outlet_Identifier"]]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_percentile_ranks(spark, data_root, scale):
    sf = f"{data_root}/{scale}"
    labels = sales_history(spark, sf).where(F.col("Item_Outlet_Sales").isNotNull())
    for r in history.label_quantiles(spark, sf).collect():
        group = labels.where(F.col("Outlet_Type") == r["Outlet_Type"])
        n = r["n"]
        assert group.count() == n
        for q, p in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            below = group.where(F.col("Item_Outlet_Sales") < p).count()
            upto = group.where(F.col("Item_Outlet_Sales") <= p).count()
            assert upto > below  # p is a label value of the group
            lo, hi = q * n - 0.01 * n, q * n + 0.01 * n
            assert below + 1 <= hi and upto >= lo
