"""Any regressor and any column names: trained, saved, loaded and scored; and what predictions depend on."""

import math

import pytest
from pyspark.ml.regression import DecisionTreeRegressor, GeneralizedLinearRegression
from pyspark.sql import functions as F

from shelfcast.plans import modeling
from shelfcast.plans.segmented import SegmentedModel, train_and_score, train_segmented
from shelfcast.sources.tables import sales_history
from shelfcast.spec import RETAIL, RecordSpec

#: Every column of the history under another name.
RENAMED = {"record_id": "row_no", "Item_Identifier": "sku", "Item_Weight": "net_weight", "Item_Fat_Content": "fat_class",
           "Item_Visibility": "shelf_share", "Item_Type": "family_note", "Item_MRP": "list_price", "Outlet_Identifier": "shop",
           "Outlet_Establishment_Year": "opened", "Outlet_Size": "floor_size", "Outlet_Location_Type": "city_tier",
           "Outlet_Type": "shop_format", "Item_Outlet_Sales": "revenue"}


def candidates():
    return {"stump": DecisionTreeRegressor(maxDepth=1), "tree": DecisionTreeRegressor(maxDepth=4), "glm": GeneralizedLinearRegression(regParam=0.1)}


def test_candidates_of_any_kind_are_trained_saved_and_scored_with(spark, sf001):
    before = modeling.score_batch(spark, sf001).agg(F.sum("Item_Outlet_Sales")).first()[0]
    got = modeling.train_candidate_models(spark, sf001, candidates()).collect()
    by_segment = {s: [r for r in got if r.segment == s] for s in {r.segment for r in got}}
    loaded = modeling.candidate_model(spark, sf001, candidates())
    for segment, rows in by_segment.items():
        assert [r.candidate for r in rows] == ["stump", "tree", "glm"]
        best = rows[0]
        for r in rows[1:]:
            best = r if r.r2 is not None and best.r2 is not None and r.r2 > best.r2 else best
        assert [r for r in rows if r.chosen] == [best]
        assert loaded.segments[segment].family == best.candidate
        assert type(loaded.segments[segment].models["glm"]).__name__ == "GeneralizedLinearRegressionModel"
    test_rows = modeling._test_rows(spark, sf001)
    y, p = F.col("label"), F.col("Item_Outlet_Sales")
    scored = loaded.score(test_rows.withColumn("label", F.col("Item_Outlet_Sales")), keep=("label",))
    fits = scored.groupBy("segment").agg((1 - F.sum((y - p) ** 2) / (F.var_pop(y) * F.count("*"))).alias("r2")).collect()
    assert {r.segment: pytest.approx(r.r2) for r in fits} == {r.segment: r.r2 for r in got if r.chosen}
    # The default model is untouched.
    assert modeling.score_batch(spark, sf001).agg(F.sum("Item_Outlet_Sales")).first()[0] == pytest.approx(before)


def foreign_spec():
    """The retail rules with every column renamed."""
    renamed = lambda value: RENAMED.get(value, value)
    texts = {k: renamed(v) for k, v in vars(RETAIL).items() if isinstance(v, str)}
    lists = {k: tuple(map(renamed, getattr(RETAIL, k))) for k in ("dropped", "categorical", "imputed", "scaled")}
    columns = tuple((renamed(n), t) for n, t in RETAIL.record_columns)
    return RecordSpec(**texts | lists | {"record_columns": columns, "age_column": "shop_age", "prefix_column": "sku_kind", "categorical": tuple(
        {"Item_Prefix": "sku_kind"}.get(c, c) for c in lists["categorical"]), "imputed": tuple({"Outlet_Age": "shop_age"}.get(c, c) for c in lists["imputed"]),
        "scaled": tuple({"Outlet_Age": "shop_age"}.get(c, c) for c in lists["scaled"])})


def test_a_table_with_other_column_names_gives_the_same_predictions(spark, sf001, tmp_path):
    history = sales_history(spark, sf001)
    spec, tree = foreign_spec(), {"tree": DecisionTreeRegressor(maxDepth=4)}
    foreign = history.select([F.col(c).alias(n) for c, n in reversed(RENAMED.items())])
    assert not set(foreign.columns) & set(history.columns)
    own = train_segmented(history, candidates=tree).score(history, ("record_id",))
    got = train_and_score(foreign, spec, str(tmp_path / "model"), candidates=tree)
    assert got.columns == ["row_no", "sku", "shop", "segment", "revenue"]
    rounded = lambda rows: sorted((r[0], r[-2], round(r[-1], 6)) for r in rows.collect())
    assert rounded(got) == rounded(own)
    assert SegmentedModel.load(spark, str(tmp_path / "model")).spec == spec


def test_drivers_compare_the_same_rows_with_one_feature_exchanged(spark, sf001):
    got = modeling.sales_drivers(spark, sf001).collect()
    whole = {r.segment: r.r2 for r in modeling.holdout_evaluation(spark, sf001).collect()}
    assert {r.segment for r in got} == set(whole)
    for segment, r2 in whole.items():
        rows = sorted((r for r in got if r.segment == segment), key=lambda r: r["rank"])
        assert len({r.feature for r in rows}) == len(rows) == 10 and [r["rank"] for r in rows] == list(range(1, 11))
        assert all(math.isclose(r.r2, r2) and math.isclose(r.loss, r.r2 - r.r2_shuffled, abs_tol=1e-12) for r in rows)
        assert [r.loss for r in rows] == sorted((r.loss for r in rows), reverse=True)
    assert max((r for r in got if r.segment is None), key=lambda r: r.loss).loss > 0.1
    again = {(r.segment, r.feature): r.r2_shuffled for r in modeling.sales_drivers(spark, sf001).collect()}
    assert all(math.isclose(again[r.segment, r.feature], r.r2_shuffled, rel_tol=1e-9) for r in got)
