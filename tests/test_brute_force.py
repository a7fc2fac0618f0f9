"""Aggregate jobs without reference SQL, checked against plain Python over the same rows."""

import math
import statistics

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import features as FE
from shelfcast.operators import segmentation as SG
from shelfcast.plans import feed, modeling


def close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))


def test_kmeans_fit_laws(spark, sf001):
    vectors = modeling._fitting_vectors(spark, sf001)
    model = SG.fit_kmeans(vectors, 2)
    centres = [list(c) for c in model.clusterCenters()]
    rows = [list(r["features"]) for r in vectors.collect()]
    sizes = {r["segment"]: r["size"] for r in SG.fitted_centres(spark, model).collect()}
    assert sum(sizes.values()) == len(rows) and min(sizes.values()) > 0
    members = {i: [] for i in range(len(centres))}
    for x in rows:
        d = [sum((a - b) ** 2 for a, b in zip(x, c)) for c in centres]
        members[d.index(min(d))].append(x)
    assert {i: len(m) for i, m in members.items()} == sizes
    if model.summary.numIter < 20:
        for i, m in members.items():
            mean = [sum(col) / len(m) for col in zip(*m)]
            assert math.dist(mean, centres[i]) <= 1e-4
    vectors.unpersist()


def test_numeric_drift(spark, sf001):
    got = {r["column_name"]: r for r in feed.numeric_drift(spark, sf001).collect()}
    hist = modeling.fitting_rows(spark, sf001).collect()
    fed = feed.cleaned_feed(spark, sf001).collect()
    for c in ("Item_Weight", "Item_Visibility", "Item_MRP", "Outlet_Age"):
        h = [float(r[c]) for r in hist if r[c] is not None and not math.isnan(r[c])]
        f = [float(r[c]) for r in fed if r[c] is not None and not math.isnan(r[c])]
        r = got[c]
        assert close(r["history_mean"], statistics.fmean(h), 1e-9)
        assert close(r["history_std"], statistics.stdev(h), 1e-9)
        assert close(r["feed_mean"], statistics.fmean(f), 1e-9)
        assert close(r["feed_std"], statistics.stdev(f), 1e-9)
        assert close(r["shift"], (r["feed_mean"] - r["history_mean"]) / r["history_std"], 1e-9)


def test_unseen_category_rates(spark, sf001):
    vocab = FE.vocabulary(modeling.fitted_features(spark, sf001))
    fed = feed.cleaned_feed(spark, sf001).collect()
    got = {r["column_name"]: r for r in feed.unseen_category_rates(spark, sf001).collect()}
    for c, known in vocab.items():
        values = [r[c] for r in fed]
        unseen = [v for v in values if v is not None and v not in set(known)]
        counts = {}
        for v in unseen:
            counts[v] = counts.get(v, 0) + 1
        top = min(counts, key=lambda v: (-counts[v], v)) if counts else None
        r = got[c]
        assert (r["rows"], r["null_rows"], r["unseen_rows"], r["top_unseen"]) == (
            len(values), sum(v is None for v in values), len(unseen), top)


@pytest.fixture(scope="module")
def model(spark, sf001):
    return modeling.trained_model(spark, sf001)


def test_segment_profile(spark, sf001, model):
    from shelfcast.sources.tables import sales_history

    labelled = sales_history(spark, sf001).where(F.col("Item_Outlet_Sales").isNotNull())
    rows = model.assign(model.featurize(labelled, ("record_id",))).collect()
    got = {r["segment"]: r for r in modeling.segment_profile(spark, sf001).collect()}
    assert sum(r["rows"] for r in got.values()) == len(rows)
    assert close(sum(r["share"] for r in got.values()), 1.0, 1e-12)
    for seg, r in got.items():
        mine = [x for x in rows if x["segment"] == seg]
        mrp = [x["Item_MRP"] for x in mine if x["Item_MRP"] is not None and not math.isnan(x["Item_MRP"])]
        assert close(r["mean_mrp"], statistics.fmean(mrp), 1e-9)
        types = {}
        for x in mine:
            types[x["Outlet_Type"]] = types.get(x["Outlet_Type"], 0) + 1
        assert r["top_outlet_type"] == min(types, key=lambda t: (-types[t], t))
        assert close(r["grocery_share"], types.get("Grocery Store", 0) / len(mine), 1e-12)


def test_segment_mix_and_outlet_holdout(spark, sf001, model):
    mix = feed.feed_segment_mix(spark, sf001).collect()
    assert close(sum(r["feed_share"] for r in mix), 1.0, 1e-12)
    assert close(sum(r["train_share"] for r in mix), 1.0, 1e-12)
    per_outlet = modeling.holdout_by_outlet(spark, sf001).collect()
    overall = [r for r in modeling.holdout_evaluation(spark, sf001).collect() if r["segment"] is None][0]
    assert sum(r["n"] for r in per_outlet) == overall["n"]
    assert all(r["mae"] >= 0 for r in per_outlet)


def test_predicted_sales_by_type_adds_up(spark, sf001, model):
    rolled = modeling.predicted_sales_by_type(spark, sf001).collect()
    scored = modeling.score_batch(spark, sf001).collect()
    assert sum(r["rows"] for r in rolled) == len(scored)
    assert close(sum(r["predicted_total"] for r in rolled), sum(r["Item_Outlet_Sales"] for r in scored), 1e-9)
