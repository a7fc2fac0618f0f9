"""Values of the feature, segment and tuning jobs against plain Python."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.functions.cleaning import clean_records
from shelfcast.operators import regression as R
from shelfcast.operators.records import fold_of, test_flag as is_test_row
from shelfcast.plans import feed, modeling
from shelfcast.sources.tables import sales_history
from shelfcast.spec import RETAIL as S


def usable(v):
    return v is not None and not math.isnan(v)


class Stages:
    """Vocabulary, means and spreads of cleaned fitting rows, worked out in Python."""

    def __init__(self, rows):
        self.vocabulary = {}
        for c in S.categorical:
            counts = Counter(r[c] for r in rows if r[c] is not None)
            self.vocabulary[c] = sorted(counts, key=lambda v: (-counts[v], v))
        self.mean = {c: np.mean([r[c] for r in rows if usable(r[c])]) for c in S.imputed}
        values = np.array([[self.filled(r, c) for c in S.scaled] for r in rows])
        self.centre, self.spread = values.mean(axis=0), values.std(axis=0, ddof=1)

    def filled(self, row, column):
        whole = column in (S.age_column, S.size_column)  # integer columns get the mean cut toward zero
        return row[column] if usable(row[column]) else int(self.mean[column]) if whole else self.mean[column]

    def known(self, row):
        return all(row[c] in self.vocabulary[c] for c in S.categorical)

    def scaled(self, row):
        return (np.array([self.filled(row, c) for c in S.scaled]) - self.centre) / self.spread

    def one_hot(self, row, column):
        return [float(row[column] == v) for v in self.vocabulary[column]]

    def vector(self, row):
        return [self.filled(row, S.size_column), *(x for c in S.categorical for x in self.one_hot(row, c)), *self.scaled(row)]


@pytest.fixture(scope="module")
def fitting(spark, sf001):
    return modeling.fitting_rows(spark, sf001).collect()


@pytest.fixture(scope="module")
def stages(fitting):
    return Stages(fitting)


def same(got, expected):
    """Rows of (id, numbers) agree as bags."""
    order = lambda rows: sorted((i, *np.round(np.array(v, dtype=float), 6).tolist()) for i, v in rows)
    a, b = order(got), order(expected)
    assert len(a) == len(b) and np.allclose(np.array(a, dtype=float), np.array(b, dtype=float), atol=2e-6)


def test_feature_stages_of_the_history(spark, sf001, fitting, stages):
    known = [r for r in fitting if stages.known(r)]
    same([(r[0], r[1:]) for r in modeling.standard_scale(spark, sf001).collect()], [(r.record_id, stages.scaled(r)) for r in fitting])
    same([(r[0], [x for block in r[1:] for x in block]) for r in modeling.one_hot_encode(spark, sf001).collect()],
         [(r.record_id, [x for c in S.categorical for x in stages.one_hot(r, c)]) for r in known])
    same([(r.record_id, r.features) for r in modeling.assemble_vector(spark, sf001).collect()], [(r.record_id, stages.vector(r)) for r in known])


def test_segments_are_those_of_the_nearest_centre(spark, sf001):
    model = modeling.trained_model(spark, sf001)
    centres = np.array(model.segmenter.clusterCenters())
    assigned = modeling.assign_segment(spark, sf001).collect()
    for r in assigned:
        distance = ((centres - np.array(r.features)) ** 2).sum(axis=1)
        assert distance[r.segment] <= distance.min() + 1e-9
    labelled = {r.record_id for r in sales_history(spark, sf001).where("Item_Outlet_Sales is not null").collect()}
    mine = [r for r in assigned if r.record_id in labelled]
    assert [r.segment for r in modeling.distinct_segments(spark, sf001).collect()] == sorted({r.segment for r in mine})
    same([(r.record_id, r.features) for r in modeling.segment_filter(spark, sf001, 1).collect()], [(r.record_id, r.features) for r in mine if r.segment == 1])
    found = Counter(map(tuple, modeling.segment_model_lookup(spark, sf001).collect()))
    assert found == Counter((r.record_id, r.segment, model.segments[r.segment].family) for r in assigned)


def r2(pairs):
    y, p = np.array(pairs).T
    return 1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum()


def test_r2_per_segment_and_overall(spark, sf001):
    by_segment = defaultdict(list)
    for r in modeling.holdout_residuals(spark, sf001).collect():
        by_segment[r.segment].append((r.actual, r.predicted))
        by_segment[None].append((r.actual, r.predicted))
    got = {r.segment: (r.n, r.r2) for r in modeling.r2_score(spark, sf001).collect()}
    assert got == {s: (len(pairs), pytest.approx(r2(pairs))) for s, pairs in by_segment.items()}


def test_searches_score_every_fold_and_the_tuned_model_uses_their_refitted_best(spark, sf001, monkeypatch):
    monkeypatch.setattr(R, "FOREST_GRID", ((2, 2), (3, 4)))
    monkeypatch.setattr(R, "BOOSTED_GRID", ((2, 1), (2, 4)))
    ground = modeling.searched_groundwork(spark, sf001)
    history = sales_history(spark, sf001).where("Item_Outlet_Sales is not null").where(~is_test_row(F.col("record_id")))
    rows = clean_records(history.withColumn("fold", fold_of(F.col("record_id"))), S, keep=("record_id", "fold"))
    segmented = ground.segmenter.transform(ground.features.transform(rows)).withColumnRenamed("prediction", "_segment").cache()
    segment = [c for c in segmented.columns if c in ("segment", "_segment")][0]
    builders = {R.FOREST: (modeling.tune_forest, "num_trees", "max_depth", lambda a, b: R.forest(S.label, 1, a, b)),
                R.BOOSTED: (modeling.tune_boosted, "max_depth", "num_rounds", lambda a, b: R.boosted(S.label, 1, a, b))}
    best = {}
    for family, (job, first, second, build) in builders.items():
        got = job(spark, sf001).collect()
        for s in (0, 1):
            mine = [r for r in got if r.segment == s]
            assert len(mine) == 2 and [r for r in mine if r.chosen] == [max(mine, key=lambda r: r.cv_r2)]
            best[family, s] = next((r[first], r[second]) for r in mine if r.chosen)
        r = next(r for r in got if r.segment == 1 and r.chosen)
        part, folds = segmented.where(F.col(segment) == 1).select("features", S.label, "fold"), []
        for fold in range(3):
            scored = build(r[first], r[second]).fit(part.where(F.col("fold") != fold)).transform(part.where(F.col("fold") == fold))
            folds.append(r2([tuple(x) for x in scored.select(S.label, "prediction").collect()]))
        assert r.cv_r2 == pytest.approx(np.mean(folds), abs=0.05)  # samples of rows depend on how they are stored
    tuned = modeling.train_tuned_models(spark, sf001).collect()
    assert {(R.FOREST, r.segment): (r.forest_trees, r.forest_depth) for r in tuned} | {
        (R.BOOSTED, r.segment): (r.boosted_depth, r.boosted_rounds) for r in tuned} == best
    model = modeling.trained_model(spark, sf001, tuned=True)
    for s in (0, 1):
        saved = f"{modeling.searched_grid(spark, sf001, R.FOREST)}/models/{s}"
        assert model.segments[s].models[R.FOREST].toDebugString == type(model.segments[s].models[R.FOREST]).load(saved).toDebugString
