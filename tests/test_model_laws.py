"""Laws of the segmented model on the smallest history: rows, ids, persistence."""

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import regression as R
from shelfcast.operators import segmentation as SG
from shelfcast.plans import modeling
from shelfcast.plans.segmented import MANIFEST_SCHEMA, SegmentedModel
from shelfcast.sources.tables import sales_history


@pytest.fixture(scope="module")
def model(spark, sf001):
    return modeling.trained_model(spark, sf001)


def test_scored_plus_rejected_is_every_row_once(spark, sf001, model):
    rows = sales_history(spark, sf001).count()
    scored = modeling.score_batch(spark, sf001)
    rejects = modeling.scoring_rejects(spark, sf001)
    assert scored.count() + rejects.count() == rows
    keyed = scored.select("record_id").distinct().join(rejects.select("record_id").distinct(), "record_id")
    copies_split = keyed.count()
    assert copies_split == 0


def test_prediction_depends_only_on_its_own_row(spark, sf001, model):
    history = sales_history(spark, sf001)
    a = model.score(history, keep=("record_id",)).groupBy("record_id").agg(F.min("Item_Outlet_Sales").alias("p"))
    b = model.score(history.repartition(5).orderBy(F.rand(7)), keep=("record_id",))
    mismatch = b.join(a, "record_id").where(F.col("p") != F.col("Item_Outlet_Sales")).count()
    assert mismatch == 0


def test_ids_stay_with_their_rows_after_dropped_rows(spark, sf001, model):
    scored = modeling.score_batch(spark, sf001).select("record_id", "Item_Identifier", "Outlet_Identifier")
    truth = sales_history(spark, sf001).select("record_id", "Item_Identifier", "Outlet_Identifier").distinct()
    assert scored.join(truth, ["record_id", "Item_Identifier", "Outlet_Identifier"], "left_anti").count() == 0


def test_reloaded_model_scores_identically(spark, sf001):
    out = modeling.model_roundtrip(spark, sf001)
    bad = out.where((F.col("segment_before") != F.col("segment_after"))
                    | (F.col("prediction_before") != F.col("prediction_after")))
    assert out.count() > 0 and bad.count() == 0


def test_champion_rule():
    assert R.champion(0.5, 0.6) == (R.BOOSTED, 0.6)
    assert R.champion(0.6, 0.6) == (R.FOREST, 0.6)
    assert R.champion(0.6, None) == (R.FOREST, 0.6)
    assert R.champion(float("nan"), 0.9)[0] == R.FOREST
    assert R.champion(0.9, float("nan"))[0] == R.FOREST
    assert R.champion(None, None) == (R.FOREST, None)


def test_manifest_covers_every_segment_and_matches_rule(spark, sf001, model):
    manifest = model.manifest(spark).collect()
    assert sorted(r["segment"] for r in manifest) == list(range(model.k))
    for r in manifest:
        assert r["family"] == R.champion(r["forest_r2"], r["boosted_r2"])[0]


def test_lookup_fails_loudly_for_a_missing_segment(spark, sf001, model, tmp_path):
    place = str(tmp_path / "model")
    saved = model.save(spark, place)
    spark.createDataFrame([r for r in model.manifest_rows() if r[0] != 0], MANIFEST_SCHEMA) \
        .write.mode("overwrite").parquet(f"{saved}/manifest")
    with pytest.raises(ValueError, match="segment"):
        SegmentedModel.load(spark, place)


def test_select_k_recovers_well_separated_blobs(spark):
    from pyspark.ml.linalg import Vectors

    pts = []
    for c, (x, y) in enumerate([(0, 0), (10, 0), (0, 10)]):
        for i in range(60):
            pts.append((Vectors.dense([x + (i % 7) * 0.01, y + (i % 5) * 0.01]),))
    vectors = spark.createDataFrame(pts, ["features"])
    choices = SG.select_k(vectors)
    assert [c.k for c in choices if c.chosen] == [3]


def test_silhouette_matches_brute_force(spark):
    from pyspark.ml.linalg import Vectors

    pts = [([0.0, 0.0], 0), ([0.0, 1.0], 0), ([1.0, 0.0], 0), ([5.0, 5.0], 1), ([6.0, 5.0], 1), ([9.0, 9.0], 2)]
    df = spark.createDataFrame([(Vectors.dense(p), s) for p, s in pts], ["features", "segment"])

    def d(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b))

    scores = []
    for p, s in pts:
        own = [q for q, t in pts if t == s]
        if len(own) == 1:
            scores.append(0.0)
            continue
        a = sum(d(p, q) for q in own) / (len(own) - 1)
        b = min(sum(d(p, q) for q, t in pts if t == o) / sum(1 for _, t in pts if t == o)
                for o in {t for _, t in pts} if o != s)
        scores.append((b - a) / max(a, b))
    assert abs(SG.silhouette(df) - sum(scores) / len(scores)) < 1e-9


def test_both_candidates_beat_the_training_mean(spark, model):
    for r in model.manifest(spark).collect():
        assert r["forest_r2"] > 0 and r["boosted_r2"] > 0


def test_reference_year_travels_with_the_model(spark, sf001, model, tmp_path):
    place = str(tmp_path / "spec-model")
    model.save(spark, place)
    assert SegmentedModel.load(spark, place).spec.as_of_year == 2013


def test_segment_outputs_equal_batch_scores_on_test_rows(spark, sf001, model):
    parts = modeling.union_segment_outputs(spark, sf001)
    test_rows = modeling._test_rows(spark, sf001)
    batch = model.score(test_rows, keep=("record_id",))
    a = sorted(tuple(r) for r in parts.select("record_id", "segment", "Item_Outlet_Sales").collect())
    b = sorted(tuple(r) for r in batch.select("record_id", "segment", "Item_Outlet_Sales").collect())
    assert a == b


def test_holdout_r2_equals_the_recorded_selection_score(spark, sf001, model):
    recorded = {r["segment"]: r["score"] for r in model.manifest(spark).collect()}
    rows = modeling.holdout_evaluation(spark, sf001).collect()
    per_segment = [r for r in rows if r["segment"] is not None]
    overall = [r for r in rows if r["segment"] is None][0]
    assert sum(r["n"] for r in per_segment) == overall["n"]
    for r in per_segment:
        assert abs(r["r2"] - recorded[r["segment"]]) < 1e-9
        assert r["mae"] >= 0
