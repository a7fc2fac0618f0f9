"""Jobs that fit, inspect and apply the segmented model on the labelled history.

Training is the expensive step, so a fitted model is saved once per input
(under the shared folder, keyed by the history's path, size and modification
time) and every scoring or inspection job loads it from there. The training
jobs themselves always fit and save afresh.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.cleaning import clean_records
from shelfcast.operators import features as FE
from shelfcast.operators import regression as R
from shelfcast.operators import segmentation as SG
from shelfcast.operators.records import test_flag
from shelfcast.plans.drivers import feature_losses
from shelfcast.plans.segmented import (GRID_SCHEMA, Groundwork, SegmentedModel, candidates_fingerprint, data_fingerprint, default_candidates,
                                       is_saved, lay_groundwork, model_root, search_grid, train_segmented)
from shelfcast.session import area, durable, new_run_area
from shelfcast.sources.staging import latest_version, new_version
from shelfcast.sources.tables import sales_history, table_path
from shelfcast.spec import RETAIL

S = RETAIL
KEY = S.key
SEGMENTED = "segmented"
TUNED = "tuned"


# -- the model -------------------------------------------------------------------

def _history_path(data_dir: str) -> str:
    return table_path(data_dir, "sales_history")


# Models loaded in this process, by model root. Loading an MLlib model runs
# several small Spark jobs per stage, so a job that scores reuses the copy it
# (or an earlier job) already holds; a new save replaces the entry.
_LOADED: dict[tuple[int, str], SegmentedModel] = {}


def fit_and_save(spark: SparkSession, data_dir: str, tuned: bool = False) -> tuple[SegmentedModel, str]:
    """Train on the labelled history and save under this input's model root."""
    history = sales_history(spark, data_dir)
    if tuned:
        searches = {family: searched_grid(spark, data_dir, family) for family in (R.FOREST, R.BOOSTED)}
        grid = [tuple(r) for path in searches.values() for r in spark.read.parquet(f"{path}/grid").collect()]
        ground = searched_groundwork(spark, data_dir)
        fitted = {seg: {family: DefaultParamsReader.loadParamsInstance(f"{path}/models/{seg}", spark) for family, path in searches.items()}
                  for seg in range(len(ground.segmenter.clusterCenters()))}
        model = train_segmented(history, S, ground=ground, grid=grid, fitted=fitted)
    else:
        model = train_segmented(history, S, ks=(2, 3, 4))
    root = model_root(spark, _history_path(data_dir), TUNED if tuned else SEGMENTED)
    model.save(spark, root)
    _LOADED[(id(spark.sparkContext), root)] = model
    return model, root


def trained_model(spark: SparkSession, data_dir: str, tuned: bool = False) -> SegmentedModel:
    """The saved model for this input, fitted and saved first if there is none."""
    root = model_root(spark, _history_path(data_dir), TUNED if tuned else SEGMENTED)
    key = (id(spark.sparkContext), root)
    if key in _LOADED and is_saved(spark, root):
        return _LOADED[key]
    if is_saved(spark, root):
        _LOADED[key] = SegmentedModel.load(spark, root)
        return _LOADED[key]
    return fit_and_save(spark, data_dir, tuned)[0]


def train_segmented_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the whole model; one summary row per segment."""
    model, _ = fit_and_save(spark, data_dir)
    return model.manifest(spark).select(
        "segment", "k", "family", "forest_r2", "boosted_r2", "train_rows", "test_rows")


def train_tuned_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit with k = 2 and cross-validated candidates; one summary row per segment."""
    model, _ = fit_and_save(spark, data_dir, tuned=True)
    return _tuned_summary(spark, model)


def train_candidate_models(spark: SparkSession, data_dir: str, candidates: dict[str, Estimator] | None = None) -> DataFrame:
    """Train and save the model with any named regressors as candidates; one row per segment and candidate.

    The model is saved beside the default one, under the names and settings of
    its candidates, and read back by :func:`candidate_model`.
    """
    candidates = candidates or _three_candidates()
    model = train_segmented(sales_history(spark, data_dir), S, candidates=candidates)
    model.save(spark, _candidate_root(spark, data_dir, candidates))
    rows = [(seg, name, r2, name == e.family) for seg, e in sorted(model.segments.items()) for name, r2 in e.scores.items()]
    return spark.createDataFrame(rows, "segment int, candidate string, r2 double, chosen boolean")


def candidate_model(spark: SparkSession, data_dir: str, candidates: dict[str, Estimator] | None = None) -> SegmentedModel:
    """The model that :func:`train_candidate_models` saved for the same input and candidates."""
    return SegmentedModel.load(spark, _candidate_root(spark, data_dir, candidates or _three_candidates()))


def _three_candidates() -> dict[str, Estimator]:
    return default_candidates(S.label) | {"linear": R.linear(S.label)}


def _candidate_root(spark: SparkSession, data_dir: str, candidates: dict[str, Estimator]) -> str:
    return model_root(spark, _history_path(data_dir), f"candidates-{candidates_fingerprint(candidates)}")


def _tuned_summary(spark: SparkSession, model: SegmentedModel) -> DataFrame:
    rows = []
    for seg, e in sorted(model.segments.items()):
        ft, fd = e.tuning.get(R.FOREST, [None, None])
        bd, br = e.tuning.get(R.BOOSTED, [None, None])
        rows.append((seg, e.family, ft, fd, bd, br, e.scores[R.FOREST], e.scores[R.BOOSTED], e.train_rows, e.test_rows))
    return spark.createDataFrame(rows, (
        "segment int, family string, forest_trees int, forest_depth int, boosted_depth int, "
        "boosted_rounds int, forest_r2 double, boosted_r2 double, train_rows bigint, test_rows bigint"))


def searched_groundwork(spark: SparkSession, data_dir: str) -> Groundwork:
    """Feature stages and two segments for this input, fitted once: both searches and the tuned model use them."""
    root = model_root(spark, _history_path(data_dir), "groundwork")
    path = latest_version(spark, root, marker="k_selection/_SUCCESS")
    if path is None:
        path = new_version(root)
        lay_groundwork(sales_history(spark, data_dir), S, ks=(2,)).save(spark, path)
    return Groundwork.load(spark, path)


def searched_grid(spark: SparkSession, data_dir: str, family: str) -> str:
    """Where one family's search for this input is kept: scores in ``grid``, each segment's refitted model in ``models``."""
    root = model_root(spark, _history_path(data_dir), f"grid-{family}")
    path = latest_version(spark, root, marker="grid/_SUCCESS")
    if path is None:
        path = new_version(root)
        rows, models = search_grid(sales_history(spark, data_dir), family, searched_groundwork(spark, data_dir), S)
        for seg, model in models.items():
            model.write().save(f"{path}/models/{seg}")
        spark.createDataFrame(rows, GRID_SCHEMA).coalesce(1).write.parquet(f"{path}/grid")
    return path


def _grid_table(spark: SparkSession, data_dir: str, family: str, p1: str, p2: str) -> DataFrame:
    return spark.read.parquet(f"{searched_grid(spark, data_dir, family)}/grid").select(
        "segment", F.col("p1").alias(p1), F.col("p2").alias(p2), "cv_r2", "chosen")


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated R² of each forest grid point per segment, best one marked."""
    return _grid_table(spark, data_dir, R.FOREST, "num_trees", "max_depth")


def tune_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated R² of each boosted grid point per segment, best one marked."""
    return _grid_table(spark, data_dir, R.BOOSTED, "max_depth", "num_rounds")


def segment_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each segment's chosen family and its selection score."""
    return trained_model(spark, data_dir).manifest(spark).select(
        "segment", "family", F.col("score"))


# -- feature stages fitted on the labelled history ------------------------------

def fitting_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned labelled rows: what the feature stages are fitted on."""
    history = sales_history(spark, data_dir).where(F.col(S.label).isNotNull())
    return clean_records(history, S, keep=(KEY,))


def category_index_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary of each categorical feature with frequencies and indexes."""
    return FE.category_index_table(fitting_rows(spark, data_dir), S).select(
        "column_name", "category", "frequency", "index")


def fitted_features(spark: SparkSession, data_dir: str) -> PipelineModel:
    """Feature stages fitted on every labelled history row."""
    return FE.fit_features(fitting_rows(spark, data_dir), S)


def mean_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned history row with missing numerics filled by the fitted means."""
    imputer = fitted_features(spark, data_dir).stages[0]
    cleaned = clean_records(sales_history(spark, data_dir), S, keep=(KEY,))
    return imputer.transform(cleaned).select(KEY, *[F.col(c + FE.IMP).alias(c) for c in S.imputed])


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitting rows with the continuous features centred and scaled."""
    model = fitted_features(spark, data_dir)
    scaled = PipelineModel(model.stages[:3]).transform(fitting_rows(spark, data_dir))
    arr = vector_to_array(F.col(FE.SCALED))
    return scaled.select(KEY, *[arr[i].alias(c) for i, c in enumerate(S.scaled)])


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitting rows with a full-width indicator array per categorical."""
    model = fitted_features(spark, data_dir)
    encoded = PipelineModel(model.stages[3:5]).transform(fitting_rows(spark, data_dir))
    return encoded.select(KEY, *[vector_to_array(F.col(c + FE.OHE)).alias(c) for c in S.categorical])


def assemble_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitting rows as one feature vector each, in the model's fixed order."""
    model = fitted_features(spark, data_dir)
    return FE.with_feature_array(model.transform(fitting_rows(spark, data_dir)).select(KEY, FE.FEATURES))


def _fitting_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vectors of the fitting rows, written once for the iterative fits."""
    model = fitted_features(spark, data_dir)
    return durable(model.transform(fitting_rows(spark, data_dir)).select(KEY, FE.FEATURES))


def kmeans_fit(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Centres of a k-means fit on the fitting rows' vectors, with their sizes."""
    vectors = _fitting_vectors(spark, data_dir)
    try:
        return SG.fitted_centres(spark, SG.fit_kmeans(vectors, k))
    finally:
        vectors.unpersist()


def select_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette of k = 2, 3, 4 on the fitting rows; the best marked (ties to larger k)."""
    vectors = _fitting_vectors(spark, data_dir)
    try:
        choices = SG.select_k(vectors, (2, 3, 4))
    finally:
        vectors.unpersist()
    chosen = next(c for c in choices if c.chosen)
    segmenters = area(spark, "segmenters", data_fingerprint(spark, _history_path(data_dir)))
    chosen.model.write().save(new_version(segmenters))
    return spark.createDataFrame([(c.k, c.silhouette, c.chosen) for c in choices],
                                 "k int, silhouette double, chosen boolean")


# -- applying the saved model -------------------------------------------------------

def _assigned(spark: SparkSession, data_dir: str, labelled_only: bool = False,
              keep: tuple[str, ...] = (KEY,)) -> tuple[SegmentedModel, DataFrame]:
    model = trained_model(spark, data_dir)
    history = sales_history(spark, data_dir)
    if labelled_only:
        history = history.where(F.col(S.label).isNotNull())
    return model, model.assign(model.featurize(history, keep))


def assign_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every history row with its feature vector and nearest saved centre."""
    _, assigned = _assigned(spark, data_dir)
    return FE.with_feature_array(assigned.select(KEY, FE.FEATURES, SG.SEGMENT))


def distinct_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments the labelled history falls in, ascending."""
    _, assigned = _assigned(spark, data_dir, labelled_only=True)
    return assigned.select(SG.SEGMENT).distinct().orderBy(SG.SEGMENT)


def segment_filter(spark: SparkSession, data_dir: str, segment: int = 0) -> DataFrame:
    """One segment's labelled rows, without the segment column."""
    _, assigned = _assigned(spark, data_dir, labelled_only=True)
    return FE.with_feature_array(assigned.where(F.col(SG.SEGMENT) == segment).select(KEY, FE.FEATURES))


def silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette of the saved segmenter's assignment of every history row."""
    _, assigned = _assigned(spark, data_dir)
    stats = assigned.agg(F.count(F.lit(1)).alias("rows"),
                         F.count_distinct(SG.SEGMENT).alias("k")).collect()[0]
    score = SG.silhouette(assigned) if stats["k"] >= 2 else None
    return spark.createDataFrame([(int(stats["k"]), int(stats["rows"]), score)],
                                 "k int, rows bigint, silhouette double")


def segment_model_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each segmented row with its segment's champion family from the saved manifest."""
    model, assigned = _assigned(spark, data_dir)
    manifest = model.manifest(spark).select("segment", "family")
    # The manifest has one row per segment, so broadcasting it is bounded by k.
    joined = assigned.select(KEY, SG.SEGMENT).join(F.broadcast(manifest), SG.SEGMENT, "left")
    family = F.when(F.col("family").isNull(),
                    F.raise_error(F.concat(F.lit("no saved model for segment "),
                                           F.col(SG.SEGMENT).cast("string")))).otherwise(F.col("family"))
    return joined.select(KEY, SG.SEGMENT, family.alias("family"))


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted sales for every history row with known categories, ids kept on the row."""
    model = trained_model(spark, data_dir)
    return model.score(sales_history(spark, data_dir), keep=(KEY, S.item_id, S.outlet_id)).select(
        KEY, S.item_id, S.outlet_id, SG.SEGMENT, S.label)


def scoring_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows scoring leaves out, with the reason and first failing column."""
    model = trained_model(spark, data_dir)
    return model.rejects(sales_history(spark, data_dir), keep=(KEY, S.item_id)).select(
        KEY, S.item_id, "reason", "failed_column")


def _test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    history = sales_history(spark, data_dir)
    return history.where(F.col(S.label).isNotNull() & test_flag(F.col(KEY)))


def _candidate_predictions(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    model = trained_model(spark, data_dir)
    return model.score(_test_rows(spark, data_dir), keep=(KEY,), out=S.label, family=family).select(
        KEY, SG.SEGMENT, S.label)


def forest_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest candidate's prediction for every test row, per segment."""
    return _candidate_predictions(spark, data_dir, R.FOREST)


def boosted_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """The boosted candidate's prediction for every test row, per segment."""
    return _candidate_predictions(spark, data_dir, R.BOOSTED)


def _segment_outputs(spark: SparkSession, data_dir: str, with_label: bool) -> DataFrame:
    model = trained_model(spark, data_dir)
    keep = (KEY, S.label) if with_label else (KEY,)
    segmented = model.assign(model.featurize(_test_rows(spark, data_dir), keep))
    parts = []
    for seg, entry in sorted(model.segments.items()):
        part = segmented.where(F.col(SG.SEGMENT) == seg)
        scored = R.with_prediction(entry.champion, part, "predicted")
        parts.append(scored.select(*keep, SG.SEGMENT, "predicted"))
    return reduce(DataFrame.unionByName, parts)


def union_segment_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows split by segment, each part scored by its champion, stacked."""
    return _segment_outputs(spark, data_dir, with_label=False).select(
        KEY, SG.SEGMENT, F.col("predicted").alias(S.label))


def _holdout_scored(spark: SparkSession, data_dir: str) -> tuple[SegmentedModel, DataFrame]:
    model = trained_model(spark, data_dir)
    scored = model.score(_test_rows(spark, data_dir), keep=(KEY, S.item_id, S.outlet_id, S.label),
                         out="predicted")
    return model, scored


def r2_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """R² of the segment outputs on the test rows, per segment and overall.

    The true label travels with each row through scoring, so no join back
    to the history is needed.
    """
    return R.r2_by_segment(_segment_outputs(spark, data_dir, with_label=True), S.label, "predicted")


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of the saved model on held-out rows, per segment and overall."""
    model, scored = _holdout_scored(spark, data_dir)
    y, p = F.col(S.label), F.col("predicted")
    agg = scored.rollup(SG.SEGMENT).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((y - p) * (y - p)).alias("sse"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("sst"),
        F.avg(F.abs(y - p)).alias("mae"),
        F.avg(y).alias("mean_actual"),
        F.avg(p).alias("mean_predicted"),
    )
    families = model.manifest(spark).select("segment", "family")
    return (agg.join(F.broadcast(families), SG.SEGMENT, "left")
            .select(F.col(SG.SEGMENT).cast("int").alias(SG.SEGMENT), "family", "n",
                    R.r2_expr(F.col("n"), F.col("sse"), F.col("sst")).alias("r2"),
                    "mae", "mean_actual", "mean_predicted"))


def holdout_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scored held-out row with actual, predicted and residual sales."""
    _, scored = _holdout_scored(spark, data_dir)
    return scored.select(KEY, S.item_id, S.outlet_id, SG.SEGMENT, F.col(S.label).alias("actual"),
                         "predicted", (F.col(S.label) - F.col("predicted")).alias("residual"))


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, typical price, visibility, weight, outlet mix and sales of each segment."""
    model = trained_model(spark, data_dir)
    history = sales_history(spark, data_dir).where(F.col(S.label).isNotNull())
    # The feature stages keep their input columns, so the cleaned values ride along.
    assigned = model.assign(model.featurize(history, (KEY,)))

    def usable(c: str):
        return F.when(~F.isnan(F.col(c)), F.col(c))

    per = assigned.groupBy(SG.SEGMENT).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(usable("Item_MRP")).alias("mean_mrp"),
        F.avg(usable(S.sentinel_column)).alias("mean_visibility"),
        F.avg(usable("Item_Weight")).alias("mean_weight"),
        F.avg(S.label).alias("mean_sales"),
        F.avg(F.coalesce((F.col("Outlet_Type") == F.lit("Grocery Store")).cast("double"), F.lit(0.0)))
        .alias("grocery_share"),
    )
    types = assigned.groupBy(SG.SEGMENT, "Outlet_Type").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(SG.SEGMENT).orderBy(F.col("n").desc(), F.col("Outlet_Type"))
    top = (types.where(F.col("Outlet_Type").isNotNull())
           .withColumn("_r", F.row_number().over(w)).where("_r = 1")
           .select(SG.SEGMENT, F.col("Outlet_Type").alias("top_outlet_type")))
    total = F.sum("rows").over(Window.partitionBy())
    return (per.join(top, SG.SEGMENT, "left")
            .select(SG.SEGMENT, "rows", (F.col("rows") / total).alias("share"), "mean_mrp",
                    "mean_visibility", "mean_weight", "mean_sales", "top_outlet_type", "grocery_share"))


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the test rows before and after saving and reloading the model."""
    model, _ = fit_and_save(spark, data_dir)
    place = new_run_area(spark, "roundtrip")
    model.save(spark, place)
    model.save(spark, place)  # saving twice to one place replaces the first save
    loaded = SegmentedModel.load(spark, place)
    rows = _test_rows(spark, data_dir).dropDuplicates([KEY])
    before = model.score(rows, keep=(KEY,), out="prediction_before") \
        .withColumnRenamed(SG.SEGMENT, "segment_before")
    after = loaded.score(rows, keep=(KEY,), out="prediction_after") \
        .withColumnRenamed(SG.SEGMENT, "segment_after")
    return before.join(after, KEY, "inner").select(
        KEY, "segment_before", "segment_after", "prediction_before", "prediction_after")


def holdout_by_outlet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error per outlet: rows, mean absolute error, R², mean actual and predicted."""
    _, scored = _holdout_scored(spark, data_dir)
    y, p = F.col(S.label), F.col("predicted")
    agg = scored.groupBy(S.outlet_id).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(y - p)).alias("mae"),
        F.sum((y - p) * (y - p)).alias("sse"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("sst"),
        F.avg(y).alias("mean_actual"),
        F.avg(p).alias("mean_predicted"),
    )
    return agg.select(S.outlet_id, "n", "mae", R.r2_expr(F.col("n"), F.col("sse"), F.col("sst")).alias("r2"),
                      "mean_actual", "mean_predicted")


def predicted_sales_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted sales of every scoreable history row, rolled up by item type and outlet type.

    Item types are free text, so they are grouped after trimming and case
    folding; the roll-up is one partial aggregation after scoring.
    """
    model = trained_model(spark, data_dir)
    scored = model.score(sales_history(spark, data_dir), keep=(KEY, "Item_Type", "Outlet_Type"))
    item_type = F.lower(F.regexp_replace(F.col("Item_Type"), r"(?U)^\s+|\s+$", ""))
    return (scored.groupBy(item_type.alias("item_type"), F.col("Outlet_Type").alias("outlet_type"))
            .agg(F.count(F.lit(1)).alias("rows"), F.sum(S.label).alias("predicted_total"),
                 F.avg(S.label).alias("predicted_mean")))


def sales_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much worse held-out predictions get when one feature's values are exchanged at random, per segment and overall."""
    return feature_losses(trained_model(spark, data_dir), _test_rows(spark, data_dir))
