"""The cluster-then-regress model: train, save, load and score.

A :class:`SegmentedModel` is the fitted feature pipeline, a k-means
segmenter, and per segment several candidate regressors (by default a forest
and a boosted one) of which the champion scores that segment's rows. The same object scores batch tables,
single requests and streaming DataFrames.

Scoring is one projection after the feature stages: every segment model
adds its own prediction column and a ``CASE`` on the segment picks one, so
Catalyst evaluates only the matching model per row. There is no join and no
shuffle in scoring.

Saved layout under one model root (every part written by Spark's writers):

    features/            PipelineModel of the feature stages
    segmenter/           KMeansModel
    segments/<i>/<name>  each candidate's model of segment i, of any class
    manifest/            one row per segment: chosen candidate, scores, row counts
    k_selection/         silhouette per tried k
    tuning/              cross-validation score of every grid point (tuned models)
    spec/                the record spec; written last, marks a complete save
"""

from __future__ import annotations

import hashlib
import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.clustering import KMeansModel
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.cleaning import clean_records
from shelfcast.operators import features as FE
from shelfcast.operators import regression as R
from shelfcast.operators import segmentation as SG
from shelfcast.operators.records import fold_of, test_flag
from shelfcast.session import area, durable
from shelfcast.sources.staging import latest_version, new_version
from shelfcast.spec import RETAIL, RecordSpec


@dataclass
class SegmentEntry:
    segment: int
    models: dict[str, Model]          # each candidate's, in the order of preference
    scores: dict[str, float | None]   # their R² on the test rows
    train_rows: int = 0
    test_rows: int = 0
    tuning: dict = field(default_factory=dict)

    @property
    def family(self) -> str:
        return R.choose(self.scores)

    @property
    def champion(self) -> Model:
        return self.models[self.family]


@dataclass
class SegmentedModel:
    features: PipelineModel
    segmenter: KMeansModel
    segments: dict[int, SegmentEntry]
    k_scores: list[tuple[int, float | None, bool]]
    spec: RecordSpec = RETAIL
    grid_scores: list[tuple] = field(default_factory=list)

    @property
    def k(self) -> int:
        return len(self.segmenter.clusterCenters())

    def vocabulary(self) -> dict[str, list[str]]:
        return FE.vocabulary(self.features, self.spec)

    # -- scoring -------------------------------------------------------------
    def featurize(self, records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """Clean and featurise raw records; rows with a NULL or unseen category go."""
        return self.features.transform(clean_records(records, self.spec, keep=keep))

    def assign(self, featurized: DataFrame) -> DataFrame:
        return SG.assign(self.segmenter, featurized)

    def predict(self, segmented: DataFrame, out: str, keep: list[str],
                family: str | None = None) -> DataFrame:
        """Score segmented rows with each segment's champion (or the candidate named ``family``)."""
        df = segmented
        choice = None
        for seg, entry in sorted(self.segments.items()):
            col = f"_p{seg}"
            df = R.with_prediction(entry.models[family or entry.family], df, col)
            cond = F.col(SG.SEGMENT) == F.lit(seg)
            choice = F.when(cond, F.col(col)) if choice is None else choice.when(cond, F.col(col))
        return df.select(*keep, choice.cast("double").alias(out))

    def score(self, records: DataFrame, keep: tuple[str, ...], out: str | None = None,
              family: str | None = None) -> DataFrame:
        """Featurise, segment and predict; ``keep`` columns ride along unchanged."""
        out = out or self.spec.label
        segmented = self.assign(self.featurize(records, keep))
        return self.predict(segmented, out, [*keep, SG.SEGMENT], family)

    def category_failure(self):
        """(reason, failed_column) columns over cleaned records; NULL when scoreable."""
        return FE.first_category_failure(self.vocabulary(), self.spec)

    def rejects(self, records: DataFrame, keep: tuple[str, ...]) -> DataFrame:
        """Cleaned rows that scoring leaves out, with reason and first failing column."""
        cleaned = clean_records(records, self.spec, keep=keep)
        reason, column = self.category_failure()
        return (cleaned.select(*keep, reason.alias("reason"), column.alias("failed_column"))
                .where(F.col("reason").isNotNull()))

    # -- persistence ---------------------------------------------------------
    def manifest_rows(self) -> list[tuple]:
        return [(e.segment, self.k, e.family, e.scores.get(R.FOREST), e.scores.get(R.BOOSTED), e.train_rows, e.test_rows,
                 e.scores[e.family], json.dumps(e.tuning), json.dumps(e.scores)) for _, e in sorted(self.segments.items())]

    def manifest(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.manifest_rows(), MANIFEST_SCHEMA)

    def save(self, spark: SparkSession, place: str) -> str:
        """Save the model as the new current version at ``place``; returns its folder.

        Saving again to the same place supersedes the earlier model for every
        reader; earlier versions are left on disk, never deleted.
        """
        root = new_version(place)
        self.features.write().save(f"{root}/features")
        self.segmenter.write().save(f"{root}/segmenter")
        for seg, e in self.segments.items():
            for name, fitted in e.models.items():
                fitted.write().save(f"{root}/segments/{seg}/{name}")
        self.manifest(spark).coalesce(1).write.parquet(f"{root}/manifest")
        spark.createDataFrame(self.k_scores, K_SCHEMA) \
            .coalesce(1).write.parquet(f"{root}/k_selection")
        spark.createDataFrame(self.grid_scores, GRID_SCHEMA).coalesce(1).write.parquet(f"{root}/tuning")
        spark.createDataFrame([(json.dumps(asdict(self.spec)),)], "spec string") \
            .coalesce(1).write.json(f"{root}/spec")
        return root

    @classmethod
    def load(cls, spark: SparkSession, place: str) -> "SegmentedModel":
        """Load the current model saved at ``place``; only the manifest's segments are read."""
        root = latest_version(spark, place, marker=SAVED_MARKER)
        if root is None:
            raise ValueError(f"no complete model saved at {place}")
        spec_row = spark.read.json(f"{root}/spec").collect()[0]
        spec = _spec_from_json(spec_row["spec"])
        features = PipelineModel.load(f"{root}/features")
        segmenter = KMeansModel.load(f"{root}/segmenter")
        segments = {}
        for r in spark.read.parquet(f"{root}/manifest").collect():
            seg, scores = r["segment"], json.loads(r["scores"])
            # Every saved model names its own class.
            models = {name: DefaultParamsReader.loadParamsInstance(f"{root}/segments/{seg}/{name}", spark) for name in scores}
            segments[seg] = SegmentEntry(seg, models, scores, r["train_rows"], r["test_rows"], json.loads(r["tuning"] or "{}"))
        k_scores = [(r["k"], r["silhouette"], r["chosen"])
                    for r in spark.read.parquet(f"{root}/k_selection").collect()]
        grid = [tuple(r) for r in spark.read.parquet(f"{root}/tuning").collect()]
        missing = set(range(len(segmenter.clusterCenters()))) - set(segments)
        if missing:
            raise ValueError(f"model at {root} has no manifest entry for segment(s) {sorted(missing)}")
        return cls(features, segmenter, segments, k_scores, spec, grid)


# A model version is complete once its spec, written last, is committed.
SAVED_MARKER = "spec/_SUCCESS"
MANIFEST_SCHEMA = ("segment int, k int, family string, forest_r2 double, boosted_r2 double, "
                   "train_rows bigint, test_rows bigint, score double, tuning string, scores string")
K_SCHEMA = "k int, silhouette double, chosen boolean"
GRID_SCHEMA = "segment int, family string, p1 int, p2 int, cv_r2 double, chosen boolean"


def _spec_from_json(text: str) -> RecordSpec:
    raw = json.loads(text)
    fields = {}
    for k, v in raw.items():
        if isinstance(v, list):
            v = tuple(tuple(x) if isinstance(x, list) else x for x in v)
        fields[k] = v
    return RecordSpec(**fields)


# -- training ------------------------------------------------------------------

def prepare_split(labelled: DataFrame, spec: RecordSpec = RETAIL, split_seed: int = 100,
                  with_folds: bool = False) -> tuple[DataFrame, DataFrame]:
    """Labelled rows split by key hash and cleaned: (training rows, test rows)."""
    rows = labelled.where(F.col(spec.label).isNotNull()).withColumn(
        "is_test", test_flag(F.col(spec.key), split_seed))
    keep = [spec.key, "is_test"] + (["fold"] if with_folds else [])
    if with_folds:
        rows = rows.withColumn("fold", fold_of(F.col(spec.key), 3, split_seed))
    cleaned = clean_records(rows, spec, keep=tuple(keep))
    return cleaned.where(~F.col("is_test")).drop("is_test"), cleaned.where(F.col("is_test")).drop("is_test")


def default_candidates(label: str, seed: int = 1, tuning: dict | None = None) -> dict[str, Estimator]:
    """A random forest and boosted trees, with tuned settings where there are any."""
    trees, tree_depth = (tuning or {}).get(R.FOREST, (20, 5))
    depth, rounds = (tuning or {}).get(R.BOOSTED, (6, 100))
    return {R.FOREST: R.forest(label, seed, trees, tree_depth), R.BOOSTED: R.boosted(label, seed, depth, rounds)}


def _fit_segment(seg: int, train: DataFrame, test: DataFrame, label: str, seed: int,
                 grid: list[tuple], candidates: dict[str, Estimator | Model] | None) -> SegmentEntry:
    tr = train.where(F.col(SG.SEGMENT) == seg).drop(SG.SEGMENT)
    te = test.where(F.col(SG.SEGMENT) == seg).drop(SG.SEGMENT)
    tuning = {g[1]: [g[2], g[3]] for g in grid if g[0] == seg and g[5]}
    candidates = candidates or default_candidates(label, seed, tuning)
    with ThreadPoolExecutor(len(candidates)) as pool:
        jobs = {name: pool.submit(R.fit_candidate, estimator, tr, label) for name, estimator in candidates.items()}
        models = {name: job.result() for name, job in jobs.items()}
    scores = {name: R.r2_of(R.with_prediction(model, te, R.PREDICTION), label) for name, model in models.items()}
    return SegmentEntry(seg, models, scores, tuning=tuning)


@dataclass
class Groundwork:
    """What all candidates of a model share: feature stages and segmenter, fitted on the training rows."""

    features: PipelineModel
    segmenter: KMeansModel
    k_scores: list[tuple[int, float | None, bool]]

    def save(self, spark: SparkSession, path: str) -> None:
        self.features.write().save(f"{path}/features")
        self.segmenter.write().save(f"{path}/segmenter")
        spark.createDataFrame(self.k_scores, K_SCHEMA).coalesce(1).write.parquet(f"{path}/k_selection")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Groundwork:
        scores = [tuple(r) for r in spark.read.parquet(f"{path}/k_selection").collect()]
        return cls(PipelineModel.load(f"{path}/features"), KMeansModel.load(f"{path}/segmenter"), scores)


def lay_groundwork(labelled: DataFrame, spec: RecordSpec = RETAIL, ks: tuple[int, ...] = (2, 3, 4), seed: int = 1,
                   split_seed: int = 100) -> Groundwork:
    """Fit the feature stages and the best segmenter on the training rows of ``labelled``."""
    train_rows, _ = prepare_split(labelled, spec, split_seed)
    features = FE.fit_features(train_rows, spec)
    vectors = durable(features.transform(train_rows).select(spec.key, FE.FEATURES))
    try:
        choices = SG.select_k(vectors, ks, seed)
    finally:
        vectors.unpersist()
    chosen = next(c for c in choices if c.chosen)
    return Groundwork(features, chosen.model, [(c.k, c.silhouette, c.chosen) for c in choices])


def search_grid(labelled: DataFrame, family: str, ground: Groundwork, spec: RecordSpec = RETAIL, seed: int = 1,
                split_seed: int = 100) -> tuple[list[tuple], dict[int, Model]]:
    """Cross-validate one family's grid in each segment, and refit the best setting on all its training rows.

    Returns the scores as rows of ``GRID_SCHEMA``, and each segment's model.
    """
    train_rows, _ = prepare_split(labelled, spec, split_seed, with_folds=True)
    segmented = SG.assign(ground.segmenter, ground.features.transform(train_rows))
    train_s = durable(segmented.select(spec.key, spec.label, FE.FEATURES, "fold", SG.SEGMENT))
    search = R.tune_forest if family == R.FOREST else R.tune_boosted

    def best_of(seg: int) -> tuple[list[tuple], Model]:
        part = train_s.where(F.col(SG.SEGMENT) == seg).drop(SG.SEGMENT)
        results = search(part, spec.label, seed)
        chosen = next(g.params for g in results if g.chosen)
        model = default_candidates(spec.label, seed, {family: chosen})[family].fit(part)
        return [(seg, family, *g.params, g.cv_r2, g.chosen) for g in results], model

    k = len(ground.segmenter.clusterCenters())
    try:
        with ThreadPoolExecutor(k) as pool:
            found = list(pool.map(best_of, range(k)))
    finally:
        train_s.unpersist()
    return [row for rows, _ in found for row in rows], {seg: model for seg, (_, model) in enumerate(found)}


def train_segmented(labelled: DataFrame, spec: RecordSpec = RETAIL, ks: tuple[int, ...] = (2, 3, 4),
                    seed: int = 1, split_seed: int = 100, candidates: dict[str, Estimator] | None = None,
                    ground: Groundwork | None = None, grid: list[tuple] = (), fitted: dict[int, dict[str, Model]] | None = None) -> SegmentedModel:
    """Fit the whole model on labelled rows (label never imputed).

    Features are fitted on training rows only; k is chosen by silhouette on
    the training vectors; each segment fits all candidates (in parallel
    threads, each a distributed MLlib fit) and keeps the champion by test R².
    ``candidates`` are named regressors of any kind, the preferred one first;
    by default :func:`default_candidates`. After a search, ``ground``, ``grid``
    and ``fitted`` are what it was based on, its scores, and its models by
    segment and family, which are not fitted again.
    """
    ground = ground or lay_groundwork(labelled, spec, ks, seed, split_seed)
    # Every fit below passes over these rows many times: write them once.
    train_s, test_s = (durable(SG.assign(ground.segmenter, ground.features.transform(rows)).select(spec.key, spec.label, FE.FEATURES, SG.SEGMENT))
                       for rows in prepare_split(labelled, spec, split_seed))
    try:
        counts = _segment_counts(train_s, test_s)
        k = len(ground.segmenter.clusterCenters())
        with ThreadPoolExecutor(k) as pool:
            jobs = {seg: pool.submit(_fit_segment, seg, train_s, test_s, spec.label, seed, grid, (fitted or {}).get(seg, candidates))
                    for seg in range(k)}
            segments = {seg: job.result() for seg, job in jobs.items()}
        for seg, e in segments.items():
            e.train_rows, e.test_rows = counts.get(seg, (0, 0))
    finally:
        train_s.unpersist()
        test_s.unpersist()
    return SegmentedModel(ground.features, ground.segmenter, segments, ground.k_scores, spec, list(grid))


def train_and_score(table: DataFrame, spec: RecordSpec, place: str, **settings) -> DataFrame:
    """Train on any labelled table described by ``spec``, save the model at ``place``, load it and score every row.

    ``settings`` are those of :func:`train_segmented`.

    Returns the columns that ``spec`` names as key, item and outlet, the
    segment, and the prediction under the label's name.
    """
    spark = table.sparkSession
    train_segmented(table, spec, **settings).save(spark, place)
    keep = (spec.key, spec.item_id, spec.outlet_id)
    return SegmentedModel.load(spark, place).score(table, keep).select(*keep, SG.SEGMENT, spec.label)


def _segment_counts(train_s: DataFrame, test_s: DataFrame) -> dict[int, tuple[int, int]]:
    both = (train_s.select(SG.SEGMENT, F.lit(1).alias("tr"), F.lit(0).alias("te"))
            .unionByName(test_s.select(SG.SEGMENT, F.lit(0).alias("tr"), F.lit(1).alias("te"))))
    rows = both.groupBy(SG.SEGMENT).agg(F.sum("tr").alias("tr"), F.sum("te").alias("te")).collect()
    return {r[SG.SEGMENT]: (int(r["tr"]), int(r["te"])) for r in rows}


# -- model store -----------------------------------------------------------------

def data_fingerprint(spark: SparkSession, path: str) -> str:
    """Identify a dataset by its path and by the name, size and modification time of every file in it."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    listing, files = fs.listFiles(root, True), []
    while listing.hasNext():
        file = listing.next()
        files.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return hashlib.sha1(repr((fs.makeQualified(root).toString(), sorted(files))).encode()).hexdigest()[:16]


def candidates_fingerprint(candidates: dict[str, Estimator]) -> str:
    """Identify named regressors by their classes and settings."""
    settings = [(name, type(est).__name__, sorted((p.name, str(v)) for p, v in est.extractParamMap().items()))
                for name, est in candidates.items()]
    return hashlib.sha1(repr(settings).encode()).hexdigest()[:16]


def settings_fingerprint(spec: RecordSpec) -> str:
    """Identify what a model is trained by: the record spec and the settings of both default candidates."""
    settings = candidates_fingerprint(default_candidates(spec.label))
    return hashlib.sha1(repr((spec, settings, R.FOREST_GRID, R.BOOSTED_GRID)).encode()).hexdigest()[:16]


def model_root(spark: SparkSession, history_path: str, variant: str, spec: RecordSpec = RETAIL) -> str:
    """Where the model of one input, variant, spec and settings is saved, under the shared folder."""
    return area(spark, "models", variant, settings_fingerprint(spec), data_fingerprint(spark, history_path))


def is_saved(spark: SparkSession, place: str) -> bool:
    """Whether a complete model is saved at ``place`` (a version whose spec, written last, is committed)."""
    return latest_version(spark, place, marker=SAVED_MARKER) is not None
