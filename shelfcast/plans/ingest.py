"""Jobs over incoming CSV batches: checks, verdicts, staging, quarantine, export.

The jobs read the file listing and the files' lines as tables. When the
files sit in directories instead, :func:`shelfcast.sources.batch_dirs.read_batch_folders`
produces the same two tables and :func:`ingest` runs unchanged on them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.functions.cleaning import clean_records
from shelfcast.operators import features as FE
from shelfcast.operators import validation as V
from shelfcast.plans.modeling import trained_model
from shelfcast.plans.segmented import SegmentedModel, data_fingerprint
from shelfcast.session import area, run_stamp
from shelfcast.sources.contract import FileContract, contract_columns, load_contract
from shelfcast.sources.staging import DocumentStore, StagingTable, new_version, read_csv, write_csv
from shelfcast.sources.tables import batch_files, batch_lines, file_contract, table_path
from shelfcast.spec import RETAIL

S = RETAIL
PREDICTION_COLUMNS = [S.item_id, S.outlet_id, S.label]


def staged_schema(contract: FileContract) -> T.StructType:
    """Schema of staged rows: file id, line number and the contract's typed columns."""
    types = {"string": T.StringType(), "double": T.DoubleType(), "int": T.IntegerType()}
    return T.StructType([T.StructField("file_id", T.LongType()), T.StructField("line_no", T.IntegerType())]
                        + [T.StructField(n, types[t]) for n, t in contract.columns])


@dataclass
class BatchInput:
    manifest: DataFrame  # file_id, batch_id, file_name, size_bytes
    lines: DataFrame     # file_id, line_no, line
    contract: FileContract

    def only(self, batch_id: int | None) -> "BatchInput":
        """Restrict to one upload batch (None keeps every batch)."""
        if batch_id is None:
            return self
        manifest = self.manifest.where(F.col("batch_id") == batch_id)
        lines = self.lines.join(manifest.select("file_id"), "file_id", "left_semi")
        return BatchInput(manifest, lines, self.contract)


def batch_input(spark: SparkSession, data_dir: str) -> BatchInput:
    """The file listing, the files' lines and the contract, read from a data folder."""
    return BatchInput(batch_files(spark, data_dir), batch_lines(spark, data_dir),
                      load_contract(file_contract(spark, data_dir)))


@dataclass
class IngestResult:
    verdicts: DataFrame
    staged: DataFrame
    rejected_files: list[str]
    quarantine_path: str | None
    export_path: str


@dataclass
class IngestPlaces:
    staging: str
    quarantine: str
    export: str
    verdict_log: str

    @classmethod
    def under(cls, root: str) -> "IngestPlaces":
        return cls(f"{root}/staging", f"{root}/quarantine", f"{root}/export", f"{root}/verdict_log")


def ingest_places(spark: SparkSession, data_dir: str) -> IngestPlaces:
    """Staging, quarantine, export and verdict-log folders for one input, under the shared folder."""
    return IngestPlaces.under(area(spark, "ingest", data_fingerprint(spark, table_path(data_dir, "batch_lines"))))


def log_verdicts(verdicts: DataFrame, path: str, run_id: str) -> None:
    """Append each verdict with its file name and reason to the verdict log."""
    verdicts.withColumn("run_id", F.lit(run_id)).write.mode("append").partitionBy("run_id").parquet(path)


def ingest(inp: BatchInput, places: IngestPlaces, run_id: str | None = None) -> IngestResult:
    """Validate every file, stage accepted rows, quarantine rejected files, export.

    Verdicts are one row per file and are persisted so the checks run once.
    """
    run_id = run_id or run_stamp()
    spark = inp.manifest.sparkSession
    verdicts = V.file_verdicts(inp.manifest, inp.lines, inp.contract).persist(StorageLevel.MEMORY_AND_DISK)
    log_verdicts(verdicts, places.verdict_log, run_id)
    rows = V.accepted_rows(inp.manifest, inp.lines, verdicts, inp.contract)
    staging = StagingTable(spark, places.staging, staged_schema(inp.contract))
    staging.replace(rows)
    quarantine_path, rejected = write_quarantine(inp.lines, verdicts, places.quarantine, run_id)
    staged = staging.read()
    write_csv(staged.select(*inp.contract.names), places.export)
    return IngestResult(verdicts, staged, rejected, quarantine_path, places.export)


def write_quarantine(lines: DataFrame, verdicts: DataFrame, root: str, run_id: str) -> tuple[str | None, list[str]]:
    """Write rejected files' lines under the run's partition; nothing when none is rejected.

    Returns the written place and the rejected file names (one per rejected
    file, bounded by the number of files in the batch).
    """
    rejected = [r["file_name"] for r in verdicts.where(F.col("status") == V.REJECTED)
                .select("file_name").collect()]
    if not rejected:
        return None, []
    # Each run writes its own partition folder once; a run name used before is an
    # error rather than a second copy of its rows.
    place = f"{root}/run_id={run_id}"
    V.quarantine_rows(lines, verdicts, run_id).drop("run_id").write.mode("errorifexists").parquet(place)
    return place, rejected


# -- jobs over the batch tables -------------------------------------------------------

def contract_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contract as a typed column list with the file-name rule."""
    return contract_columns(file_contract(spark, data_dir))


def file_name_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each file's whole name follows the contract's name rule."""
    inp = batch_input(spark, data_dir)
    return V.file_name_check(inp.manifest, inp.contract)


def column_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field count of each non-empty file's header against the contract's column count."""
    inp = batch_input(spark, data_dir)
    return V.column_count_check(inp.lines, inp.contract)


def all_null_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header columns with no value in any data row, per file with the contract's width."""
    inp = batch_input(spark, data_dir)
    return V.all_null_column_check(inp.lines, inp.contract)


def load_failure_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines per file with more fields than the header or an open quote."""
    inp = batch_input(spark, data_dir)
    return V.load_failure_check(inp.lines)


def file_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every file's verdict, also appended to the verdict log."""
    inp = batch_input(spark, data_dir)
    verdicts = V.file_verdicts(inp.manifest, inp.lines, inp.contract).persist(StorageLevel.MEMORY_AND_DISK)
    log_verdicts(verdicts, ingest_places(spark, data_dir).verdict_log, run_stamp())
    return verdicts


def batch_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, lines and data rows per upload batch and outcome."""
    inp = batch_input(spark, data_dir)
    verdicts = V.file_verdicts(inp.manifest, inp.lines, inp.contract)
    return V.batch_summary(inp.manifest, inp.lines, verdicts).select(
        "batch_id", "reason", "files", "lines", "data_rows")


def file_batch_scan(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """Each file of the listing with its size, line count and header."""
    inp = batch_input(spark, data_dir).only(batch_id)
    return V.file_scan(inp.manifest, inp.lines)


def union_files_by_name(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """Data rows of every loadable file as contract-column text, matched by header name."""
    inp = batch_input(spark, data_dir).only(batch_id)
    return V.union_files_by_name(inp.manifest, inp.lines, inp.contract)


def quarantine_sink(spark: SparkSession, data_dir: str, batch_id: int | None = None,
                    run_id: str | None = None) -> DataFrame:
    """Lines of rejected files under the run's stamp, read back from the quarantine."""
    inp = batch_input(spark, data_dir).only(batch_id)
    run_id = run_id or run_stamp()
    verdicts = V.file_verdicts(inp.manifest, inp.lines, inp.contract).persist(StorageLevel.MEMORY_AND_DISK)
    path, _ = write_quarantine(inp.lines, verdicts, ingest_places(spark, data_dir).quarantine, run_id)
    if path is None:
        return V.quarantine_rows(inp.lines, verdicts, run_id).limit(0)
    return (spark.read.parquet(path).withColumn("run_id", F.lit(run_id))
            .select("run_id", "file_id", "file_name", "line_no", "line", "reason"))


def validated_ingest(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """The whole gate over the batch tables; returns the staged rows."""
    inp = batch_input(spark, data_dir).only(batch_id)
    return ingest(inp, ingest_places(spark, data_dir)).staged


def staging_overwrite(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """Replace the staging table with the accepted rows and read it back."""
    inp = batch_input(spark, data_dir).only(batch_id)
    verdicts = V.file_verdicts(inp.manifest, inp.lines, inp.contract)
    staging = StagingTable(spark, ingest_places(spark, data_dir).staging, staged_schema(inp.contract))
    staging.replace(V.accepted_rows(inp.manifest, inp.lines, verdicts, inp.contract))
    return staging.read()


def staging_document_store(spark: SparkSession, data_dir: str, batch_id: int | None = None, store: DocumentStore | None = None,
                           collection: str = "staged_records") -> DataFrame:
    """Replace a collection of an outside store with the accepted rows and read it back.

    The default store is a folder of JSON documents beside the staging table.
    """
    inp = batch_input(spark, data_dir).only(batch_id)
    store = store or DocumentStore("json", {"path": f"{ingest_places(spark, data_dir).staging}_documents"})
    verdicts = V.file_verdicts(inp.manifest, inp.lines, inp.contract)
    schema = staged_schema(inp.contract)
    store.replace(V.accepted_rows(inp.manifest, inp.lines, verdicts, inp.contract).select(*schema.names), collection)
    return store.read(spark, collection, schema)


def staging_export_csv(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """Stage, export the staged rows as a headed CSV, and read the CSV back."""
    inp = batch_input(spark, data_dir).only(batch_id)
    places = ingest_places(spark, data_dir)
    result = ingest(inp, places)
    schema = T.StructType(staged_schema(inp.contract).fields[2:])
    return read_csv(spark, result.export_path, schema)


def stripped_messages(lines: DataFrame) -> DataFrame:
    """Each line as one keyless message: the line without surrounding white space, UTF-8 encoded."""
    edge = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"
    return lines.select("file_id", "line_no",
                        F.encode(F.regexp_replace(F.col("line"), edge, ""), "UTF-8").alias("payload"),
                        F.lit(None).cast("binary").alias("key"))


def publish(messages: DataFrame, place: str | None = None, kafka: dict | None = None) -> None:
    """Write messages in line order per file: to a Kafka topic, or to a Parquet feed folder.

    Tasks take ranges of files and lines, sorted, so a file's messages keep
    their order and a long file is spread over several tasks.
    """
    ordered = messages.repartitionByRange("file_id", "line_no").sortWithinPartitions("file_id", "line_no")
    if kafka:
        ordered.select(F.col("key"), F.col("payload").alias("value")).write.format("kafka") \
            .options(**kafka).save()
    else:
        ordered.write.mode("errorifexists").parquet(place)


def publish_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every file, stripped, replayed as one keyless message each."""
    place = area(spark, "feed_out", run_stamp())
    publish(stripped_messages(batch_lines(spark, data_dir)), place)
    return spark.read.parquet(place).select("file_id", "line_no", "payload")


# -- scoring staged batches -----------------------------------------------------------

def score_staged(model: SegmentedModel, staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(scored rows, rejected rows with reasons) of staged batch rows."""
    keep = ("file_id", "line_no", S.item_id, S.outlet_id)
    scored = model.score(staged, keep=keep).select(*keep, S.label)
    rejects = model.rejects(staged, keep=keep)
    return scored, rejects


@dataclass
class ScoredFiles:
    scored: DataFrame       # one row per scored row
    rejects: DataFrame      # rows left out, with reason and failed_column
    predictions_path: str   # headed CSV of the predictions


def score_batch_files(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """Validate, stage and score upload batches end to end; returns the scored rows.

    :func:`score_ingested` also returns the rows left out.
    """
    inp = batch_input(spark, data_dir).only(batch_id)
    return score_ingested(spark, data_dir, inp, ingest_places(spark, data_dir)).scored


def score_ingested(spark: SparkSession, data_dir: str, inp: BatchInput, places: IngestPlaces) -> ScoredFiles:
    """Ingest a batch, score its staged rows once, and write predictions and rejects."""
    model = trained_model(spark, data_dir)
    kept = []
    for name, rows in zip(("scored", "rejects"), score_staged(model, ingest(inp, places).staged)):
        path = new_version(f"{places.export}_{name}")
        rows.write.parquet(path)
        kept.append(spark.read.parquet(path))
    write_csv(kept[0].select(*PREDICTION_COLUMNS), f"{places.export}_predictions")
    return ScoredFiles(*kept, f"{places.export}_predictions")


def prediction_csv_sink(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """Scored rows written as a headed prediction CSV, read back."""
    inp = batch_input(spark, data_dir).only(batch_id)
    places = ingest_places(spark, data_dir)
    path = score_ingested(spark, data_dir, inp, places).predictions_path
    schema = T.StructType([T.StructField(S.item_id, T.StringType()), T.StructField(S.outlet_id, T.StringType()),
                           T.StructField(S.label, T.DoubleType())])
    return read_csv(spark, path, schema)


def scoring_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: staged rows, scored rows and rows left out by reason."""
    inp = batch_input(spark, data_dir)
    model = trained_model(spark, data_dir)
    verdicts = V.file_verdicts(inp.manifest, inp.lines, inp.contract)
    staged = V.accepted_rows(inp.manifest, inp.lines, verdicts, inp.contract)
    return reconcile(model, staged, inp.manifest)


def reconcile(model: SegmentedModel, staged: DataFrame, manifest: DataFrame) -> DataFrame:
    """Staged, scored and left-out rows per batch, from the model's vocabulary alone."""
    cleaned = clean_records(staged, model.spec, keep=("file_id",))
    reason, _ = FE.first_category_failure(model.vocabulary(), model.spec)
    per_file = cleaned.select("file_id", reason.alias("reason")).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.count_if(F.col("reason").isNull()).alias("scored_rows"),
        F.count_if(F.col("reason") == "null category").alias("null_category_rows"),
        F.count_if(F.col("reason") == "unseen category").alias("unseen_category_rows"))
    return (per_file.join(manifest.select("file_id", "batch_id"), "file_id", "inner")
            .groupBy("batch_id").agg(*[F.sum(c).cast("long").alias(c) for c in (
                "staged_rows", "scored_rows", "null_category_rows", "unseen_category_rows")]))

