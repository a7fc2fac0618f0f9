"""Laws of the ingest-and-score path on the smallest tables."""

from pyspark.sql import functions as F

from shelfcast.plans import ingest
from shelfcast.sources.tables import batch_files, batch_lines


def test_reconciliation_adds_up_and_matches_scored_rows(spark, sf001):
    rec = ingest.scoring_reconciliation(spark, sf001).collect()
    for r in rec:
        assert r["staged_rows"] == r["scored_rows"] + r["null_category_rows"] + r["unseen_category_rows"]
    scored = ingest.score_batch_files(spark, sf001)
    assert sum(r["scored_rows"] for r in rec) == scored.count()
    staged = ingest.validated_ingest(spark, sf001).count()
    assert sum(r["staged_rows"] for r in rec) == staged


def test_prediction_csv_equals_scored_rows(spark, sf001):
    cols = ["Item_Identifier", "Outlet_Identifier", "Item_Outlet_Sales"]
    scored = sorted(tuple(r) for r in ingest.score_batch_files(spark, sf001).select(*cols).collect())
    back = sorted(tuple(r) for r in ingest.prediction_csv_sink(spark, sf001).collect())
    assert scored == back


def test_quarantine_holds_every_line_of_rejected_files_once(spark, sf001):
    out = ingest.quarantine_sink(spark, sf001, run_id="run-test")
    verdicts = ingest.file_verdicts(spark, sf001)
    rejected = verdicts.where("status = 'rejected'").select("file_id")
    lines = batch_lines(spark, sf001).join(rejected, "file_id", "left_semi")
    empty_rejected = (rejected.join(batch_lines(spark, sf001).select("file_id").distinct(), "file_id", "left_anti")
                      .count())
    assert out.count() == lines.count() + empty_rejected
    assert out.select("file_id", "line_no").distinct().count() == out.count()
    accepted = verdicts.where("status = 'accepted'").select("file_id")
    assert out.join(accepted, "file_id", "left_semi").count() == 0
    assert {r["run_id"] for r in out.collect()} == {"run-test"}


def test_batch_summary_sums_to_the_listing(spark, sf001):
    summary = ingest.batch_run_summary(spark, sf001)
    per_batch = summary.groupBy("batch_id").agg(F.sum("files").alias("f"), F.sum("lines").alias("l"))
    files = batch_files(spark, sf001).groupBy("batch_id").agg(F.count(F.lit(1)).alias("f"))
    lines = (batch_lines(spark, sf001).join(batch_files(spark, sf001), "file_id")
             .groupBy("batch_id").agg(F.count(F.lit(1)).alias("l")))
    want = {r["batch_id"]: (r["f"], 0) for r in files.collect()}
    for r in lines.collect():
        want[r["batch_id"]] = (want[r["batch_id"]][0], r["l"])
    got = {r["batch_id"]: (r["f"], r["l"]) for r in per_batch.collect()}
    assert got == want
