"""Physical plans: pruned scans, pushed filters, and no join or Python in batch scoring."""

import contextlib
import io

from shelfcast.plans import history, ingest, modeling


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_projection_reads_only_its_columns(spark, sf01):
    text = plan(history.sentinel_to_null(spark, sf01))
    assert "ReadSchema: struct<record_id:bigint,Item_Visibility:double>" in text


def test_cleaning_never_reads_the_dropped_category(spark, sf01):
    text = plan(history.clean_records(spark, sf01))
    assert "Item_Type" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_header_filter_reaches_the_scan(spark, sf01):
    text = plan(ingest.column_count_check(spark, sf01))
    assert "EqualTo(line_no,1)" in text


def test_batch_scoring_has_no_join_and_no_python(spark, sf001):
    text = plan(modeling.score_batch(spark, sf001))
    assert "Join" not in text
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text
