"""Replayed lines: one message per line, stripped exactly as Python strips text."""

import pytest

from shelfcast.plans import ingest
from shelfcast.sources.tables import batch_lines


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_line_once_and_stripped(spark, data_root, scale):
    sf = f"{data_root}/{scale}"
    out = ingest.publish_lines(spark, sf)
    lines = {(r["file_id"], r["line_no"]): r["line"] for r in batch_lines(spark, sf).collect()}
    got = {(r["file_id"], r["line_no"]): bytes(r["payload"]).decode("utf-8") for r in out.collect()}
    assert out.count() == len(lines) == len(got)
    assert all(got[k] == v.strip() for k, v in lines.items())


def test_made_up_whitespace_is_stripped(spark):
    # Made-up lines with unusual white space around the text.
    raw = ["\t a,b \r", " x ", "\x1cy\x1f", "", "  "]
    df = spark.createDataFrame([(1, i + 1, x) for i, x in enumerate(raw)], "file_id long, line_no int, line string")
    got = [bytes(r["payload"]).decode() for r in ingest.stripped_messages(df).orderBy("line_no").collect()]
    assert got == [x.strip() for x in raw]
