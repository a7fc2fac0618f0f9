"""Input that once gave wrong results; all values are made up for these tests."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.functions.text import csv_fields
from shelfcast.operators import profiling, validation
from shelfcast.plans.segmented import settings_fingerprint
from shelfcast.sources.contract import name_pattern
from shelfcast.sources.staging import read_csv, write_csv
from shelfcast.spec import RETAIL


def test_fields_keep_control_characters(spark):
    line = 'a\x01b,"c,\x01m",'
    assert spark.createDataFrame([(line,)], "l string").select(csv_fields(F.col("l"))).first()[0] == ["a\x01b", "c,\x01m", ""]


def test_file_name_with_a_line_feed_is_refused(spark):
    names = [("Store_Sales_01012024_120000.csv",), ("Store_Sales_01012024_120000.csv\n",)]
    rule = F.col("n").rlike(name_pattern("Store_Sales", 8, 6))
    assert [r[0] for r in spark.createDataFrame(names, "n string").select(rule).collect()] == [True, False]


def test_empty_text_is_a_distinct_value(spark):
    rows = spark.createDataFrame([("",), ("a",), ("b",), (None,)], "c string")
    assert profiling.category_cardinality(rows, ["c"]).first()["approx_distinct"] == 3


def test_csv_keeps_a_carriage_return_in_a_value(spark, tmp_path):
    rows = spark.createDataFrame([("a\rb", "x"), ("c", "y")], "p string, q string")
    write_csv(rows, str(tmp_path / "out"))
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "out"), rows.schema).collect())) == [("a\rb", "x"), ("c", "y")]


def test_quarantine_holds_every_line_and_empty_files(spark):
    lines = spark.createDataFrame([(1, i, f"l{i}") for i in range(500)] + [(2, 1, "ok")], "file_id long, line_no int, line string")
    verdicts = spark.createDataFrame([(1, "a", "rejected", "name"), (2, "b", "accepted", None), (3, "c", "rejected", "empty")],
                                     "file_id long, file_name string, status string, reason string")
    got = validation.quarantine_rows(lines, verdicts, "run")
    assert {(r.file_id, r.line_no) for r in got.collect()} == {(1, i) for i in range(500)} | {(3, None)}


def test_a_changed_spec_names_another_model():
    from dataclasses import replace

    field = next(f for f in RETAIL.__dataclass_fields__ if isinstance(getattr(RETAIL, f), str))
    assert settings_fingerprint(RETAIL) != settings_fingerprint(replace(RETAIL, **{field: "other"}))
