"""Staging replacement laws and exact CSV round trips."""

import math
import os
from collections import Counter

import pytest
from pyspark.sql import types as T

from shelfcast.plans import ingest
from shelfcast.plans.segmented import data_fingerprint
from shelfcast.sources.staging import DocumentStore, StagingTable, read_csv, write_csv

SCHEMA = T.StructType([T.StructField("file_id", T.LongType()), T.StructField("name", T.StringType()),
                       T.StructField("x", T.DoubleType())])


def test_staging_replace_laws(spark, tmp_path):
    table = StagingTable(spark, str(tmp_path / "staging"), SCHEMA)
    assert table.read().count() == 0
    first = spark.createDataFrame([(1, "a", 1.0), (1, "a", 1.0)], SCHEMA)
    table.replace(first)
    table.replace(first)
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "a", 1.0), (1, "a", 1.0)]
    table.replace(spark.createDataFrame([(2, "b", 2.0)], SCHEMA))
    assert [tuple(r) for r in table.read().collect()] == [(2, "b", 2.0)]
    table.replace(spark.createDataFrame([], SCHEMA))
    assert table.read().count() == 0


def test_csv_round_trip_keeps_values_exactly(spark, tmp_path):
    # Made-up values that stress quoting, blanks, Unicode, NULL versus empty text and doubles.
    rows = [(1, ' lead and trail ', 9.3), (2, 'comma, inside', 0.1 + 0.2), (3, 'quote " inside', float("nan")),
            (4, '', None), (5, None, -0.0), (6, 'Pâtisserie ✓', 1e-7), (7, '"', 123456789.123)]
    df = spark.createDataFrame(rows, SCHEMA)
    write_csv(df, str(tmp_path / "out"))
    back = sorted(read_csv(spark, str(tmp_path / "out"), SCHEMA).collect(), key=lambda r: r["file_id"])
    for (fid, name, x), r in zip(rows, back):
        assert r["file_id"] == fid and r["name"] == name
        assert (math.isnan(x) and math.isnan(r["x"])) if isinstance(x, float) and math.isnan(x) else r["x"] == x


def test_a_new_output_supersedes_the_previous_one(spark, tmp_path):
    place = str(tmp_path / "out")
    write_csv(spark.createDataFrame([(1, "a", 1.0)], SCHEMA), place)
    write_csv(spark.createDataFrame([(2, "b", 2.0)], SCHEMA), place)
    assert [tuple(r) for r in read_csv(spark, place, SCHEMA).collect()] == [(2, "b", 2.0)]
    plain = spark.read.option("header", "true").option("recursiveFileLookup", "true").csv(place)  # as any other tool reads it
    assert [r.name for r in plain.collect()] == ["b"]


def test_empty_csv_output_is_header_only(spark, tmp_path):
    path = str(tmp_path / "empty")
    write_csv(spark.createDataFrame([], SCHEMA), path)
    text = "".join(p.read_text() for p in (tmp_path / "empty").rglob("part-*"))
    assert text == "file_id,name,x\n"
    assert read_csv(spark, path, SCHEMA).count() == 0


@pytest.mark.parametrize("source", ["json", "orc", "parquet"])
def test_document_store_replaces_a_collection_and_keeps_every_value(spark, tmp_path, source):
    store = DocumentStore(source, {"path": str(tmp_path), "compression": "gzip" if source == "json" else "zlib" if source == "orc" else "snappy"})
    # Made-up values that stress text and doubles.
    rows = [(1, " Pâtisserie \r\n\t\"x\" ", math.inf), (1, "", -math.inf), (1, "", -math.inf), (2, None, None), (None, "\u2028", 1e-300)]
    for content in ([(9, "old", 0.0)], rows, rows):
        store.replace(spark.createDataFrame(content, SCHEMA), "items")
    assert Counter(map(tuple, store.read(spark, "items", SCHEMA).collect())) == Counter(rows)
    store.replace(spark.createDataFrame([], SCHEMA), "items")
    assert store.read(spark, "items", SCHEMA).count() == 0


def test_staged_rows_come_back_from_the_document_store(spark, sf001):
    staged = ingest.staging_overwrite(spark, sf001)
    stored = ingest.staging_document_store(spark, sf001)
    assert stored.dtypes == staged.dtypes and staged.count() == stored.count() > 0
    assert staged.exceptAll(stored).count() == 0


def test_a_file_rewritten_in_place_changes_the_key_of_its_data(spark, tmp_path):
    part = tmp_path / "part-0"
    part.write_text("aaa")
    before, folder = data_fingerprint(spark, str(tmp_path)), tmp_path.stat()
    part.write_text("bbb")
    os.utime(part, (1e9, 1e9))
    os.utime(tmp_path, ns=(folder.st_atime_ns, folder.st_mtime_ns))
    assert data_fingerprint(spark, str(tmp_path)) != before
