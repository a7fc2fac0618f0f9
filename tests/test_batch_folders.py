"""Batch folders read from disk."""

from pyspark.sql import functions as F

from shelfcast.sources.batch_dirs import read_batch_folders, read_csv_inferred
from shelfcast.sources.staging import write_csv


def test_lines_of_files_with_blanks_percent_signs_and_brackets_in_their_path(spark, tmp_path):
    folder = tmp_path / "new batch 100%"
    folder.mkdir()
    names = ["plain.csv", "with space.csv", "p%20q.csv", "50% a+b é.csv", "_hidden 5%.csv", ".p%20q.csv",
             "copy[1].csv", "a{b}*?.csv"]
    for name in names:
        (folder / name).write_text(f"{name}\nlast\n", encoding="utf-8")
    read = read_batch_folders(spark, [str(folder)])
    got = read.manifest.join(read.lines, "file_id").where(F.col("line_no") == 1).select("file_name", "line").collect()
    assert sorted(map(tuple, got)) == sorted((name, name) for name in names)
    assert read.lines.count() == 2 * len(names)


def test_inferred_csv_keeps_carriage_returns(spark, tmp_path):
    # Made-up values with a lone carriage return, as a damaged export might hold.
    rows = [(1, "a\rb", 1.5), (2, "c,\r", None), (3, None, float("inf"))]
    write_csv(spark.createDataFrame(rows, "id int, name string, x double").repartition(3), str(tmp_path / "out"))
    got = read_csv_inferred(spark, str(tmp_path / "out"))
    assert sorted(map(tuple, got.select("id", "name").collect())) == [r[:2] for r in rows]


def test_lines_are_not_dealt_out_by_file(spark, tmp_path):
    # Files of very unequal length, as uploads are, made up for the test.
    for i, n in enumerate((5000, 40, 3, 1)):
        (tmp_path / f"sales_{i}.csv").write_text("a,b\n" + "1,2\n" * n)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        lines = read_batch_folders(spark, [str(tmp_path)]).lines
        assert sorted(r["last"] for r in lines.groupBy("file_id").agg(F.max("line_no").alias("last")).collect()) == [2, 4, 41, 5001]
        assert "SortMergeJoin" not in lines._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
