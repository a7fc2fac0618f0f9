"""CSV field splitting and strict number parsing."""

from pyspark.sql import functions as F

from shelfcast.functions import text as TX


def test_split_outside_quotes_and_open_quotes(spark):
    lines = ['a,b,c', '"x, y",z', '', 'a,"b""c",d', 'open,"quote', 'trail,\r']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    out = df.select(TX.csv_fields(TX.strip_one_cr(F.col("line"))).alias("f"),
                    TX.has_open_quote(F.col("line")).alias("o")).collect()
    assert out[0]["f"] == ["a", "b", "c"]
    assert out[1]["f"] == ["x, y", "z"]
    assert out[2]["f"] == [""]
    assert out[3]["f"] == ["a", "bc", "d"]
    assert out[4]["o"] is True and out[0]["o"] is False
    assert out[5]["f"] == ["trail", ""]


def test_strict_numbers(spark):
    texts = ["1.5", " 2 ", "1.5d", "0x10", "abc", "", "1e3", "-.5", "NaN", "inf", "-Infinity",
             "1,5", "1999.0", "1999", "+7", None, " 12 "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = df.select(TX.parse_double(F.col("t")).alias("d"), TX.parse_int(F.col("t")).alias("i")).collect()
    d = [r["d"] for r in out]
    i = [r["i"] for r in out]
    assert d[0] == 1.5 and d[1] == 2.0 and d[2] is None and d[3] is None and d[4] is None and d[5] is None
    assert d[6] == 1000.0 and d[7] == -0.5 and d[8] != d[8] and d[9] == float("inf")
    assert d[10] == float("-inf") and d[11] is None and d[12] == 1999.0 and d[16] == 12.0
    assert i[12] is None and i[13] == 1999 and i[14] == 7 and i[15] is None and i[1] == 2


def test_one_trailing_carriage_return_is_removed(spark):
    df = spark.createDataFrame([("a\r",), ("a\r\r",), ("a\rb",), ("a",)], "line string")
    got = [r[0] for r in df.select(TX.strip_one_cr(F.col("line"))).collect()]
    assert got == ["a", "a\r", "a\rb", "a"]


def test_unclosed_quote_runs_to_the_end_of_the_line(spark):
    df = spark.createDataFrame([('a,"b,c',), ('"x",y,"z,w"',)], "line string")
    got = [r[0] for r in df.select(TX.csv_fields(F.col("line"))).collect()]
    assert got == [["a", "b,c"], ["x", "y", "z,w"]]
