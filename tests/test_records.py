"""Positional zip, split reproducibility and profiles against brute force."""

from pyspark.sql import functions as F

from shelfcast.operators import profiling, records


def test_positional_zip_matches_brute_force_with_copies(spark):
    left = [(k, float(k)) for k in [5, 3, 3, 9, 1, 7, 7, 7, 2]]
    right = [(r, f"id{r}") for r in [40, 10, 30, 20]]
    l_df = spark.createDataFrame(left, "record_id long, v double").repartition(3)
    r_df = spark.createDataFrame(right, "request_id long, item string").repartition(2)
    got = sorted(tuple(r) for r in records.positional_zip(l_df, ["record_id"], r_df, ["request_id"])
                 .select("pos", "record_id", "v", "request_id", "item").collect())
    ls, rs = sorted(left), sorted(right)
    expected = [(i + 1, *ls[i], *rs[i]) for i in range(min(len(ls), len(rs)))]
    assert got == expected


def test_split_is_a_function_of_the_key(spark):
    df = spark.range(0, 20000).withColumnRenamed("id", "record_id")
    a = records.train_test_split(df).collect()
    b = records.train_test_split(df.repartition(7).orderBy(F.rand(3))).collect()
    assert sorted(tuple(r) for r in a) == sorted(tuple(r) for r in b)
    share = sum(r["is_test"] for r in a) / len(a)
    assert abs(share - 0.2) < 4 * (0.2 * 0.8 / len(a)) ** 0.5


def test_duplicate_records_identity_with_null_and_nan(spark):
    rows = [(1, "a", float("nan"), None), (1, "a", float("nan"), None),
            (2, "b", 1.0, "x"), (2, "b", 1.0, "y"), (3, "c", 0.0, None)]
    df = spark.createDataFrame(rows, "record_id long, s string, d double, t string")
    got = {r["record_id"]: (r["copies"], r["identical"]) for r in profiling.duplicate_records(df, "record_id").collect()}
    assert got == {1: (2, True), 2: (2, False)}


def test_quality_profile_counts(spark):
    rows = [(1, " a", float("nan"), 0), (2, "", 0.0, None), (3, "b", None, 5), (4, "b", 2.0, 0)]
    df = spark.createDataFrame(rows, "k long, s string, d double, i int")
    got = {r["column_name"]: tuple(r)[1:] for r in profiling.quality_profile(df).collect()}
    assert got["s"] == (4, 0, 0, 0, 2, 3)
    assert got["d"] == (4, 1, 1, 1, 0, 3)
    assert got["i"] == (4, 1, 0, 2, 0, 2)


def test_late_messages_match_brute_force(spark):
    from datetime import datetime, timedelta

    from shelfcast.plans.feed import late_messages

    base = datetime(2024, 1, 1)
    seconds = {0: [0, 10, 5, 20, 20, 15, 30, 1], 1: [3, 2, 1, 50]}
    rows = [(p, off, base + timedelta(seconds=s)) for p, ts in seconds.items() for off, s in enumerate(ts)]
    df = spark.createDataFrame(rows, "topic_partition int, partition_offset long, published_at timestamp")
    got = {r["topic_partition"]: (r["messages"], r["late_messages"], r["max_lag_seconds"])
           for r in late_messages(df, block_size=3).collect()}
    want = {}
    for p, ts in seconds.items():
        lags = [max(ts[:i]) - t for i, t in enumerate(ts) if i and t < max(ts[:i])]
        want[p] = (len(ts), len(lags), float(max(lags)) if lags else None)
    assert got == want
