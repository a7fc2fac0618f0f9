"""Batch jobs over the feed's message log: decoding, drift and unseen categories."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.cleaning import clean_records
from shelfcast.operators import feed as FD
from shelfcast.operators import features as FE
from shelfcast.plans.modeling import fitted_features, fitting_rows
from shelfcast.plans.segmented import data_fingerprint
from shelfcast.session import area
from shelfcast.sources.staging import new_version
from shelfcast.sources.tables import feed_messages, table_path
from shelfcast.spec import RETAIL

S = RETAIL


def stream_csv_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message decoded into the eleven typed record columns."""
    return FD.decode_feed(feed_messages(spark, data_dir), S)


def stream_header_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded messages without header and id-less lines."""
    return FD.feed_records(feed_messages(spark, data_dir), S)


def stream_decode_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Badly decoding messages counted per feed partition."""
    return FD.decode_rejects(feed_messages(spark, data_dir), S).select(
        "topic_partition", "messages", "header_lines", "no_id_lines", "short_lines", "long_lines",
        "bad_number_lines", "bad_utf8_lines")


def cleaned_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed records (headers and id-less lines dropped), cleaned like history rows."""
    return clean_records(FD.feed_records(feed_messages(spark, data_dir), S), S, keep=("message_id",))


def category_index_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows with every categorical mapped to its history vocabulary index."""
    indexer = fitted_features(spark, data_dir).stages[3]
    indexed = indexer.transform(cleaned_feed(spark, data_dir))
    return indexed.select("message_id", *[F.col(c + FE.IDX).alias(c) for c in S.categorical])


def feature_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature stages fitted on the history, saved, reloaded and applied to the feed."""
    root = area(spark, "feature_stages", data_fingerprint(spark, table_path(data_dir, "sales_history")))
    place = new_version(root)
    fitted_features(spark, data_dir).write().save(place)
    stages = PipelineModel.load(place)
    return FE.with_feature_array(stages.transform(cleaned_feed(spark, data_dir)).select("message_id", FE.FEATURES))


def unseen_category_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per categorical: feed rows, NULLs, values outside the vocabulary and the top offender."""
    vocab = FE.vocabulary(fitted_features(spark, data_dir), S)
    feed = cleaned_feed(spark, data_dir)
    pairs = feed.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), F.col(c).isin(*vocab[c]).alias("known"))
        for c in S.categorical])))
    unseen = F.col("value").isNotNull() & ~F.coalesce(F.col("known"), F.lit(False))
    per_value = (pairs.groupBy("column_name", "value")
                 .agg(F.count(F.lit(1)).alias("n"), F.first(unseen).alias("unseen")))
    per_col = per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_rows"),
        F.coalesce(F.sum(F.when(F.col("unseen"), F.col("n"))), F.lit(0)).alias("unseen_rows"),
        F.min_by(F.when(F.col("unseen"), F.col("value")),
                 F.when(F.col("unseen"), F.struct((-F.col("n")).alias("m"), F.col("value")))).alias("top_unseen"),
    )
    return per_col.select("column_name", F.col("rows").cast("long"), F.col("null_rows").cast("long"),
                          F.col("unseen_rows").cast("long"),
                          (F.col("unseen_rows") / F.col("rows")).alias("unseen_share"), "top_unseen")


def numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed versus history means and spreads of the continuous features, in one pass."""
    cols = list(S.scaled)
    hist = fitting_rows(spark, data_dir).select(F.lit("h").alias("_src"), *cols)
    feed = cleaned_feed(spark, data_dir).select(F.lit("f").alias("_src"), *cols)
    rows = hist.unionByName(feed)
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        v = F.when(~F.isnan(v), v)
        for src in ("h", "f"):
            mine = F.when(F.col("_src") == src, v)
            aggs += [F.avg(mine).alias(f"{src}_mean_{c}"), F.stddev_samp(mine).alias(f"{src}_std_{c}")]
    wide = rows.agg(*aggs)
    parts = ", ".join(f"'{c}', h_mean_{c}, h_std_{c}, f_mean_{c}, f_std_{c}" for c in cols)
    out = wide.selectExpr(
        f"stack({len(cols)}, {parts}) as (column_name, history_mean, history_std, feed_mean, feed_std)")
    shift = F.when(F.col("history_std") != 0, (F.col("feed_mean") - F.col("history_mean")) / F.col("history_std"))
    return out.withColumn("shift", shift)


def feed_segment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of scored feed rows per segment beside the training share."""
    from pyspark.sql import Window

    from shelfcast.plans.modeling import trained_model

    model = trained_model(spark, data_dir)
    records = FD.feed_records(feed_messages(spark, data_dir), S)
    segments = model.assign(model.featurize(records, ("message_id",)))
    feed = segments.groupBy("segment").agg(F.count(F.lit(1)).alias("feed_rows"))
    trained = model.manifest(spark).select("segment", "train_rows")
    everything = Window.partitionBy()  # over at most k rows
    return (trained.join(feed, "segment", "left")
            .select("segment", F.coalesce(F.col("feed_rows"), F.lit(0)).alias("feed_rows"), "train_rows")
            .withColumn("feed_share", F.col("feed_rows") / F.sum("feed_rows").over(everything))
            .withColumn("train_share", F.col("train_rows") / F.sum("train_rows").over(everything))
            .select("segment", "feed_rows", "feed_share", "train_rows", "train_share"))


def late_messages(messages: DataFrame, block_size: int = 100_000) -> DataFrame:
    """Per partition: messages published before some earlier-offset message, and the largest lag.

    The running maximum of publish times is computed in offset blocks: a
    small per-block maximum gives each block the maximum of all earlier
    blocks, and a window inside each block (at most ``block_size`` rows)
    finishes the prefix. No partition of the feed is ever one window.
    """
    from pyspark.sql import Window

    t = F.unix_micros(F.col("published_at"))
    m = messages.select("topic_partition", "partition_offset", t.alias("_t"),
                        F.floor(F.col("partition_offset") / block_size).alias("_block"))
    per_block = m.groupBy("topic_partition", "_block").agg(F.max("_t").alias("_bmax"))
    before = Window.partitionBy("topic_partition").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_block.select("topic_partition", "_block", F.max("_bmax").over(before).alias("_prev_blocks"))
    inside = (Window.partitionBy("topic_partition", "_block").orderBy("partition_offset")
              .rowsBetween(Window.unboundedPreceding, -1))
    running = m.withColumn("_prev_rows", F.max("_t").over(inside)).join(prefix, ["topic_partition", "_block"])
    earlier = F.greatest(F.col("_prev_rows"), F.col("_prev_blocks"))
    lag = F.when(F.col("_t") < earlier, (earlier - F.col("_t")) / 1e6)
    return running.groupBy("topic_partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(lag).alias("late_messages"),
        F.max(lag).alias("max_lag_seconds"))


def feed_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-order publish times per feed partition."""
    return late_messages(feed_messages(spark, data_dir))
