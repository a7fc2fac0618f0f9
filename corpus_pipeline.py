"""Turns raw documents into packed training sequences.

The stages run in order, each on the Parquet output of the one before:
low-quality documents go, one document of every group of near copies stays,
documents with benchmark passages go, and the rest is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import decontamination, packing, quality, similarity_join
from shelfcast.llm.jobs import GOOD_ENOUGH, SEQUENCE_CHARS
from shelfcast.session import new_run_area
from shelfcast.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, scores at least 0.7."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    weights = quality.train(quality.examples(docs, labels))
    return quality.score(docs, weights).where(F.col("score") >= GOOD_ENOUGH).drop("score")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Documents without words have no near copies and stay. Repeated rows are copies.
    """
    groups = similarity_join.similar_groups(docs)
    lowest = groups.where("set_id is not null").groupBy("component_id").agg(F.min(F.struct("doc_id", "text_key")).alias("kept"))
    wordless = groups.where("set_id is null").select("doc_id", "text_key").distinct()
    kept = lowest.select("kept.*").unionByName(wordless).toDF("_id", "_key")
    keyed = docs.withColumn("_text", F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_key"))
    return keyed.join(kept, same).dropDuplicates(["_id", "_key"]).select(*docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark passage."""
    found = decontamination.find_passages(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    leaked = found.where("n_hit > 0").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    same = docs["doc_id"].eqNullSafe(leaked["_id"]) & (F.xxhash64(docs["text"]) == leaked["_key"])
    return docs.join(leaked, same, "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 8,192 characters: a row for each piece of text in them, with its document."""
    packed = packing.pack(docs, F.char_length("text"), F.col("source"), F.xxhash64("text"), SEQUENCE_CHARS, F.col("doc_id"))
    piece = F.substring(F.col("row.text"), (F.col("piece_start") + 1).cast("int"), F.col("piece_length").cast("int"))
    return packed.select("bin_id", "bin_offset", "row.doc_id", "row.source", "piece", "piece_start", "piece_length", piece.alias("text"))


STAGES = [
    ("keep_good", keep_good),
    ("keep_one_of_similar", keep_one_of_similar),
    ("drop_leaked", drop_leaked),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; each stage's output is kept in the shared folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    area = new_run_area(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{area}/{name}")
        docs = spark.read.parquet(f"{area}/{name}")
    return docs
