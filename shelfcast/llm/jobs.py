"""The operators applied to the tables of a data folder, one function per result."""

from __future__ import annotations

import os

import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import (decontamination, html_text, language_model, lexical_search, mixing, packing, quality, resampling, sharding, similarity_join,
                           token_counts, vector_search)
from shelfcast.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Every document's place in one of 24 shards of near-equal bytes; equal texts share a shard.

    Columns: ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``,
    ``law``, ``shard``, ``slot`` and ``grown_shard`` (null: this law makes no promise
    about one more shard).
    """
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_key"))
    placed = sharding.shard_by_size(rows, "text_key", "size", ["doc_id", "text_key"], shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the number of its words that stand in benchmark passages, and their items.

    Columns: ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256`` (of the
    sorted, comma-joined item ids) and ``contaminated``.
    """
    found = decontamination.find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


#: A document scored lower than this is not worth training on.
GOOD_ENOUGH = 0.7


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score from a classifier that learned from the labelled ones.

    Columns: ``doc_id``, ``held_out`` (never learned from), ``score`` and ``predicted``
    (1 if the score is at least 0.7).
    """
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    weights = quality.train(quality.examples(documents, _table(spark, data_dir, "labels")))
    scored = quality.score(documents, weights, keep=["doc_id"])
    return scored.select("doc_id", quality.in_fold().alias("held_out"), "score",
                         (F.col("score") >= GOOD_ENOUGH).cast("int").alias("predicted"))


#: Characters in a training sequence: about 2,048 tokens.
SEQUENCE_CHARS = 8192


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's places in training sequences of 8,192 characters.

    No sequence holds two documents of one source or two copies of one text.
    Columns: ``bin_id``, ``bin_offset``, ``doc_id``, ``source``, ``piece``,
    ``piece_start`` and ``piece_length``.
    """
    rows = _table(spark, data_dir, "documents").select(
        "doc_id", "source", F.char_length("text").alias("length"), F.xxhash64("text").alias("text_key"))
    packed = packing.pack(rows, F.col("length"), F.col("source"), F.col("text_key"), SEQUENCE_CHARS, F.col("doc_id"))
    return packed.select("bin_id", "bin_offset", "row.doc_id", "row.source", "piece", "piece_start", "piece_length")


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector: ``query_id``, ``rank``, ``vec_id``, ``score``."""
    return vector_search.nearest(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies: at least 90 % of their three-word runs in common.

    Columns: ``doc_id``, ``n_shingles`` and ``component_id`` (the group's smallest ``doc_id``).
    """
    groups = similarity_join.similar_groups(_table(spark, data_dir, "documents"), n=3, percent=90)
    return groups.select("doc_id", "n_shingles", "component_id")


def document_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Every document's number of tokens: ``doc_id``, ``n_tokens``.

    ``vocabulary`` is a SentencePiece file whose pieces are listed by frequency; by
    default ``piece_bpe_32k.model`` in the folder named by TOKENIZER_DIR.
    """
    model = sentencepiece.SentencePieceProcessor(
        model_file=vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    usable = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    scores = token_counts.zipf_scores([model.id_to_piece(i) for i in usable])
    return token_counts.with_token_counts(_table(spark, data_dir, "documents"), scores, keep=["doc_id"])


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page's main text: ``page_id``, ``url``, ``text`` and its length ``n_chars``."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", "html")
    return html_text.with_main_text(pages, html_text.train(pages)).withColumn("n_chars", F.char_length("text").cast("long"))


def document_likelihood(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's log10 probability under a language model and under word counts.

    A seventh of the ids is held out from learning. ``tokenizer`` is a tokenizer file;
    by default ``byte_bpe_50k.json`` in the folder named by TOKENIZER_DIR. Columns:
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        code = file.read()
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scored = language_model.score_texts(_table(spark, data_dir, "documents"), ~held_out, code)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_matches(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The 20 documents that match each benchmark item best by its words: ``item_id``, ``rank``, ``doc_id``, ``score``."""
    return lexical_search.best_matches(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), k)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix takes in which sources weigh 5, 2 and 1 in turn.

    The mix has as many words as all documents; no source is repeated more than
    three times. Columns: ``doc_id``, ``size`` (words), ``source_size``, ``target``
    (the source's words in the mix), ``taken`` (the document's, repeats counted).
    """
    sized = _table(spark, data_dir, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("n_words"))
    mixed = mixing.mix_sources(sized, F.col("n_words"), F.col("source"))
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size") + F.col("part")).alias("taken"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words are like the benchmark's.

    Columns: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` (null if not drawn).
    """
    return resampling.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
