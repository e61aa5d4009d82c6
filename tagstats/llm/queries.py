"""The language-model data operators applied to the stored tables.

Each query takes a session and the folder with the tables ``documents``,
``labels``, ``benchmark``, ``pages`` and ``embeddings``. Learned operators hold out a fixed share
of the documents, chosen by a checksum of their id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstats.llm import (
    benchmark_overlap as overlap, bigram_model, language_profiles, licenses, near_copies as copies, piece_encoding,
    quality_net, quality_rules, repeated_passages as repeats, text_measures, toxicity, web_archives,
)
from tagstats.llm.clusters import cluster_vectors
from tagstats.llm.columns import fold
from tagstats.llm.hard_negatives import mine_hard_negatives
from tagstats.llm.vectors import is_finite, whole_numbers
from tagstats.sources.scratch import checkpoint, scratch_path
from tagstats.sources.tables import table_path

PIECES_FILE = "piece_bpe_32k.model"
GOOD_SCORE = 0.3
TOXIC_SCORE = 0.3


def _read(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name)).select(*columns)


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The license notices in every document, with coverage and place."""
    return licenses.scan_licenses(_read(spark, tables_dir, "documents", "doc_id", "text")).drop("text")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words earlier documents already have, and a digest of the rest."""
    cut = repeats.remove_repeated_passages(_read(spark, tables_dir, "documents", "doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", repeats.kept_words_digest(F.col("text")).alias("kept_sha256"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is of good quality, learned from the labelled ones."""
    documents = _read(spark, tables_dir, "documents", "doc_id", "text")
    labels = _read(spark, tables_dir, "labels", "doc_id", "quality").where(fold(F.col("doc_id"), 5) != 0)
    scored = quality_net.score_quality(documents, quality_net.train_quality_net(documents, labels, "quality"))
    return scored.select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is toxic, learned from the labelled ones."""
    documents = _read(spark, tables_dir, "documents", "doc_id", "text")
    labels = _read(spark, tables_dir, "labels", "doc_id", "toxic").where(fold(F.col("doc_id"), 4) != 2)
    scored = toxicity.score_toxicity(documents, toxicity.train_toxicity(documents, labels, "toxic"))
    return scored.select(
        "doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    )


def capture_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to web archives and read back, as one index in the order of URL and time."""
    folder = scratch_path(spark, "archives")
    web_archives.write_archives(_read(spark, tables_dir, "pages", "page_id", "url", "html"), folder)
    index = web_archives.read_archives(spark, folder)
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def piece_model() -> piece_encoding.PieceModel:
    """The vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return piece_encoding.load_piece_model(os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE))


def piece_encoding_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as numbered pieces, and whether they decode to the same text."""
    model = piece_model()
    encoded = piece_encoding.encode_texts(_read(spark, tables_dir, "documents", "doc_id", "text"), model)
    decoded = piece_encoding.decode_pieces(encoded, model)
    return decoded.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", F.col("decoded").eqNullSafe(F.col("text")).alias("round_trip"))


def calibrated_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts that describe each document, and whether it passes rules whose cutoffs were
    set, for each language, so that few good documents are lost."""
    words, repeated = F.col("n_words"), F.col("n_repeat_words")
    failed = (words < 10) | (100 * repeated > 20 * words)
    documents = _read(spark, tables_dir, "documents", "doc_id", "lang", "text")
    measured = checkpoint(text_measures.measure_texts(documents).drop("text").withColumn("base_failed", failed))
    measures = quality_rules.rule_measures()
    labelled = measured.where(~F.col("base_failed")).join(_read(spark, tables_dir, "labels", "doc_id", "quality"), "doc_id")
    cutoffs = quality_rules.calibrate(labelled, measures, F.col("lang"), F.col("quality") == 1)
    verdict = quality_rules.passes(cutoffs, measures, F.col("lang"))
    return measured.withColumn("kept", ~F.col("base_failed") & verdict).drop("lang")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its number of shingles and the group of near copies that it is in."""
    return copies.near_copy_groups(_read(spark, tables_dir, "documents", "doc_id", "text"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log probability of each document by word counts and by a bigram model of the training documents."""
    documents = _read(spark, tables_dir, "documents", "doc_id", "text")
    held_out = fold(F.col("doc_id"), 10) == 0
    model = bigram_model.fit_bigram_model(documents.where(~held_out))
    return bigram_model.score_texts(documents, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the words that lie in passages of benchmark items, and whether they are too many."""
    found = overlap.find_benchmark_overlap(
        _read(spark, tables_dir, "documents", "doc_id", "text"), _read(spark, tables_dir, "benchmark", "item_id", "text")
    )
    return found.select(
        "doc_id", "n_words", overlap.hit_words().alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"), overlap.is_contaminated().alias("contaminated"),
    )


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, by profiles learned from the documents that state one."""
    documents = _read(spark, tables_dir, "documents", "doc_id", "text", "lang")
    profiles = language_profiles.learn_profiles(documents.where(fold(F.col("doc_id"), 5) != 0))
    return language_profiles.identify_languages(documents.select("doc_id", "text"), profiles).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "lang_pred", "score"
    )


def hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hundredth vector and its best matches of the same label, the most similar
    vectors of other labels. Every seventh label is moved on by one, as if it were wrong."""
    embeddings = _read(spark, tables_dir, "embeddings", "vec_id", "embedding", "label").where(is_finite(F.col("embedding")))
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = embeddings.select("vec_id", moved.alias("label"), whole_numbers(F.col("embedding")).alias("vector"))
    return mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every vector of 64 components, with its distance to the centroid."""
    vector = F.col("embedding")
    embeddings = _read(spark, tables_dir, "embeddings", "vec_id", "embedding").where((F.size(vector) == 64) & is_finite(vector))
    path = scratch_path(spark, "vectors")
    embeddings.select("vec_id", whole_numbers(vector).alias("vector")).write.parquet(path)
    start = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    found = cluster_vectors(spark.read.parquet(path), start, clusters=40, rounds=5)
    return found.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(F.array_join("centroid", ",").cast("binary"), 256).alias("centroid_sha256")
    )
