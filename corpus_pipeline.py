"""From raw documents to numbered pieces for training a language model.

The stages run in turn; each is written as Parquet and read again by the next.
All but the last return the columns of the documents that they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstats.llm.benchmark_overlap import find_benchmark_overlap, is_contaminated
from tagstats.llm.columns import fold
from tagstats.llm.language_profiles import UNDETERMINED, identify_languages, learn_profiles
from tagstats.llm.near_copies import near_copy_groups
from tagstats.llm.piece_encoding import encode_texts
from tagstats.llm.queries import piece_model
from tagstats.llm.repeated_passages import remove_repeated_passages
from tagstats.sources.scratch import scratch_path
from tagstats.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a language: null texts, and texts without a letter."""
    profiles = learn_profiles(docs.where(fold(F.col("doc_id"), 5) != 0))
    return identify_languages(docs, profiles).where(F.col("lang_pred") != UNDETERMINED).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the least id of each group of near copies."""
    dropped = near_copy_groups(docs.select("doc_id", "text")).where("component_id < doc_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that an earlier document has out of the texts."""
    return remove_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that quote benchmark items at length."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return find_benchmark_overlap(docs, benchmark).where(~is_contaminated()).select(*docs.columns)


def encode_as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the numbered pieces of each text."""
    return encode_texts(docs, piece_model())


STAGES = [
    ("languages", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark", drop_benchmark_copies),
    ("pieces", encode_as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of the folder ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES[:-1]:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
