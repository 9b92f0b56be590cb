"""Prepare raw documents for language-model training, from cleaning to packed sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written as Parquet
and read again as the next one's ``docs``; ``docs`` has the columns doc_id, text, lang, source
and n_chars. The last stage returns the packed pieces.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rodovia.llm import decontamination, jaccard, lines, packing, quality
from rodovia.llm.frames import DOCUMENTS
from rodovia.sources.lake import shared_folder
from rodovia.sources.tables import load_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.train_quality_model(docs, load_table(spark, data_dir, quality.LABELS))
    return quality.keep_good_documents(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that many documents hold."""
    kept = lines.drop_common_lines(docs).drop("n_lines", "n_dropped")
    return kept.withColumn("n_chars", F.char_length("text").cast("bigint"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return jaccard.drop_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_contaminated(docs, load_table(spark, data_dir, decontamination.BENCHMARK))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("lines", drop_repeated_lines),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; gives the packed pieces."""
    docs = load_table(spark, data_dir, DOCUMENTS)
    folder = shared_folder(spark, "corpus")
    for name, stage in STAGES:
        path = posixpath.join(folder, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
