"""Prepare a corpus of documents for training, stage by stage.

Documents that aren't clearly in one language go, one of each group of near-duplicates stays,
those that contain benchmark items go, personal data is masked, and the rest is tokenised
and packed into training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderly.llm.decontamination import drop_contaminated
from orderly.llm.language import drop_unidentified, train_language_model
from orderly.llm.near_duplicates import drop_near_duplicates
from orderly.llm.packing import pack_documents
from orderly.llm.personal_data import mask_personal_data
from orderly.llm.shared import new_folder


# Share of a document's words that must be in its main language.
LEAST_LANGUAGE_SCORE = 0.65


def keep_identified(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that are clearly in one language. Mixtures of languages, noise that resembles
    several, null texts and those without a letter go."""
    return drop_unidentified(docs, train_language_model(docs), least_score=LEAST_LANGUAGE_SCORE)


def keep_distinct(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark table."""
    return drop_contaminated(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def mask(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` counted anew."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 4096."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_identified),
    ("near-duplicates", keep_distinct),
    ("decontamination", keep_uncontaminated),
    ("personal data", mask),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``base_dir``; each stage's table is written to
    the shared folder and read by the next."""
    folder = new_folder(spark, "corpus")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
