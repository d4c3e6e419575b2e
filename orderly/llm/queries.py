"""The operations of this subpackage applied to the tables of a data folder.

Each function takes a session and the folder and returns one row per document, page, piece
or match, with digests in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderly.llm import (centroids, chat, decontamination, language, main_text, near_duplicates, packing,
                         personal_data, token_alignment, token_files, toxicity, warc)
from orderly.llm.shared import new_folder

TOXIC_SCORE = 0.7


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{table}.parquet")


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part that models must not learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, edited or not, so they can be left out."""
    return decontamination.benchmark_matches(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))


def tokenizer(name: str) -> str:
    """A file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def stepped_vectors(spark: SparkSession, base_dir: str, steps: int) -> DataFrame:
    """Embeddings with all components finite, in integer steps of 1/``steps``."""
    finite = "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('inf'))"
    vector = F.transform("embedding", lambda x: F.floor(steps * x.cast("double")))
    return read(spark, base_dir, "embeddings").filter(finite).select("vec_id", vector.alias("vector"))


def clustered_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cluster of every vector of 64 components after ten rounds with eight centroids."""
    clusters = centroids.cluster_vectors(stepped_vectors(spark, base_dir, 1024), clusters=8, rounds=10, seed=3,
                                         dimensions=64)
    return clusters.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to WARC files in the shared folder and report what those hold."""
    folder = new_folder(spark, "warc")
    warc.write_warc(read(spark, base_dir, "pages"), folder)
    return warc.read_warc(spark, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def personal_data_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of the personal data in each document."""
    found = personal_data.find_personal_data(read(spark, base_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"] != "secret")
    counts = [_count_of(kind).alias(f"n_{kind}") for kind in personal_data.KINDS if kind != "secret"]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"),
                        _count_of("secret").alias("n_secret"))


def _count_of(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's main text."""
    return (main_text.extract_main_text(read(spark, base_dir, "pages"))
            .withColumn("n_chars", F.length("text").cast("bigint")))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's language, learned from the labels of three quarters of them."""
    documents = read(spark, base_dir, "documents")
    model = language.train_language_model(documents.filter(~held_out(4, 2)))
    return language.with_language(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out(4, 2).alias("held_out"), F.col("language.language").alias("lang_pred"), "language.score")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's toxicity, learned from confirmed cases among two thirds of them."""
    documents = read(spark, base_dir, "documents").select("doc_id", "text")
    labels = read(spark, base_dir, "labels").filter(~held_out(3, 1) & F.col("toxic").isNotNull())
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    # The sample of confirmed cases is drawn from ids alone, so that texts stay where they are.
    confirmed = labels.filter("toxic = 1").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(toxicity.POSITIVE_ROWS)
    toxic = documents.join(F.broadcast(confirmed), "doc_id", "left_semi")
    model = toxicity.train_toxicity_model(toxic, documents.filter(~held_out(3, 1)), prior)
    return toxicity.with_toxicity(documents, model, output="score").select(
        "doc_id", held_out(3, 1).alias("held_out"), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_groups(read(spark, base_dir, "documents"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations as training text and report what reading it back gives."""
    formatted = chat.format_conversations(turns).withColumn(
        "formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["learned"]),
                                       lambda s: chat.unescaped(s["text"])), "")
    back = formatted.select("conv_id", chat.parse_conversation(F.col("formatted")).alias("turns"),
                            learned.alias("learned"), F.length("formatted").cast("bigint").alias("formatted_chars"), "valid")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       "formatted_chars", "valid")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 4096 tokens."""
    pieces = packing.pack_documents(read(spark, base_dir, "documents"), tokenizer("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents' token ids to files in the shared folder and report what those hold."""
    folder = new_folder(spark, "tokens")
    token_files.write_token_files(read(spark, base_dir, "documents"), tokenizer("byte_bpe_50k.json"), folder)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """How two tokenisers' tokens line up in every document, and how common its links are."""
    aligned = token_alignment.align_tokenizers(read(spark, base_dir, "documents"), tokenizer("byte_bpe_50k.json"),
                                               tokenizer("piece_bpe_32k.model"), groups=False)
    return token_alignment.with_link_counts(aligned).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
