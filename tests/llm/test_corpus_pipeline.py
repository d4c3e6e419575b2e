"""The whole pipeline over the smallest tables, with rows added that its stages must drop."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_unusable_documents_go_and_others_are_packed(spark, sf0001, scratch_dir):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    last = docs.agg(F.max("doc_id")).first()[0]
    some = docs.filter(F.length("text") > 200).orderBy("doc_id").limit(1)
    # Made up for the test: an exact copy, a document without text and one without a letter.
    added = [some, some.withColumn("text", F.lit(None).cast("string")), some.withColumn("text", F.lit("12 345, 67"))]
    for number, rows in enumerate(added, 1):
        docs = docs.unionByName(rows.withColumn("doc_id", F.lit(last + number).cast("bigint")))
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.read.parquet(f"{sf0001}/benchmark.parquet").write.parquet(f"{scratch_dir}/benchmark.parquet")

    pieces = corpus_pipeline.run(spark, scratch_dir)
    packed = {r["doc_id"] for r in pieces.select("doc_id").distinct().collect()}
    assert packed and packed <= set(range(last + 1))
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).filter("n > 4096").isEmpty()


def test_documents_in_two_languages_go(spark):
    # Made up for the test: plain sentences, and one text half of which is in another language.
    english = "the river runs through the old town and the people walk along its banks "
    german = "der alte mann geht durch die stadt und kauft brot für seine kinder ein "
    rows = [(i, (english, german)[i % 2] * (1 + i % 3), ("en", "de")[i % 2]) for i in range(60)]
    rows.append((100, english * 2 + german * 2, "en"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r["doc_id"] for r in corpus_pipeline.keep_identified(spark, docs, "").select("doc_id").collect()}
    assert kept == set(range(60))
