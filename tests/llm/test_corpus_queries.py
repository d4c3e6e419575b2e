"""Queries over the tables of a folder, on small tables that the tests write."""

from __future__ import annotations

import hashlib

from orderly.llm.personal_data import find_personal_data, mask_personal_data
from orderly.llm.queries import personal_data_report


def test_personal_data_report_counts_and_lists_spans(spark, scratch_dir):
    # Addresses and numbers are made up for the test.
    texts = {1: "write to a.b@example.org or c@example.net from 10.0.0.1", 2: "call +49 30 1234567 now",
             3: "card 4111 1111 1111 1111", 4: "nothing here", 5: "", 6: None}
    spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    rows = {r["doc_id"]: r for r in personal_data_report(spark, scratch_dir).collect()}
    counts = {i: (r["n_email"], r["n_ip"], r["n_card"], r["n_phone"]) for i, r in rows.items()}
    assert counts == {1: (2, 1, 0, 0), 2: (0, 0, 0, 1), 3: (0, 0, 1, 0), 4: (0,) * 4, 5: (0,) * 4, 6: (0,) * 4}
    listed = "email:9:24,email:28:41,ip:47:55"
    assert rows[1]["spans"] == listed
    assert rows[1]["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
    assert rows[6]["spans"] == "" and rows[6]["base_sha256"] == hashlib.sha256(b"").hexdigest()


def test_personal_data_among_many_matches(spark):
    text = "a@bc.de, " * 900 + "end"  # made up for the test
    docs = spark.createDataFrame([(1, text), (2, "none"), (3, None)], "doc_id long, text string")
    spans = {r["doc_id"]: r["spans"] for r in find_personal_data(docs).collect()}
    assert [(s["start"], s["end"]) for s in spans[1]] == [(9 * i, 9 * i + 7) for i in range(900)]
    assert spans[2] == spans[3] == []
    masked = {r["doc_id"]: r["text"] for r in mask_personal_data(docs).collect()}
    assert masked == {1: "<EMAIL>, " * 900 + "end", 2: "none", 3: None}
