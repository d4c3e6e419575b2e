"""Preparation of text corpora for training: extraction, filtering, deduplication,
scoring, formatting and packing.

Each module holds one operation as functions from DataFrame to DataFrame;
:mod:`orderly.llm.queries` applies them to the tables of a data folder.
"""
