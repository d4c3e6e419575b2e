"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Unlabelled text holds toxic texts too, so it can't stand for the negative class as it is.
The risk estimator subtracts their share, known from the class prior, and is kept from
falling below zero, where a flexible model would only memorise the positives.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderly.llm.shared import for_python
from orderly.llm.words import hash_words, split_words, text_slices

# Texts that a model is fitted on, at most: positives and unlabelled ones.
POSITIVE_ROWS = 3000
UNLABELLED_ROWS = 6000
# Word beginnings that count as features beside the whole word, in characters.
PREFIXES = (4, 5, 6, 7)
# A feature is kept when the log-likelihood of how many positives have it exceeds that
# under its rate among unlabelled texts by this much. It rules out chance among millions.
LEAST_EVIDENCE = 12.0
TRAINING_STEPS = 300
# Text bytes whose word forms are held at once; they take some 40 times that.
SLICE_BYTES = 1 << 20
# The lowest bits of a feature, which say how often a text has the word form.
TIMES = np.uint64(3)


@dataclass
class ToxicityModel:
    features: np.ndarray  # sorted hashes
    weights: np.ndarray
    bias: float


def train_toxicity_model(positives: DataFrame, unlabelled: DataFrame, class_prior: float,
                         text_column: str = "text", max_positives: int = POSITIVE_ROWS,
                         max_unlabelled: int = UNLABELLED_ROWS, seed: int = 11) -> ToxicityModel:
    """Fit a model to random samples of about the given sizes.

    ``class_prior`` is the share of toxic texts among the unlabelled. Null texts count as
    empty. Without positives or unlabelled texts the model gives every text the prior.
    """
    prior = min(max(class_prior, 1e-4), 1 - 1e-4)
    positive = _sample(positives, text_column, max_positives, seed)
    other = _sample(unlabelled, text_column, max_unlabelled, seed)
    if not len(positive) or not len(other):
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), float(np.log(prior / (1 - prior))))
    return _fit(positive, other, prior)


def with_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text",
                  output: str = "toxicity") -> DataFrame:
    """Add ``output``, the probability that each whole text is toxic. Null and empty texts
    get that of a text without any telling word. All rows and other columns are kept."""
    return for_python(docs).withColumn(output, _scorer(model)(F.col(text_column).cast("string")))


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word forms of each text, repeats included, as (row, hash) pairs."""
    offsets, words = split_words(pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pN]+", " "))
    coded = words.dictionary_encode()
    index = coded.indices.to_numpy()
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))
    rows, hashes = [], []
    for size in (None, *PREFIXES):
        form = coded.dictionary if size is None else pc.utf8_slice_codeunits(coded.dictionary, 0, size)
        rows.append(row)
        hashes.append((hash_words(form) + np.uint64(size or 0))[index])
    return np.concatenate(rows), np.concatenate(hashes)


def _sample(rows: DataFrame, text_column: str, most: int, seed: int) -> pa.Array:
    texts = rows.select(F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    count = texts.count()
    picked = texts.sample(min(1.0, most / count), seed) if count else texts
    return pa.array(sorted(picked.toPandas()["text"]), pa.string())


def _presence(texts: pa.Array, features: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature) pairs without repeats; with ``features``, only those, by number.

    A word form that a text has once, twice, or more often gives one, two or three
    features, told apart by their lowest bits.
    """
    rows, values = [np.empty(0, np.int64)], [np.empty(0, np.int64 if features is not None else np.uint64)]
    for first, last in text_slices(texts, SLICE_BYTES):
        row, form = text_features(texts.slice(first, last - first))
        form = form & ~TIMES
        if features is not None:
            _, known = _numbers(np.unique(features & ~TIMES), form)
            row, form = row[known], form[known]
        order = np.lexsort((form, row))
        row, form = row[order], form[order]
        starts = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (form[1:] != form[:-1])][:len(row)])
        counts = np.diff(np.r_[starts, len(row)])
        for times in range(int(TIMES)):
            often = starts[counts > times]
            row_of, value = row[often], form[often] | np.uint64(times)
            if features is not None:
                value, known = _numbers(features, value)
                row_of = row_of[known]
            rows.append(row_of + first)
            values.append(value)
    return np.concatenate(rows), np.concatenate(values)


def _numbers(features: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the sorted ``features`` of the values found there, and which those are."""
    if not len(features):
        return np.empty(0, np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(features, values), len(features) - 1)
    known = features[at] == values
    return at[known], known


def _fit(positive: pa.Array, other: pa.Array, prior: float) -> ToxicityModel:
    n, m = len(positive), len(other)
    hashes, texts = np.unique(_presence(positive)[1], return_counts=True)
    hashes, texts = hashes[texts > 1], texts[texts > 1]
    among = np.bincount(_presence(other, hashes)[1], minlength=len(hashes))
    expected = n * (among + 1) / (m + 2)
    evidence = texts * np.log(texts / expected) - texts + expected
    features = hashes[(texts > expected) & (evidence >= LEAST_EVIDENCE)]
    rows_p, at_p = _presence(positive, features)
    rows_u, at_u = _presence(other, features)

    weights, bias = np.zeros(len(features)), float(np.log(prior / (1 - prior)))
    squares, bias_square = np.full(len(features), 1e-8), 1e-8
    for _ in range(TRAINING_STEPS):
        score_p = bias + np.bincount(rows_p, weights[at_p], n)
        score_u = bias + np.bincount(rows_u, weights[at_u], m)
        # Logistic loss. Slopes of the risk of positives, and of negatives as unlabelled
        # texts without their toxic share.
        up, down = -prior / (1 + np.exp(score_p)) / n, prior / (1 + np.exp(-score_p)) / n
        all_down = 1 / (1 + np.exp(-score_u)) / m
        negative_risk = np.logaddexp(0, score_u).mean() - prior * np.logaddexp(0, score_p).mean()
        if negative_risk >= 0:
            slope_p, slope_u = up - down, all_down
        else:  # step back instead of following the risk below zero
            slope_p, slope_u = down, -all_down
        slope = (np.bincount(at_p, slope_p[rows_p], len(features))
                 + np.bincount(at_u, slope_u[rows_u], len(features)) + 1e-5 * weights)
        turn = slope_p.sum() + slope_u.sum()
        squares += slope ** 2
        bias_square += turn ** 2
        weights -= 0.2 * slope / np.sqrt(squares)
        bias -= 0.1 * turn / np.sqrt(bias_square)
    return ToxicityModel(features, weights, float(bias))


def _scorer(model: ToxicityModel):
    features, weights, bias = model.features, model.weights, model.bias

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        rows, at = _presence(texts, features)
        total = np.bincount(rows, weights[at], len(texts))
        return pa.array(1 / (1 + np.exp(-(bias + total))))
    return score
