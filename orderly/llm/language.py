"""Language of a text by a linear-chain conditional random field over its words.

Every word is labelled with a language, so a text that switches between languages gets
the right share of each. A word's features are its character n-grams, boundaries included
(so they cover prefixes and suffixes), and the word itself. Transitions between languages
are learned with them, and labels come from the forward-backward algorithm.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderly.llm.shared import for_python
from orderly.llm.words import kept_in_worker, mix, ragged_take, split_words, text_slices

# Labelled rows that a model is fitted on, at most, over all languages.
TRAINING_ROWS = 4000
# Rows of each language to draw, on average, however many languages share them.
LEAST_ROWS = 20
# Sequences that those rows are made into: two passages each, so that languages switch.
TRAINING_SEQUENCES = 2000
PASSAGE_WORDS = 12
TRAINING_STEPS = 50
FEATURE_BITS = 17
# Text bytes labelled at once with up to eight languages; their words take some 50 times that.
LABELLED_BYTES = 1 << 20
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # feature x language
    transitions: np.ndarray  # log weight of language b following a


def train_language_model(labelled: DataFrame, text_column: str = "text", language_column: str = "lang",
                         max_rows: int = TRAINING_ROWS, seed: int = 7) -> LanguageModel:
    """Fit a model to a random sample of ``labelled``.

    Every language that occurs is learned. They share about ``max_rows`` rows evenly, or
    have 20 rows each when they are too many for that.
    Rows without text or language teach nothing. When none is left, all text is of one
    language, ``unlabelled``.
    """
    rows = labelled.select(F.col(text_column).cast("string").alias("text"),
                           F.col(language_column).cast("string").alias("language")).filter(
        F.col("text").rlike(r"\p{L}") & F.col("language").isNotNull())
    counts = {r["language"]: r["count"] for r in rows.groupBy("language").count().collect()}
    if not counts:
        return LanguageModel(["unlabelled"], np.zeros((1 << FEATURE_BITS, 1), np.float32), np.zeros((1, 1), np.float32))
    share = max(max_rows / len(counts), LEAST_ROWS)
    sample = rows.sampleBy("language", {k: min(1.0, share / counts[k]) for k in sorted(counts)}, seed).toPandas()
    sample = sample.sort_values(["language", "text"], ignore_index=True)
    return _fit(sample["text"].tolist(), sample["language"].tolist(), sorted(counts), seed)


def with_language(docs: DataFrame, model: LanguageModel, text_column: str = "text",
                  output: str = "language") -> DataFrame:
    """Add a struct column ``output``: ``language`` and ``score`` of each whole text.

    The language is that of most words; its score is the expected share of the words that
    have a letter. A text that is null or has no letter is ``und`` with score 0. All rows
    and other columns are kept.
    """
    return for_python(docs).withColumn(output, _labeller(model)(F.col(text_column).cast("string")))


def drop_unidentified(docs: DataFrame, model: LanguageModel, text_column: str = "text",
                      least_score: float = 0.0) -> DataFrame:
    """Keep documents, with all their columns, whose language is known by at least
    ``least_score``."""
    label = _labeller(model)(F.col(text_column).cast("string"))
    return for_python(docs).filter((label["language"] != UNKNOWN) & (label["score"] >= least_score))


def word_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all words, and the offsets of each word in them.

    Features are the byte n-grams of length 2 to 4 of the word between two blanks, and the
    whole word.
    """
    text = pc.binary_join_element_wise("", words, "", " ").cast(pa.binary()) if len(words) else words.cast(pa.binary())
    ends = np.cumsum(pc.binary_length(text).to_numpy(zero_copy_only=False), dtype=np.int64)
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    data = np.frombuffer(b"".join(text.to_pylist()), np.uint8).astype(np.uint64)
    codes, owners = [], []
    owner = np.repeat(np.arange(len(words)), ends - starts)
    gram = data.copy()
    for size in (2, 3, 4):
        gram = (gram[:-1] << np.uint64(8)) | data[size - 1:] if len(gram) > 1 else gram[:0]
        whole = owner[:len(gram)] == owner[size - 1:size - 1 + len(gram)]
        codes.append(gram[whole] | (np.uint64(size) << np.uint64(40)))
        owners.append(owner[:len(gram)][whole])
    place = np.arange(len(data)) - starts[owner]
    powers = np.uint64(0x100000001B3) ** (place % 64).astype(np.uint64)
    if len(words):
        codes.append(np.add.reduceat(mix(data + place.astype(np.uint64) * np.uint64(257)) * powers, starts))
        owners.append(np.arange(len(words)))
    owner, code = np.concatenate(owners), np.concatenate(codes)
    order = np.argsort(owner, kind="stable")
    features = (mix(code[order]) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    return features, np.searchsorted(owner[order], np.arange(len(words) + 1))


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of the runs between ``offsets``, none of which is empty."""
    return np.add.reduceat(values, offsets[:-1], axis=0) if len(offsets) > 1 else values[:0]


def posteriors(emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Probability of each language for every word, by forward-backward over each text."""
    past, future = messages(emissions, offsets, transitions)
    belief = past * future
    return belief / belief.sum(axis=1, keepdims=True)


def messages(emissions: np.ndarray, offsets: np.ndarray,
             transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the words up to each word, itself included, and those after it say of its language.

    ``emissions`` are log weights (word x language). Texts advance together, longest
    first, so that each step is one array operation over those that still have words.
    """
    scores = np.exp(emissions - emissions.max(axis=1, keepdims=True)).astype(np.float32)
    step = np.exp(transitions).astype(np.float32)
    lengths = offsets[1:] - offsets[:-1]
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = offsets[:-1][order], lengths[order]
    longest = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(longest), side="left")
    past, future = np.empty_like(scores), np.empty_like(scores)
    for t in range(longest):
        rows = starts[:active[t]] + t
        now = scores[rows] if t == 0 else (before[:active[t]] @ step) * scores[rows]
        before = now / now.sum(axis=1, keepdims=True)
        past[rows] = before
    after = np.ones((0, scores.shape[1]), np.float32)
    for t in range(longest - 1, -1, -1):
        rows = starts[:active[t]] + t
        ahead = np.ones((active[t], scores.shape[1]), np.float32)
        if len(after):
            ahead[:len(after)] = (after * scores[rows[:len(after)] + 1]) @ step.T
            ahead /= ahead.sum(axis=1, keepdims=True)
        future[rows] = after = ahead
    return past, future


def _letters(words: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(words, r"\pL").to_numpy(zero_copy_only=False).astype(bool)


def _labeller(model: LanguageModel):
    name = uuid.uuid4().hex
    kind = pa.struct([("language", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("struct<language: string, score: double>")
    def label(texts: pa.Array) -> pa.Array:
        known = kept_in_worker(name, lambda: model)
        languages, weights, transitions = known.languages, known.weights, known.transitions
        names, scores = [], []
        # A word takes memory for each language.
        for first, last in text_slices(texts, LABELLED_BYTES // max(1, len(languages) // 4)):
            offsets, words = split_words(pc.utf8_lower(texts.slice(first, last - first)))
            coded = words.dictionary_encode()
            features, ends = word_features(coded.dictionary)
            emissions = _sums(weights[features], ends)
            emissions[~_letters(coded.dictionary)] = 0
            index = coded.indices.to_numpy()
            spoken = _letters(coded.dictionary)[index]
            belief = posteriors(emissions[index], offsets, transitions) * spoken[:, None]
            totals = np.diff(np.concatenate([np.zeros((1, len(languages))), np.cumsum(belief, axis=0, dtype=float)])[offsets], axis=0)
            counts = np.diff(np.concatenate([[0], np.cumsum(spoken)])[offsets])
            best = totals.argmax(axis=1)
            for row, n in enumerate(counts):
                names.append(languages[best[row]] if n else UNKNOWN)
                scores.append(min(1.0, float(totals[row, best[row]] / n)) if n else 0.0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                          fields=list(kind))
    return label


def _fit(texts: list[str], labels: list[str], languages: list[str], seed: int) -> LanguageModel:
    """Maximise the likelihood of the labels of sequences made of two passages each."""
    random = np.random.default_rng(seed)
    offsets, words = split_words(pc.utf8_lower(pa.array(texts, pa.string())))
    spoken = np.searchsorted(languages, np.array(labels))
    owner = random.integers(0, len(texts), 2 * TRAINING_SEQUENCES)
    # Languages that weren't drawn have a sequence of their own.
    missed = np.unique(spoken, return_index=True)[1]
    missed = missed[~np.isin(spoken[missed], spoken[owner])]
    owner = np.concatenate([owner, np.repeat(missed, 2)])
    size = np.minimum(offsets[1:] - offsets[:-1], PASSAGE_WORDS)[owner]
    start = offsets[:-1][owner] + (random.random(len(owner)) * ((offsets[1:] - offsets[:-1])[owner] - size + 1)).astype(int)
    picked = np.arange(size.sum()) + np.repeat(start - np.concatenate([[0], np.cumsum(size)[:-1]]), size)
    truth = np.repeat(spoken[owner], size)
    bounds = np.concatenate([[0], np.cumsum(size)])[::2]

    coded = words.take(pa.array(picked)).dictionary_encode()
    index = coded.indices.to_numpy()
    features, ends = word_features(coded.dictionary)
    word_of = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    k = len(languages)
    weights, transitions = np.zeros((k, 1 << FEATURE_BITS)), np.zeros((k, k))
    inner = np.setdiff1d(np.arange(len(index)), bounds)  # words with one before them
    seen = np.zeros((k, k))
    np.add.at(seen, (truth[inner - 1], truth[inner]), 1)
    squares, turns = np.full_like(weights, 1e-6), np.full_like(transitions, 1e-6)
    for _ in range(TRAINING_STEPS):
        emissions = np.stack([_sums(of_language[features], ends) for of_language in weights], axis=1)[index]
        past, future = messages(emissions, bounds, transitions)
        error = -past * future
        error /= -error.sum(axis=1, keepdims=True)
        error[np.arange(len(index)), truth] += 1
        ahead = np.exp(emissions - emissions.max(axis=1, keepdims=True)) * future
        before, after, step = past[inner - 1].astype(float), ahead[inner], np.exp(transitions)
        before /= ((before @ step) * after).sum(axis=1, keepdims=True)
        turn = (seen - step * (before.T @ after)) / len(inner)
        turns += turn ** 2
        transitions += 0.1 * turn / np.sqrt(turns)
        for j in range(k):
            by_word = np.bincount(index, error[:, j], len(ends) - 1)
            slope = np.bincount(features, by_word[word_of], 1 << FEATURE_BITS) / len(index) - 1e-6 * weights[j]
            squares[j] += slope ** 2
            weights[j] += 0.3 * slope / np.sqrt(squares[j])
    return LanguageModel(languages, np.ascontiguousarray(weights.T, np.float32), transitions.astype(np.float32))
