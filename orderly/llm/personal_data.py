"""Find and mask personal data, with DataFrame functions only.

Four kinds follow fixed patterns: e-mail and IP addresses, payment card and phone numbers.
Credentials have none, so they are learned without hand-made labels: three labelers (a
pattern, a gazetteer of telling words, the punctuation before) vote on every long run of
letters and digits in the corpus, expectation-maximisation estimates how reliable each
labeler is, and a logistic classifier of the run itself is trained on what they agree on.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Patterns of the fixed kinds, each matched from left to right without overlap. A match
# starts where a run of its characters starts, or right after the match before; loops over
# groups are possessive. Both keep matching linear, and within the stack, on any text.
EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
# 16 to 19 digits, single separators between them, not part of a longer such run.
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Four numbers of at most 255, leading zeros allowed.
IP_IN_RANGE = r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$"

# Runs that may be credentials: at least 16 letters and digits, one of them a digit.
CANDIDATE = r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{16,}+"
# Words before a run that speak for a credential, or for a harmless identifier.
SECRET_WORDS = "token|secret|password|passwd|pwd|api.?key|key|auth|bearer|credential"
HARMLESS_WORDS = "commit|sha|md5|hash|checksum|version|build|order|invoice|isbn|page|id"
# Characters before a match that the labelers see.
CONTEXT_CHARS = 30
# Parts that are put together at once.
RUN = 200

KINDS = ("email", "ip", "card", "phone", "secret")
SPANS = "array<struct<kind: string, start: bigint, end: bigint>>"
N_FEATURES = 5


@dataclass
class SecretModel:
    """Weights of the span classifier: a bias, then one per feature. ``reliability`` has
    each labeler's estimated share of right votes."""
    weights: tuple[float, ...]
    reliability: tuple[float, ...]


def find_personal_data(docs: DataFrame, model: SecretModel | None = None, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Personal data in every whole text: ``doc_id`` and ``spans``, an array of ``kind``,
    ``start`` and ``end`` (code points, end exclusive), by kind as in ``KINDS``, then start.

    Without ``model`` one is trained on ``docs``. Null and empty texts have no spans. Every
    input row returns a row, repeated ones and those without an id too; other columns are
    ignored.
    """
    model = model or train_secret_model(docs, text_column)
    return docs.select(F.col(id_column).alias("doc_id"), personal_spans(F.col(text_column), model).alias("spans"))


def mask_personal_data(docs: DataFrame, model: SecretModel | None = None,
                       text_column: str = "text") -> DataFrame:
    """Replace personal data in the text by its kind, as in ``<EMAIL>``. All rows and other
    columns stay as they are; null texts stay null."""
    model = model or train_secret_model(docs, text_column)
    text = F.col(text_column).cast("string")
    return docs.withColumn(text_column, masked(text, personal_spans(text, model)))


def personal_spans(text: Column, model: SecretModel) -> Column:
    """Spans of all kinds in ``text``."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    found = [
        _spans("email", occurrences(text, EMAIL)),
        _spans("ip", F.filter(occurrences(text, IP), lambda x: x["match"].rlike(IP_IN_RANGE))),
        _spans("card", F.filter(occurrences(text, CARD), lambda x: passes_luhn(_digits(x["match"])))),
        _spans("phone", F.filter(occurrences(text, PHONE), lambda x: F.length(_digits(x["match"])).between(8, 15))),
        _spans("secret", F.filter(occurrences(text, CANDIDATE), lambda x: _score(x["match"], model) > 0)),
    ]
    return F.concat(*found)


def occurrences(text: Column, pattern: str) -> Column:
    """Matches of ``pattern`` with their positions: an array of ``start``, ``end``,
    ``match`` and ``before`` (the characters between it and the previous match, at most
    ``CONTEXT_CHARS``).

    Matches are put between two control characters and the text is cut there, so positions
    are sums of lengths. Such characters in the text itself count as another one; no
    pattern here matches any.
    """
    plain = F.when(text.contains("\x01") | text.contains("\x02"),
                   F.translate(text, "\x01\x02", "\x03\x03")).otherwise(text)
    marked = F.split(F.regexp_replace(plain, pattern, "\x01$0\x02"), "\x01")
    kind = "array<struct<start: bigint, end: bigint, match: string, before: string>>"

    def from_parts(parts: Column) -> Column:
        """All parts but the first begin with a match and the mark after it."""
        def found(part: Column, at: Column) -> Column:
            match = F.substring_index(part, "\x02", 1)
            before = F.right(F.substring_index(F.get(parts, (at["number"] - 1).cast("int")), "\x02", -1), F.lit(CONTEXT_CHARS))
            return F.struct(at["start"].alias("start"), (at["start"] + F.length(match)).alias("end"),
                            match.alias("match"), before.alias("before"))

        lengths = F.transform(parts, lambda p, i: F.length(p) - F.when(i > 0, 1).otherwise(0))
        places = F.transform(_starts(lengths), lambda start, i: F.struct(start.alias("start"), i.alias("number")))
        return F.when(F.size(parts) == 1, F.array().cast(kind)).otherwise(F.slice(
            F.zip_with(parts, places, found), 2, F.size(parts)).cast(kind))

    return _once(marked, from_parts)


def _runs(values: Column) -> Column:
    """``values`` in runs. Adding to an array copies it, so long ones are made of short ones."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / RUN).cast("int")),
                       lambda k: F.slice(values, k * RUN + 1, RUN))


def _starts(lengths: Column) -> Column:
    """Where each of several parts starts that follow one another; there is at least one."""
    def place(done: Column, length: Column) -> Column:
        return F.struct((done["at"] + length).alias("at"), F.concat(done["all"], F.array(done["at"])).alias("all"))

    def total(run: Column) -> Column:
        return F.aggregate(run, F.lit(0).cast("bigint"), lambda done, length: done + length)

    begin = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<bigint>").alias("all"))

    def within(runs: Column) -> Column:
        firsts = F.aggregate(F.transform(runs, total), begin, place, lambda done: done["all"])
        inner = F.transform(runs, lambda run: F.aggregate(run, begin, place, lambda done: done["all"]))
        return F.flatten(F.zip_with(inner, firsts, lambda starts, first: F.transform(starts, lambda start: start + first)))

    return _once(_runs(lengths), within)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _spans(kind: str, found: Column) -> Column:
    return F.transform(found, lambda x: F.struct(F.lit(kind).alias("kind"), x["start"].alias("start"),
                                                 x["end"].alias("end"))).cast(SPANS)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a string of digits is right."""
    def value(digit: Column, place: Column) -> Column:
        doubled = digit.cast("int") * (1 + place % 2)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    values = F.transform(F.filter(F.split(F.reverse(digits), ""), lambda d: d != ""), value)
    return F.aggregate(values, F.lit(0), lambda total, v: total + v) % 10 == 0


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind; of overlapping spans the first counts."""
    def add(done: Column, span: Column) -> Column:
        piece = F.concat(F.substring(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int")),
                         F.lit("<"), F.upper(span["kind"]), F.lit(">"))
        return F.when(span["start"] < done["at"], done).otherwise(
            F.struct(span["end"].alias("at"), F.concat(done["pieces"], F.array(piece)).alias("pieces")))

    def add_run(done: Column, run: Column) -> Column:
        begin = F.struct(done["at"].alias("at"), F.array().cast("array<string>").alias("pieces"))
        return _once(F.aggregate(run, begin, add), lambda part: F.struct(
            part["at"].alias("at"), F.concat(done["pieces"], F.array(F.array_join(part["pieces"], ""))).alias("pieces")))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("pieces"))
    return _once(spans, lambda found: F.when(F.size(found) == 0, text).otherwise(F.aggregate(
        _runs(_ordered(found)), start, add_run, lambda done: F.concat(
            F.array_join(done["pieces"], ""), F.substring(text, (done["at"] + 1).cast("int"), F.length(text))))))


def _ordered(spans: Column) -> Column:
    return F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                              s["kind"].alias("kind"))))


def _votes(found: Column) -> list[Column]:
    """What each labeler says of a run: 1 for a credential, -1 against, 0 nothing."""
    match, before = found["match"], F.lower(found["before"])
    pattern = (F.when(match.rlike("^[0-9]+$"), -1)
               .when(match.rlike("^[0-9a-f]{32,}$") | match.rlike("^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9]).{20,}$"), 1).otherwise(0))
    gazetteer = (F.when(before.rlike(rf"\b(?:{SECRET_WORDS})\W*$"), 1)
                 .when(before.rlike(rf"\b(?:{HARMLESS_WORDS})\W*$"), -1).otherwise(0))
    context = F.when(before.rlike(r"[=:]\s*[\"']?$"), 1).when(before.rlike(r"[\p{L},.]\s$|/$"), -1).otherwise(0)
    return [pattern, gazetteer, context]


def _features(match: Column) -> list[Column]:
    """What the classifier sees of a run: kinds of characters and length."""
    return [match.rlike(p).cast("int") for p in
            ("^[0-9]+$", "^[0-9a-f]+$", "[a-z].*[A-Z]|[A-Z].*[a-z]", "^.{24,}$", "^.{32,}$")]


def _score(match: Column, model: SecretModel) -> Column:
    total = F.lit(model.weights[0])
    for weight, feature in zip(model.weights[1:], _features(match)):
        total = total + weight * feature
    return total


def train_secret_model(docs: DataFrame, text_column: str = "text") -> SecretModel:
    """Learn what credentials look like in ``docs`` from the labelers' votes on every run.

    Only counts of vote and feature patterns leave the cluster, of which there are at most
    27 x 32. Without any candidate the model finds nothing.
    """
    found = docs.select(F.explode(occurrences(F.coalesce(F.col(text_column).cast("string"), F.lit("")), CANDIDATE)).alias("x"))
    names = [f"v{i}" for i in range(3)] + [f"f{i}" for i in range(N_FEATURES)]
    values = [*_votes(F.col("x")), *_features(F.col("x.match"))]
    rows = (found.select(*(v.alias(n) for n, v in zip(names, values)))
            .groupBy(*names).count().orderBy(*names).collect())
    if not rows:
        return SecretModel((-1.0,) + (0.0,) * N_FEATURES, (0.5,) * 3)
    patterns = [(tuple(r[:3]), tuple(r[3:-1]), r["count"]) for r in rows]
    belief, reliability = estimate_labels([(votes, n) for votes, _, n in patterns])
    weights = _fit([(features, b, n) for (_, features, n), b in zip(patterns, belief)])
    return SecretModel(weights, reliability)


def estimate_labels(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 100) -> tuple[list[float], tuple[float, ...]]:
    """Probability that each counted pattern of votes is a true one, and each labeler's
    share of right votes, by expectation-maximisation from the majority vote."""
    belief = [1 / (1 + math.exp(-2 * sum(votes))) for votes, _ in patterns]
    for _ in range(rounds):
        total = sum(n for _, n in patterns)
        prior = (1 + sum(b * n for b, (_, n) in zip(belief, patterns))) / (2 + total)
        says: dict[tuple[int, int, int], float] = {}
        for labeler, truth in product(range(len(patterns[0][0])), (0, 1)):
            # One made-up right vote more than wrong ones: labelers beat chance.
            counts = {-1: 1.0 + (truth == 0), 0: 1.0, 1: 1.0 + (truth == 1)}
            for b, (votes, n) in zip(belief, patterns):
                counts[votes[labeler]] += n * (b if truth else 1 - b)
            for vote, count in counts.items():
                says[labeler, truth, vote] = count / sum(counts.values())
        odds = [math.log(prior / (1 - prior)) + sum(math.log(says[j, 1, v] / says[j, 0, v]) for j, v in enumerate(votes))
                for votes, _ in patterns]
        belief = [1 / (1 + math.exp(-max(-50.0, min(50.0, x)))) for x in odds]
    right = tuple((prior * says[j, 1, 1] + (1 - prior) * says[j, 0, -1])
                  / (1 - prior * says[j, 1, 0] - (1 - prior) * says[j, 0, 0]) for j in range(len(patterns[0][0])))
    return belief, right


def _fit(examples: Iterable[tuple[tuple[int, ...], float, int]], steps: int = 500) -> tuple[float, ...]:
    """Logistic regression on counted examples with soft labels."""
    examples = [((1, *features), label, n) for features, label, n in examples]
    total = sum(n for _, _, n in examples)
    weights = [0.0] * len(examples[0][0])
    for _ in range(steps):
        slope = [0.01 * w / total for w in weights]
        for features, label, n in examples:
            error = 1 / (1 + math.exp(-sum(w * f for w, f in zip(weights, features)))) - label
            for i, f in enumerate(features):
                slope[i] += error * f * n / total
        weights = [w - 1.0 * s for w, s in zip(weights, slope)]
    return tuple(weights)
