"""Operations on texts against plain versions of the same rules. All rows are made up."""

from __future__ import annotations

import gc
import os
import random
import re
import weakref
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderly.llm import language, near_duplicates
from orderly.llm.decontamination import benchmark_matches, drop_contaminated, least_edits
from orderly.llm.language import drop_unidentified, train_language_model, with_language
from orderly.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from orderly.llm.packing import first_fit_decreasing, pack_documents
from orderly.llm.personal_data import find_personal_data, mask_personal_data, train_secret_model
from orderly.llm.tokenizing import piece_tokenizer
from orderly.llm.toxicity import train_toxicity_model, with_toxicity

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
EMPTY = "doc_id long, text string, extra long"


def words(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n)]


def shingles(text: str | None) -> frozenset:
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return frozenset(tuple(w[i:i + 5]) for i in range(len(w) - 4)) if len(w) >= 5 else frozenset([tuple(w)] if w else [])


def groups(texts: dict[int, str | None]) -> dict[int, int]:
    sets = {k: shingles(t) for k, t in texts.items()}
    group = {k: k for k in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if group == {k: group[g] for k, g in group.items()}:
            break
    return group


@pytest.fixture(scope="module")
def copies() -> dict[int, str | None]:
    """Exact and near copies of texts of many lengths, and a passage that many share."""
    rng = random.Random(4)
    passage = words(60, 99)
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n ", 3: "a b", 4: "A  B", 5: "a b c", 6: "a " * 400}
    for n, size in enumerate((6, 9, 30, 80, 300)):
        base = words(size, n)
        for k in range(8):
            copy = list(base)
            for _ in range(k % 4 * size // 60 + (k == 7)):
                copy[rng.randrange(size)] = f"edit{rng.random()}"
            texts[10 + 10 * n + k] = " ".join(copy).upper() if k == 1 else " ".join(copy)
    for k in range(15):
        texts[100 + k] = " ".join(words(70, 1000 + k) + passage)
    return texts


def test_near_duplicate_groups_equal_brute_force(spark, copies):
    df = spark.createDataFrame([(k, t, 0) for k, t in copies.items()], EMPTY)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_groups(df).collect()}
    want = groups(copies)
    assert got == {k: (len(shingles(t)), want[k]) for k, t in copies.items()}
    kept = {r["doc_id"] for r in drop_near_duplicates(df.unionByName(df.filter("doc_id = 3"))).collect()}
    assert kept == {k for k in copies if want[k] == k}


def test_lists_meet_the_groups_once_however_often_they_are_read(spark, copies, monkeypatch):
    read = []
    pairs = near_duplicates._pairs_between_groups
    monkeypatch.setattr(near_duplicates, "_pairs_between_groups", lambda lists, *a: read.append(lists) or pairs(lists, *a))
    monkeypatch.setattr(near_duplicates, "FEW_COMPARISONS", -1)  # compare with typical members first
    df = spark.createDataFrame([(k, t, 0) for k, t in copies.items()], EMPTY)
    got = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(df).collect()}
    assert got == groups(copies)
    assert "Join" not in read[0]._jdf.queryExecution().optimizedPlan().toString()


def test_myers_distance_equals_dynamic_programming():
    rng = random.Random(2)
    for _ in range(500):
        item, text = ([rng.randrange(4) for _ in range(rng.randint(low, 12))] for low in (1, 0))
        row = [0] * (len(text) + 1)
        for i, x in enumerate(item, 1):
            new = [i]
            for j, y in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        places = defaultdict(int)
        for i, x in enumerate(item):
            places[x] |= 1 << i
        assert least_edits(text, places, len(item))[0] == min(row)


def test_edited_benchmark_items_are_found_and_clean_texts_kept(spark):
    item, other = words(30, 1), words(300, 2)
    edited = item[:7] + ["new"] + item[8:20] + item[21:]
    far = [w if i % 3 else "x" for i, w in enumerate(item)]
    rows = [(1, " ".join(other[:50] + item + other[50:]), 0), (2, "! ".join(other + edited).upper(), 0),
            (3, " ".join(far), 0), (4, " ".join(other), 0), (5, None, 0), (6, "", 0), (None, " ".join(item), 0)]
    docs = spark.createDataFrame(rows, EMPTY)
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "..."), (7, " ".join(item))], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["edits"]) for r in benchmark_matches(docs, items).collect()}
    assert found == {(1, 7, 0), (2, 7, 2), (None, 7, 0)}
    assert {r["doc_id"] for r in drop_contaminated(docs, items).collect()} == {3, 4, 5, 6}
    assert benchmark_matches(docs.limit(0), items).count() == 0


def test_large_benchmarks_are_searched_portion_by_portion(spark, monkeypatch):
    monkeypatch.setattr("orderly.llm.decontamination.PASS_CHARS", 200)
    texts = [(k, " ".join(words(12, 100 + k))) for k in range(8)]
    items = spark.createDataFrame(texts, "item_id long, text string")
    docs = spark.createDataFrame([*texts, (50, "nothing of it")], "doc_id long, text string")
    found, kept = benchmark_matches(docs, items), drop_contaminated(docs, items)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} >= {(k, k) for k in range(8)}
    assert [r["doc_id"] for r in kept.collect()] == [50]
    for result in (found, kept):  # only the last portion is still part of the plan
        assert result._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1


def test_personal_data_equals_plain_patterns(spark):
    rng = random.Random(3)
    parts = ["4111111111111111", "4111 1111 1111-1111", "1.2.3.4", "300.1.1.1", "a@b.c", "x_d@e-f.g", "+1 (22) 333-4444",
             ".", " ", "-", "7", "@", "_", "  ", "é", "+", "\x01", "😀"]
    texts = {i: "".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for i in range(800)}
    texts |= {900: None, 901: "1" * 50_000, 902: "a@b" + ".c" * 20_000}
    docs = spark.createDataFrame([(k, t, 0) for k, t in texts.items()], EMPTY)
    got = {r["doc_id"]: [tuple(s) for s in r["spans"] if s["kind"] != "secret"]
           for r in find_personal_data(docs, train_secret_model(docs)).collect()}
    assert got.pop(901) == [] and got.pop(902) == [("email", 0, 40_003)]
    assert got == {k: plain_personal_data(texts[k] or "") for k in got}


def plain_personal_data(text: str) -> list[tuple[str, int, int]]:
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
                "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
                "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def right(kind: str, match: str) -> bool:
        digits = [int(d) for d in re.sub("[^0-9]", "", match)]
        luhn = sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in match.split(".")),
                "card": 16 <= len(digits) <= 19 and luhn, "phone": 8 <= len(digits) <= 15}[kind]

    return [(k, m.start(), m.end()) for k, p in patterns.items() for m in re.finditer(p, text) if right(k, m[0])]


def test_masking_learns_credentials_and_keeps_other_runs(spark):
    rng = random.Random(8)
    token = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(40))  # made-up credentials
    rows = [(i, f'say token = "{token()}" or order {rng.randrange(10**17, 10**18)} to a@b.org.', 0) for i in range(40)]
    texts = [r["text"] for r in mask_personal_data(spark.createDataFrame(rows, EMPTY)).collect()]
    assert all(re.fullmatch(r'say token = "<SECRET>" or order (\d{18}|<CARD>) to <EMAIL>\.', t) for t in texts)


def test_tokens_lie_in_exactly_one_piece(spark):
    rng = random.Random(6)
    texts = {i: " ".join(words(rng.choice((0, 3, 50, 900)), i)) for i in range(60)} | {
        70: None, 71: "</s> <|endoftext|> é́ İ  x\ty\n", 72: " ".join(words(9000, 5))}
    docs = spark.createDataFrame([(k, t, 0) for k, t in texts.items()] + [(None, "a b", 0)] * 3, EMPTY)
    pieces = pack_documents(docs, TOKENIZER, group_bytes=20_000).toPandas()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    for doc_id, own in pieces[pieces["doc_id"].notna()].sort_values("start").groupby("doc_id"):
        ids = np.concatenate([np.frombuffer(i, "<u4") for i in own["token_ids"]]).tolist()
        assert ids == tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [2]
    assert pieces["doc_id"].isna().sum() == 3
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 4096


def test_empty_and_repeated_rows_are_packed_in_bounded_groups(spark):
    rows = [(k, None, 0) for k in range(2000)] + [(None, "a b", 0)] * 2000 + [(None, None, 0)] * 2000
    pieces = pack_documents(spark.createDataFrame(rows, EMPTY), TOKENIZER, group_bytes=60_000)
    sizes = [r["count"] for r in pieces.groupBy(F.shiftright("sequence_id", 32)).count().collect()]
    assert sum(sizes) == 6000 and max(sizes) < 900


def test_first_fit_decreasing_equals_trying_each_sequence():
    lengths = np.random.default_rng(1).integers(1, 101, 400)
    free, want = [], np.empty(400, int)
    for i in np.argsort(-lengths, kind="stable"):
        at = next((k for k, room in enumerate(free) if room >= lengths[i]), len(free))
        free += [100] * (at == len(free))
        free[at] -= lengths[i]
        want[i] = at
    assert (first_fit_decreasing(lengths, 100)[0] == want).all()


@pytest.fixture(scope="module")
def spoken(spark):
    """Made-up languages: one with words of a to e, one of f to j."""
    rng = random.Random(9)
    say = lambda letters, n: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(n))
    rows = [(i, say("abcde" if i % 2 else "fghij", 30), "x" if i % 2 else "y") for i in range(200)]
    mixed = [(900, say("abcde", 30) + " " + say("fghij", 10), None), (901, None, "x"), (902, "12 !?", "x"), (903, "", None)]
    return spark.createDataFrame(rows + mixed, "doc_id long, text string, lang string")


def test_language_of_unseen_and_switching_texts(spoken):
    model = train_language_model(spoken.filter("doc_id < 100"))
    got = {r["doc_id"]: (r["lang"], r["language"]) for r in with_language(spoken, model).filter("doc_id >= 100").collect()}
    assert all(found["language"] == lang for k, (lang, found) in got.items() if k < 900)
    assert got[900][1]["language"] == "x" and abs(got[900][1]["score"] - 0.75) < 0.06
    assert [got[k][1]["language"] for k in (901, 902, 903)] == ["und"] * 3
    assert drop_unidentified(spoken, model).count() == 201
    nothing = train_language_model(spoken.limit(0))
    assert with_language(spoken.limit(0), nothing).count() == 0


def test_a_worker_gives_up_its_tokenizer_for_the_next_step(spoken):
    """A job's steps share Python workers, whose memory what each step keeps would fill."""
    with open(TOKENIZER, encoding="utf-8") as file:
        definition = file.read()
    tokenizer = weakref.ref(piece_tokenizer(definition))
    assert piece_tokenizer(definition) is tokenizer()  # kept from task to task
    label = language._labeller(train_language_model(spoken)).func
    assert label(pa.array(["abcde", None])).field("language").to_pylist() == ["x", "und"]
    gc.collect()
    assert tokenizer() is None


def test_every_language_that_occurs_is_learned(spark):
    """Made-up languages of five words each; the last has a single text."""
    rng = random.Random(12)
    say = lambda k: " ".join(chr(0x4E00 + 5 * k + rng.randrange(5)) * 2 for _ in range(20))
    rows = [(say(k), f"l{k}") for k in range(80) for _ in range(60 if k < 79 else 1)]
    spoken = spark.createDataFrame(rows, "text string, lang string")
    found = with_language(spoken, train_language_model(spoken))
    assert found.filter("language.language != lang").count() == 0


def test_toxicity_of_unseen_texts(spark):
    rng = random.Random(10)
    vocabulary = words(400, 3)
    rows = [(i, " ".join(rng.choices(vocabulary, k=40) + ["vilest", "insulting"] * (i % 5 == 0)), 0) for i in range(1000)]
    docs = spark.createDataFrame(rows + [(5000, None, 0), (5001, "", 0)], EMPTY)
    model = train_toxicity_model(docs.filter("doc_id < 500 and doc_id % 5 = 0"), docs.filter("doc_id < 500 and doc_id % 3 = 0"), 0.2)
    scores = dict(with_toxicity(docs, model).filter("doc_id >= 500").select("doc_id", F.col("toxicity")).collect())
    assert all((scores[k] >= 0.7) == (k % 5 == 0) for k in range(500, 1000))
    assert scores[5000] == scores[5001] < 0.5
    assert with_toxicity(docs.limit(0), train_toxicity_model(docs.limit(0), docs, 0.2)).count() == 0
