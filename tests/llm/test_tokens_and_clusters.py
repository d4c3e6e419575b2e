"""Token files, aligned tokenisers and exact clustering against plain versions.
All texts and vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import tempfile
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import fs
from tokenizers import Tokenizer

from orderly.llm.centroids import cluster_vectors, nearest_centroids
from orderly.llm.ranges import file_per_task
from orderly.llm.token_alignment import Aligner, align_tokenizers, with_link_counts
from orderly.llm.token_files import TokenFile, pack_ids, read_token_files, unpack_ids, write_token_files
from orderly.llm.tokenizing import PieceTokenizer

ODD_TEXTS = [None, "", " ", "  a", "a\x00b", "▁x", "é日本 \n\n x", "</s> <unk> <s> hi", "<|endoftext|>", "​🙂🙂 ok", "ﬁ ½",
             "don't 'tis it's", "“quoted” — x", "a  b　 c", "x,y.z 12.5 a1b2 !!!", "\n", "word " * 3000, "z" * 5000]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_whole_texts(name):
    rng = random.Random(3)
    texts = ODD_TEXTS + ["".join(rng.choices("aB ,.'s \n\t 　é0!\x1f\x85​Zß", k=rng.randint(1, 30))) for _ in range(3000)]
    with open(tokenizer_file(name), encoding="utf-8") as file:
        tokenizer = PieceTokenizer(file.read(), cached=500)
    plain = reference(name)
    for at in range(0, len(texts), 100):
        part = pa.array(["left out", *texts[at:at + 100]], pa.string()).slice(1)
        ids, ends = tokenizer.encode(part)
        for number, text in enumerate(part.to_pylist()):
            assert ids[ends[number]:ends[number + 1]].tolist() == plain.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("bits", [1, 5, 16, 17, 31, 32])
def test_packed_ids_take_their_bits_and_come_back(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 999).astype(np.uint32)
    data = pack_ids(ids, bits)
    assert len(data) == -(-999 * bits // 8) and (unpack_ids(data, 999, bits) == ids).all()


def test_token_files_hold_all_documents_in_order(spark):
    rows = [(i * 7 % 500, f"text {i} " * (i % 9), "extra") for i in range(400)]
    rows += [(1 << 60, "far away", "x"), (3, "again", "x"), (3, "again", "x")]
    rows += [(None if i % 3 == 0 else 1000 + i, t, "x") for i, t in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    contents = []
    for source in (docs, docs.repartition(5)):
        folder = tempfile.mkdtemp(prefix="orderly-tokens-") + "/files"
        manifest = write_token_files(source, tokenizer_file("byte_bpe_50k.json"), folder, range_bytes=4000, file_bytes=1)
        contents.append({f: open(os.path.join(folder, f), "rb").read() for f in os.listdir(folder) if f.startswith("tokens-")})
        assert manifest.count() == len(contents[-1]) > 4
    assert contents[0] == contents[1]
    plain = reference("byte_bpe_50k.json")
    got = read_token_files(spark, folder).orderBy("start").collect()
    want = Counter((i, *plain.encode(t or "", add_special_tokens=False).ids, 2) for i, t, _ in rows)
    assert Counter((r["doc_id"], *np.frombuffer(r["token_ids"], "<u4").tolist()) for r in got) == want
    ids = [-1 if r["doc_id"] is None else r["doc_id"] for r in got]
    assert ids == sorted(ids)
    assert [r["start"] for r in got] == np.cumsum([0, *(r["n_tokens"] for r in got[:-1])]).tolist()

    name = max(contents[0], key=lambda f: len(contents[0][f]))
    with TokenFile(fs.LocalFileSystem(), f"{folder}/{name}") as file:
        whole = file.ids(0, file.tokens)
        for start, stop in ((0, 1), (5, 5), (file.tokens - 3, file.tokens), (file.tokens // 3, file.tokens // 2)):
            assert (file.ids(start, stop) == whole[start:stop]).all()
        assert file.document(0)[-1] == 2
    empty = tempfile.mkdtemp(prefix="orderly-tokens-") + "/files"
    assert write_token_files(docs.limit(0), tokenizer_file("byte_bpe_50k.json"), empty).count() == 0
    assert read_token_files(spark, empty).count() == 0


def test_files_are_read_in_a_task_each(spark):
    files = file_per_task(spark.createDataFrame([(f"f{i}",) for i in range(9)], "file string").coalesce(1))
    assert sorted(map(len, files.rdd.glom().collect())) == [1] * 9


def plain_alignment(aligner: Aligner, text: str | None) -> tuple:
    """Every pair of tokens compared, and groups cut where both sides end."""
    nothing = 0, 0, 0, 0, "", Counter()
    if not text:
        return nothing
    a_ids = aligner.a_tokenizer.tokenizer.encode(" " + text, add_special_tokens=False).ids
    b_ids = aligner.b_tokenizer.encode(text)
    sides = []
    for ids, side in ((a_ids, aligner.a), (b_ids, aligner.b)):
        if b"".join(side.tokens[i] for i in ids) != (" " + text).encode():
            return nothing
        ends = np.cumsum([len(side.tokens[i]) for i in ids]).tolist()
        sides.append(list(zip(ids, [0, *ends], ends)))
    ends = sorted({end for *_, end in sides[0]} & {end for *_, end in sides[1]})
    groups = [[[i for i, start, end in side if begin <= start and end <= stop] for side in sides]
              for begin, stop in zip([0, *ends], ends)]
    links = Counter((a, b) for a, a_start, a_end in sides[0] for b, b_start, b_end in sides[1] if a_start < b_end and b_start < a_end)
    return (len(a_ids), len(b_ids), len(groups), links.total(),
            ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups), links)


def test_aligned_tokens_match_a_plain_comparison(spark):
    rng = random.Random(4)
    words = ["alignment", "Tokenisierung", "été", "naïve", "日本", "x", "12.5", "\n", "  ", "don't", "🙂", "unbelievably"]
    texts = [t for t in ODD_TEXTS if len(t or "") < 1000] + [" ".join(rng.choices(words, k=rng.randint(1, 25))) for _ in range(80)]
    rows = [(None if i % 40 == 1 else i // 2, t, 0) for i, t in enumerate(texts)] + [(7, "twice the same", 0)] * 2
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as a, open(tokenizer_file("piece_bpe_32k.model"), "rb") as b:
        aligner = Aligner(a.read(), b.read())
    plain = [(i, plain_alignment(aligner, text)) for i, text, _ in rows]
    documents = Counter(pair for _, (*_, links) in plain for pair in links)
    most: dict[int, int] = {}
    for (a_id, _), count in documents.items():
        most[a_id] = max(most.get(a_id, 0), count)
    want = Counter((i, *result, sum(n for (a_id, b_id), n in links.items() if documents[a_id, b_id] == most[a_id]),
                    sum(n * documents[pair] for pair, n in links.items())) for i, (*result, links) in plain)
    docs = spark.createDataFrame(rows, "doc_id long, text string, links int")
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    got = with_link_counts(align_tokenizers(docs, *files)).select(*columns).collect()
    assert Counter(tuple(r) for r in got) == want
    digests = align_tokenizers(docs, *files, groups=False).select("groups").distinct().collect()
    assert {r[0] for r in digests} == {hashlib.sha256(g.encode()).hexdigest() if g else "" for _, (*_, g, _) in plain}
    assert with_link_counts(align_tokenizers(docs.limit(0), *files)).count() == 0


@pytest.mark.parametrize("count, dimensions, spread", [(8, 64, 3000), (5, 3, 2), (50, 2, 30), (1, 4, 5), (30, 8, 200)])
def test_nearest_centroids_match_all_distances(count, dimensions, spread):
    rng = np.random.default_rng(count)
    for size in (0, 1, 5000):
        centroids, vectors = rng.integers(-spread, spread, (count, dimensions)), rng.integers(-spread, spread, (size, dimensions))
        every = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        cluster, distance = nearest_centroids(vectors, centroids)
        assert (cluster == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_clusters_match_a_plain_version(spark):
    rng = random.Random(6)
    rows = [(i, [rng.randint(-9, 9) for _ in range(3)]) for i in range(300)] + [(7, [1, 2, 3])] * 150
    odd = [(900, None), (901, [1, None, 2]), (902, [1, 2]), (903, []), (904, [1 << 40, 0, 0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>").repartition(4)
    seeds = sorted(rows, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [list(v) for _, v in seeds[:5]]

    def nearest(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(4):
        members = [[] for _ in centroids]
        for _, v in rows:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    placed = [(i, *nearest(v)) for i, v in rows]
    inertia = Counter()
    for _, distance, c in placed:
        inertia[c] += distance
    want = Counter((i, c, d, inertia[c], inertia.total(), tuple(centroids[c])) for i, d, c in placed)
    got = cluster_vectors(vectors, clusters=5, rounds=4, seed=3, dimensions=3).collect()
    assert Counter((*r[:-1], tuple(r[-1])) for r in got) == want
    assert cluster_vectors(vectors.limit(0), clusters=5, rounds=4).count() == 0
    assert cluster_vectors(vectors.filter("vec_id = 3"), clusters=5, rounds=4).count() == 1
