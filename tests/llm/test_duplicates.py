"""Repeated text, near documents, near embeddings and benchmark leaks against plain versions."""

from __future__ import annotations

import hashlib
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from fleetrecon.llm import linking, repeats
from fleetrecon.llm.benchmark_leaks import find_leaks
from fleetrecon.llm.embeddings import near_vectors
from fleetrecon.llm.jaccard import similar_documents
from fleetrecon.llm.repeats import remove_repeats


def made_up_texts(seed: int = 5) -> dict[int, str | None]:
    """Invented documents: random words, copies, edited copies, shared passages, and odd ones."""
    rng = random.Random(seed)

    def word() -> str:
        return "".join(rng.choice("abcdefgé") for _ in range(rng.randint(2, 7)))

    texts = {i: " ".join(word() for _ in range(rng.randint(1, 150))) for i in range(40)}
    passage = " ".join(word() for _ in range(30))
    for i in range(40, 60):
        words = texts[i - 40].split()
        words[rng.randrange(len(words))] = word()
        texts[i] = " ".join(words)
    for i in range(60, 75):
        texts[i] = f"{word()} {passage} {word()} " * rng.randint(1, 2)
    return texts | {75: None, 76: "", 77: "a" * 5000, 78: "a" * 300, 79: texts[3], 80: texts[3], 81: "one two"}


def frame(spark, texts):
    rows = [(i, t, "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id bigint, text string, bucket string").repartition(5)


def plain_removal(texts: dict[int, bytes], least: int) -> dict[int, tuple[int, int, str]]:
    first: dict[bytes, int] = {}
    for doc in sorted(texts):
        for i in range(len(texts[doc]) - least + 1):
            first.setdefault(texts[doc][i:i + least], doc)
    out = {}
    for doc, text in texts.items():
        gone = bytearray(len(text))
        for i in range(len(text) - least + 1):
            if first[text[i:i + least]] < doc:
                gone[i:i + least] = b"\x01" * least
        kept = bytes(t for t, g in zip(text, gone, strict=True) if not g)
        out[doc] = (sum(gone), len(bytes(gone).replace(b"\x00", b" ").split()), hashlib.sha256(kept).hexdigest())
    return out


def test_repeated_text_is_removed(spark):
    texts = made_up_texts()
    got = {r.doc_id: (r._removed, r._spans, hashlib.sha256(r._kept).hexdigest())
           for r in remove_repeats(frame(spark, texts)).collect()}
    assert got == plain_removal({i: (t or "").encode() for i, t in texts.items()}, 50)


def test_fragments_of_a_common_gram_are_dealt_out(spark, monkeypatch):
    texts = made_up_texts()
    passage = texts[60][:400]
    texts |= {i: f"{i * 7919} {passage} {i * 104729}" for i in range(100, 160)}
    search = repeats.bucket_repeats

    def bounded(docs, starts, sizes, grams, data, least):
        assert np.unique(grams, return_counts=True)[1].max(initial=0) < 20
        return search(docs, starts, sizes, grams, data, least)

    monkeypatch.setattr(repeats, "bucket_repeats", bounded)
    monkeypatch.setattr(repeats, "COMMON", 20, raising=False)
    monkeypatch.setattr(repeats, "SAMPLE", 1, raising=False)
    got = {r.doc_id: (r._removed, r._spans, hashlib.sha256(r._kept).hexdigest())
           for r in remove_repeats(frame(spark, texts)).collect()}
    assert got == plain_removal({i: (t or "").encode() for i, t in texts.items()}, 50)


def test_cutting_takes_little_memory():
    rng = np.random.default_rng(3)
    texts = [rng.integers(97, 123, 4000, np.uint8).tobytes().decode() for _ in range(500)]
    batch = pa.RecordBatch.from_pydict({"id": list(range(500)), "text": texts})
    tracemalloc.start()
    cut = list(repeats.cut_texts(batch, 50, np.zeros(0, np.uint64)))
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sum(int((part[3] - 49).sum()) for part in cut) == 500 * (4000 - 49)  # each window lies in one fragment
    assert most < 20 * 2_000_000


def shingle_sets(texts):
    sets = {}
    for i, t in texts.items():
        words = (t or "").lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    return sets


def test_similar_documents_are_linked(spark):
    texts = made_up_texts()
    sets = shingle_sets(texts)
    near = {i: {j for j in sets if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
            for i in sets}
    got = {r.doc_id: (r.n_links, r.class_id) for r in similar_documents(frame(spark, texts)).collect()}
    assert {i: n for i, (n, _) in got.items()} == {i: len(x) for i, x in near.items()}
    assert all(got[i][1] == got[j][1] <= min(i, j) for i in near for j in near[i])


def test_near_vectors_are_linked(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((30, 16))
    rows = [*base, *(base[:20] + 0.05 * rng.standard_normal((20, 16))), base[0] * 3, np.zeros(16), base[1]]
    vectors = [(i, v.tolist()) for i, v in enumerate(rows)] + [(90, None), (91, []), (92, [None] * 16), (93, [float("nan")] * 16)]
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>")).collect()}
    unit = np.array([v / max(np.linalg.norm(v), 1e-9) for v in rows])
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    assert len(got) == len(vectors) and all(got[i].n_links <= n for i, n in enumerate(near.sum(axis=1)))
    assert sum(r.n_links for r in got.values()) >= 0.9 * near.sum()
    assert all(got[i].n_links == 0 and got[i].kept for i in (51, 90, 91, 92, 93))
    assert got[52].component_id == 1 and got[50].component_id == 0


def test_pairs_at_the_threshold_are_found_in_a_large_table(spark):
    rng = np.random.default_rng(8)
    unit = rng.standard_normal((30_000, 64))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    one, other = unit[:5000], unit[5000:10_000]
    other = other - (one * other).sum(axis=1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    unit[5000:10_000] = 0.901 * one + np.sqrt(1 - 0.901**2) * other
    table = pa.table({"vec_id": np.arange(len(unit)), "embedding": pa.FixedSizeListArray.from_arrays(unit.ravel(), 64).cast(pa.list_(pa.float64()))})
    got = near_vectors(spark.createDataFrame(table)).where("n_links > 0").toPandas()
    assert 2 * 5000 * 0.997 <= got.n_links.sum() <= 2 * 5000
    assert set(got.component_id) <= set(range(5000))


@pytest.mark.parametrize("block_rows", [1024, 2])
def test_chain_of_links_is_one_class(spark, monkeypatch, block_rows):
    monkeypatch.setattr(linking, "BLOCK_ROWS", block_rows)
    places = {1: 0, 3: 1, 4: 2, 2: 3, 5: 9, 6: 10}  # neighbours are linked: 1-3, 3-4, 4-2 and 5-6
    members = spark.createDataFrame([(7, i) for i in places], "bucket bigint, id bigint")
    items = spark.createDataFrame([(i, 1, p) for i, p in places.items()], "id bigint, weight bigint, content int")

    def neighbours(one, two):
        a, b = (np.array([int(x) for x in side]) for side in (one, two))
        return np.abs(a[:, None] - b[None, :]) <= 1

    counts = linking.link_counts(members, items, lambda c: [str(x).encode() for x in c.to_pylist()], neighbours)
    classes = spark.createDataFrame([(i, 1) for i in places], "first_id bigint, copies bigint")
    got = {r.first_id: (r.n_links, r.component_id) for r in linking.link_summary(classes, counts).collect()}
    assert got == {1: (1, 1), 3: (2, 1), 4: (2, 1), 2: (1, 1), 5: (1, 5), 6: (1, 5)}


@pytest.mark.parametrize("block", [2_000_000, 40])
def test_benchmark_items_are_found_in_long_documents(spark, block):
    texts = made_up_texts()
    items = {1: " ".join(texts[7].split()[:25]), 2: "not in any of the documents at all", 3: None, 4: "", 5: "one two"}
    texts[90] = f"{' '.join(texts[8].split() * 40)} {items[1].upper()}! {texts[9]}"
    sets, wanted = shingle_sets({i: (t or "").replace("!", "").lower() for i, t in texts.items()}), shingle_sets(items)
    expected = {(d, i) for d in sets for i in wanted if wanted[i] and len(wanted[i] & sets[d]) >= 0.8 * len(wanted[i])}
    found = find_leaks(frame(spark, texts), spark.createDataFrame(list(items.items()), "item_id bigint, text string"),
                       block_shingles=block)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
    assert (90, 1) in expected


def test_empty_tables(spark):
    docs = frame(spark, {}).limit(0)
    assert remove_repeats(docs).count() == similar_documents(docs).count() == 0
    assert near_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0
    assert find_leaks(docs, spark.createDataFrame([], "item_id bigint, text string")).count() == 0
