"""Classifiers on held-out rows; token files, archives and pieces by exact round trips."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa

from fleetrecon.llm import language, quality, token_files, web_archive
from fleetrecon.llm.main_text import default_model, extract
from fleetrecon.llm.pieces import Encoder, Vocabulary, boundary_states, decode, encode_and_decode, model_path, with_space

# invented texts with odd characters
TEXTS = ["The cat's  hat, 2024!", None, "", " ", "naïve Ünïcode\n\n日本語 x", "a" * 9000, "\x01 mark \x01\x01", "word " * 5000]


def test_frequency_coder_round_trip():
    rng = np.random.default_rng(1)
    for tokens in (rng.zipf(1.3, 70_000) % 5000, np.full(9, 7), rng.integers(0, 3, 1)):
        tokens = tokens.astype(np.uint32)
        table = token_files.FrequencyTable(*np.unique(tokens, return_counts=True))
        table = token_files.FrequencyTable.from_bytes(table.to_bytes())
        assert (table.decode(table.encode(tokens), len(tokens)) == tokens).all()


def test_token_files_hold_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string").repartition(3)
    tokens = token_files.tokenize(docs, path).persist()
    got = {r.doc_id: r for r in token_files.token_index(spark, token_files.write_token_files(tokens)).collect()}
    start = 0
    for i, text in enumerate(TEXTS):
        ids = np.array(Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [2], np.uint32)
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_words_have_the_ids_of_the_whole_tokenizer():
    encoder = token_files.word_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = random.Random(5)  # invented words of many scripts, some with letters that change when lower-cased
    pools = ["abcXYZ", "aéÀßñÿĀőŁ", "aΩςΣжЖЇ", "İIıŉǅ", "éa乌ا한ﬁ", "ab'sé,.!9", "e\u0301aª"]
    words = ["".join(rng.choice(pool) for _ in range(rng.randint(1, 9))) for pool in pools for _ in range(400)]
    got = [np.frombuffer(x, encoder.kind).tolist() for x in encoder.encode(pa.array(words))]
    assert got == encoder.ids(words)


def test_words_before_marks_are_learned_once():
    encoder = token_files.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["alpha! alpha? alpha;alpha%%% alpha café: café) café", "a<|endoftext|>!b ×, a×! a÷- it's! it!'s é\u0301, A\u0301."]
    assert [np.frombuffer(x, encoder.kind).tolist() for x in encoder.encode(pa.array(texts))] == encoder.ids(texts)
    assert {w for w in encoder.known if w.startswith((b"alpha", b"caf"))} == {b"alpha", "café".encode()}


def test_archives_read_back(spark):
    pages = [(i, f"http://a.example/{i} b", t) for i, t in enumerate([*TEXTS, *TEXTS[:3]])] + [(99, None, "x"), (None, "u", "x")]
    folder = web_archive.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"))
    got = {r.page_id: r for r in web_archive.archive_index(spark, folder).collect()}
    assert len(got) == len(pages)
    assert [got[i].refers_to for i in (1, 2, 8, 9, 10, 99, None)] == [None, 1, 0, 1, 1, None, None]
    assert all(got[i].payload_bytes == len((t or "").encode()) for i, _, t in pages)
    empty = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert web_archive.archive_index(spark, web_archive.write_archives(empty)).count() == 0


def test_chunks_give_the_same_score_as_whole_texts():
    v = Vocabulary(model_path())
    rng = random.Random(2)
    for text in [with_space(t) for t in TEXTS[:-1] if t] + ["".join(rng.choice("abthe ▁") for _ in range(700))]:
        whole = v.encode(text)
        names = {i: p for p, i in v.ids.items()}
        score = [sum(v.score[names[i]] for i in ids if i in names) for ids in (whole, Encoder(v).encode_all([text])[0])]
        for size in (17, 100):
            chunks = [(text[k:k + size], text[k + size:k + size + v.longest]) for k in range(0, len(text), size)]
            states = boundary_states([v.matrix(*c) for c in chunks[:40]])
            ids = [i for c, a, b in zip(chunks[:40], states[:-1], states[1:], strict=True)
                   for i in Encoder(v).encode_chunk(*c, a, b)]
            if len(chunks) <= 40:
                score.append(sum(v.score[names[i]] for i in ids if i in names))
                assert decode(pa.array([ids, []], pa.list_(pa.int32())), pa.array(v.texts, pa.large_binary())) == [text[1:], ""]
        assert np.allclose(score, score[0])


def test_parts_solved_together_equal_single_searches():
    v = Vocabulary(model_path())
    rng = random.Random(3)  # invented words, some with characters that are in no piece
    parts = ["".join(rng.choice("abehtinsö.,ß語\x00\U0001f9ff") for _ in range(rng.choice([1, 2, 7, 30, 300]))) for _ in range(900)]
    assert [np.frombuffer(x, np.int32).tolist() for x in v.encode_parts(parts)] == [v.encode(p) for p in parts]
    assert v.encode_parts([]) == []


def test_pieces_round_trip(spark):
    texts = [*TEXTS, "long text " * 4000]
    got = encode_and_decode(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == {i: t or "" for i, t in enumerate(texts)}


def labelled_texts(n: int = 400) -> list[tuple[int, str, str, int]]:
    """Invented documents of two made-up languages; shouting with symbols is of low quality."""
    rng, rows = random.Random(4), []
    for i in range(n):
        lang, letters = rng.choice([("aa", "aeioubcd"), ("bb", "éüxyzkwq")])
        text = " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(60))
        good = int(rng.random() < 0.7)
        rows.append((i, text if good else text.upper().replace(" ", "!! ### "), lang, good))
    return rows


def test_quality_and_language_on_held_out_documents(spark):
    rows = labelled_texts()
    docs = spark.createDataFrame([(i, t, lang) for i, t, lang, _ in rows] + [(900, None, None), (901, "12 34", "aa")],
                                 "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(i, q) for i, _, _, q in rows], "doc_id bigint, quality int")
    trees = quality.fit_quality(quality.document_statistics(docs), quality.training_labels(labels))
    kept = {r.doc_id for r in quality.keep_good_documents(docs, trees).collect()} - {900, 901}
    assert kept == {i for i, _, _, q in rows if q}
    known = language.language_profiles(docs.where(quality.fold("doc_id", 4) != 2))
    got = {r.doc_id: r for r in language.identify_languages(docs, known).collect()}
    assert np.mean([got[i].lang_pred == lang for i, _, lang, _ in rows]) > 0.98
    assert got[900].lang_pred == got[901].lang_pred == "und" and got[900].score == 0
    none = quality.Trees(np.zeros((0, 1)), np.zeros(0))
    assert none.score(quality.statistics(pa.array(["x", None]))).tolist() == [0.5, 0.5]


def test_main_text_leaves_out_what_surrounds_it():
    model = tuple(x.tolist() for x in default_model())
    page = ("<title>t</title><nav><a>Home</a></nav><article><h1>A  &amp; b</h1><p>One <b>two</b>.<p>Three<br>four"
            "<script>var x='</p>'</script></article><section class=comments><p>I like it</p></section><footer>end</footer>")
    assert extract(page, model) == "A & b One two. Three four"
    assert extract("", model) == ""
    assert extract("<article><p>" + "x \n y " * 3, model) == "x y x y x y"
