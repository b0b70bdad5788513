"""Main text of awkward pages, names of binary files, and the corpus pipeline on a small corpus."""

from __future__ import annotations

import itertools
import math
import random
import time

import numpy as np
import pytest

import corpus_pipeline
from fleetrecon.llm.frame_files import file_name
from fleetrecon.llm.main_text import default_model, extract, marginals
from fleetrecon.llm.repeats import remove_repeats

ARTICLE = "<article><h1>Title</h1><p>One two three.</p></article>"


@pytest.mark.parametrize("before", [
    "<script>for(i=0;i<n;i++){x('</p>')}</script>", "<script>if (a<b && c>d) s = \"it's\";</script >", "<!-- <article> it's -->",
    "<style>a<b{}</style>", "<nav><button>Menu</nav>", "<button>Menu", "<select><option>A<option selected>B", "<svg><path d='M<1'></svg>",
    "<noscript>", "<script><!-- <b </script>", "<form><select><option>A</select><button>Go</button></form>"])
def test_article_survives_what_stands_before_it(before):
    model = tuple(x.tolist() for x in default_model())
    assert extract(f"<body>{before}{ARTICLE}<footer>end</footer></body>", model) == "Title One two three."


def test_deep_nesting_takes_time_in_proportion():
    model = tuple(x.tolist() for x in default_model())
    begun = time.time()
    extract("<div><i>" * 50_000 + "x" + "</b>" * 50_000 + "<svg>" * 1000 + "</span></i>" * 50_000, model)
    assert time.time() - begun < 30


def test_messages_give_the_marginals_of_full_enumeration():
    rng = random.Random(9)
    for n in (1, 2, 5, 8):
        parent = [-1, *[rng.randrange(i) for i in range(1, n)]]
        odds, pair = [rng.gauss(0, 2) for _ in range(n)], [[rng.gauss(0, 1) for _ in range(2)] for _ in range(2)]
        total, content = 0.0, np.zeros(n)
        for state in itertools.product((0, 1), repeat=n):
            weight = math.exp(sum(o for o, s in zip(odds, state, strict=True) if s)
                              + sum(pair[state[parent[i]]][state[i]] for i in range(1, n)))
            total, content = total + weight, content + weight * np.array(state)
        assert np.allclose(marginals(parent, odds, pair)[0], content / total)


def test_file_names_sort_as_their_numbers():
    parts = [f"part-{k:05d}-0a-c000.txt" for k in (9, 10_000, 100_000, 1_000_001)]
    names = [file_name(p, ".x") for p in parts]
    assert names == sorted(set(names))


def test_repeats_with_clashing_columns_and_whole_characters(spark):
    shared = "é passage that both of the documents have, word for word é"
    rows = [(1, f"First. {shared}", 1, 1), (2, f"� x{shared}� y", 2, 2)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, _id int, _starts int")
    got = {r.doc_id: r for r in remove_repeats(docs, prefix="__", characters=True).collect()}
    assert got[1]["__kept"].decode() == rows[0][1] and got[2]["__kept"].decode() == "� x� y"


def test_pipeline_drops_what_it_should_and_keeps_the_rest(spark, scratch):
    """A small corpus made up for this test, with planted copies, shouting, a shared passage and a benchmark item."""
    rng = random.Random(10)

    def text(n: int = 120) -> str:
        return " ".join("".join(rng.choice("abcdeinorst") for _ in range(rng.randint(2, 8))) for _ in range(n)) + "."

    docs = {i: text() for i in range(200)}
    docs |= {200 + i: text().upper().replace(" ", "!! ### ") for i in range(80)}  # low quality
    docs |= {300: docs[3], 301: docs[4].replace(" ", "  ", 3) + " end", 302: None, 303: ""}
    passage, item = text(40), text(30)
    docs |= {304: f"{text()} {passage} �", 305: f"{text()} {passage} z � {text()}", 306: f"{text()} {item} {text()}"}
    labels = [(i, int(i < 200), 0) for i in [*range(100), *range(200, 280)]]
    for name, rows, schema in (
            ("documents", [(i, t, "en", "s", len(t or ""), 7) for i, t in docs.items()],
             "doc_id bigint, text string, lang string, source string, n_chars bigint, _id int"),
            ("labels", labels, "doc_id bigint, quality int, toxic int"), ("benchmark", [(1, item)], "item_id bigint, text string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    got = {r.doc_id: r.text for r in corpus_pipeline.run(spark, scratch).collect()}
    assert not set(got) & {*range(200, 280), 300, 301, 306}
    assert set(range(200)) <= set(got) and all(got[i] == docs[i] for i in range(200))
    assert got[304] == docs[304] and passage not in got[305] and got[305].count("�") == 1
