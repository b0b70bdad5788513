"""Licence wording, ranked search and conversation repair against plain versions."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from compare import rows_of

from fleetrecon.llm import conversations, lexical_search
from fleetrecon.llm.conversations import cheapest_edits, repair_report
from fleetrecon.llm.lexical_search import rank_documents
from fleetrecon.llm.license_templates import TEMPLATES
from fleetrecon.llm.licenses import PHRASES, LicenseMatcher, Template, find_licenses, words_from
from fleetrecon.llm.plain_terms import spaced_terms

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def lowered(text: str | None) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_spaced_terms_equal_the_pattern():
    rng = random.Random(3)
    for _ in range(300):
        text = "".join(rng.choice("aZ09 .-_@[`{~\x7f\x00é界😀\n") for _ in range(rng.randint(0, 30)))
        assert spaced_terms(text).split() == [t.encode() for t in TERM.findall(lowered(text))]
    assert spaced_terms(None) == spaced_terms("..") == b" "


# --- licences ---------------------------------------------------------------

def plain_match(markup: str) -> re.Pattern:
    """The template as a regular expression over words that each end with a space."""
    out = ""
    for part in re.findall(r"\[\[|\]\]|\{\{\d+\}\}|(?:(?!\[\[|\]\]|\{\{).)+", markup, re.S):
        out += {"[[": "(?:", "]]": ")?"}.get(part) or (
            f"(?:[^ ]+ ){{0,{part[2:-2]}}}" if part[0] == "{" else "".join(f"{t} " for t in TERM.findall(lowered(part))))
    return re.compile(out)


def test_template_takes_what_its_markup_allows():
    rng = random.Random(4)
    for markup in ("a b [[c]] d", "a [[b [[c]] b]] {{2}} c", "a {{3}} b {{1}}", "a [[b]] [[c]] [[b c]] a"):
        template, pattern = Template(markup), plain_match(markup)
        for words in itertools.chain.from_iterable(itertools.product("abcd", repeat=n) for n in range(1, 7)):
            if rng.random() < 0.5:
                longest = max((n for n in range(len(words) + 1) if pattern.fullmatch("".join(w + " " for w in words[:n]))), default=0)
                assert template.match(words_from(spaced_terms(" ".join(words)), 0)) == longest, (markup, words)
    for wrong in ("[[a]] b", "a [[b", "a ]] b", "{{2}} a"):
        with pytest.raises(ValueError):
            Template(wrong)


def test_whole_licence_is_accepted_and_a_changed_one_is_not():
    filled = re.sub(r"\{\{\d+\}\}", "the Authors", TEMPLATES["mit-text"]).replace("[[", "").replace("]]", "")
    matcher = LicenseMatcher()
    assert matcher.scan(f"Copyright 2020. {filled} The end")["labels"] == "mit-text"
    assert matcher.scan(filled.upper().replace(" ", "\n * "))["labels"] == "mit-text"
    assert matcher.scan(filled.replace("free of charge", "for a fee"))["labels"] == ""
    for label, markup in TEMPLATES.items():
        assert label in matcher.scan(re.sub(r"\{\{\d+\}\}|\[\[|\]\]", " ", markup))["labels"].split(",")


def test_licences_of_a_table(spark):
    texts = {1: None, 2: "", 3: "MIT License, mit-license MIT LICENSE", 4: "Licensed under CC BY-NC 4.0.", 5: "submit license",
             6: "the GNU General Public License / Apache License", 7: "x " * 300_000 + "CC-BY", 8: "é MITé License"}
    rows = [(i, t, 0) for i, t in texts.items()]
    got = {r.doc_id: r for r in find_licenses(spark.createDataFrame(rows + rows[2:3], "doc_id bigint, text string, n_words int")).collect()}
    for i, text in texts.items():
        words = TERM.findall(lowered(text))
        places = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words))
                  if words[k:k + phrase.count(" ") + 1] == phrase.split()]
        starts, labels = [k for k, _ in places], ",".join(sorted({x for _, x in places}))
        assert got[i][1:6] == (len(words), len(places), min(starts, default=None), max(starts, default=None), labels), i
        assert set(labels.split(",")) <= set(got[i].labels.split(",")) and 0 <= got[i].score <= 1
    assert got[4].labels == "cc-by,cc-by-nc"
    assert find_licenses(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


# --- search -------------------------------------------------------------------

def plain_search(docs: list, items: dict[int, str | None], top: int) -> Counter:
    counts = [(i, Counter(TERM.findall(lowered(t)))) for i, t in docs]
    n_docs, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    out = Counter()
    for item, text in items.items():
        scores = []
        for i, c in counts:
            m = 10 + (90 * sum(c.values()) * n_docs) // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(1 for _, d in counts if t in d) + 1)))
                        * ((10**9 * c[t]) // (1000 * c[t] + 8 * m)) for t in set(TERM.findall(lowered(text))) if t in c)
            if score > 0 and i is not None:
                scores.append((-score, i))
        out.update((item, k, i, -s) for k, (s, i) in enumerate(sorted(scores)[:top], 1))
    return out


def test_search_equals_plain_scores(spark, monkeypatch):
    rng = random.Random(6)
    vocabulary = ["".join(rng.choice("abÀé1") for _ in range(rng.randint(1, 3))) for _ in range(80)]
    docs = [(i, rng.choice(" ,-\n").join(rng.choice(vocabulary) for _ in range(rng.randint(0, 60)))) for i in range(150)]
    docs += [(200 + i, docs[3][1]) for i in range(15)] + [(300, None), (301, ""), (None, docs[5][1]), (302, "AB " * 5000)]
    items = {i: " ".join(rng.choice(vocabulary) for _ in range(8)) for i in range(12)} | {50: None, 51: "?", 52: "nowhere"}
    frames = (spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "1 AS item").repartition(5),
              spark.createDataFrame(list(items.items()), "item_id bigint, text string"))
    want = plain_search(docs, items, 10)
    assert rows_of(rank_documents(*frames)) == want
    monkeypatch.setattr(lexical_search, "PIECE_BYTES", 50)
    monkeypatch.setattr(lexical_search, "_CELLS", 40)
    assert rows_of(rank_documents(*frames, block_terms=30)) == want
    assert rank_documents(frames[0].limit(0), frames[1]).count() == rank_documents(frames[0], frames[1].limit(0)).count() == 0


# --- conversations --------------------------------------------------------------

SOUND = re.compile("(s?(ua)+)?")


def plain_edits(letters: str) -> tuple[int, str]:
    """The cheapest edits by trying all, with at most three inserted turns."""
    best = (10**9, "")

    def go(rest: str, roles: str, cost: int, audit: str, inserted: int) -> None:
        nonlocal best
        if (cost, audit) > best and cost >= best[0] or not re.fullmatch("s?(ua)*u?", roles):
            return
        if not rest and SOUND.fullmatch(roles):
            best = min(best, (cost, audit))
        if inserted < 3:
            for role in "ua":
                go(rest, roles + role, cost + 5, audit + "I", inserted + 1)
        if rest:
            extra = 5 * rest[0].isupper()
            go(rest[1:], roles, cost + 2, audit + "D", inserted)
            if rest[0] != "x":
                go(rest[1:], roles + rest[0].lower(), cost + extra, audit + "K", inserted)
                for role in "ua":
                    go(rest[1:], roles + role, cost + extra + 1, audit + "R", inserted)

    go(letters, "", 0, "", 0)
    return best


def test_edits_are_the_cheapest_and_the_first_by_letters():
    rng = random.Random(7)
    short = ["".join(x) for n in range(4) for x in itertools.product("suaoSUAOx", repeat=n)]
    some = short + ["".join(rng.choice("suauauaUAox") for _ in range(rng.randint(4, 7))) for _ in range(150)]
    endings = sorted(x[::-1] for x in some)
    for ending, (cost, edits) in zip(endings, cheapest_edits(endings), strict=True):
        assert (cost, "".join(kind for kind, _ in edits)) == plain_edits(ending[::-1]), ending[::-1]


def plain_report(turns: list[tuple]) -> dict[int, tuple]:
    by_id = defaultdict(list)
    for i, turn, role, text in turns:
        if i is not None:
            by_id[i].append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    out = {}
    for i, rows in by_id.items():
        rows.sort()
        seen, faults, letters = set(), Counter(), ""
        for _, _, role, text in rows:
            bare = text.rstrip(" \t\n\x0b\f\r")
            fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else ""
            seen.add((role, text))
            faults[fault] += 1
            letter = role[:1] if role[:1] in ("s", "u", "a") else "o"
            letters += "x" if fault in ("blank", "duplicate") else letter.upper() if fault else letter
        cost, audit = plain_edits(letters)
        lines, rest, wanted = [], iter(rows), "user"
        for kind in audit:
            role, text = (wanted, "") if kind == "I" else next(rest)[2:]
            if kind != "D":
                role = wanted if kind == "R" else role
                lines.append(f"{role}:{text}")
                wanted = "assistant" if role[0] == "u" else "user"
        numbers = [t for known, t, _, _ in rows if known]
        pairs = [a[2][:1] + b[2][:1] for a, b in itertools.pairwise(rows)]
        out[i] = (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, faults["blank"], faults["duplicate"],
                  faults["truncated"], sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
                  hashlib.sha256("\n".join(lines).encode()).hexdigest())
    return out


def test_repair_report_equals_a_plain_one(spark):
    """Chat turns made up for this test, many of them faulty."""
    rng = random.Random(8)
    texts = ["Hello.", "Yes!", "cut sho", "", " \n", None, "Why?  ", "Ünd. é", "a\nb."]
    turns = [(i, rng.choice([None, *range(9)]), rng.choice(["user", "assistant"] * 4 + ["system", "tool", None]), rng.choice(texts))
             for i in range(120) for _ in range(rng.randint(1, 7))]
    turns += [(500, None, "user", "Hi."), (501, 3, "user", ""), (None, 1, "user", "Hi.")] + turns[:5]
    frame = spark.createDataFrame([(*t, 1) for t in turns], "conv_id bigint, turn bigint, role string, text string, id int")
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(frame.repartition(6)).collect()}
    assert got == plain_report(turns)
    assert repair_report(frame.limit(0)).count() == 0


def test_long_conversation_is_repaired(spark):
    turns = spark.range(30_000).selectExpr("1L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role",
                                           "concat('turn ', id, '.') AS text").where("turn <> 7000")
    row = repair_report(turns).first()
    assert (row.gaps, row.illegal, row.cost) == (1, 1, conversations.DELETE_COST)
    assert row.audit == "K" * 6999 + "D" + "K" * 22_999
