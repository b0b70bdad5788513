"""Licence wording in texts: short phrases, and whole notices matched against template markup.

A template is compiled into an automaton over words.  Optional wording adds a way
around itself, a replaceable region is a run of places that take any word and may be
left at each of them, and every other place takes exactly its own word.  So a text is
accepted only if the mandatory wording is there, complete and in order.  The automaton
starts where the template's first words stand, which a plain byte search finds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrecon.llm.arrays import slices
from fleetrecon.llm.license_templates import TEMPLATES
from fleetrecon.llm.plain_terms import spaced_terms
from fleetrecon.sources.tables import table_path

#: Phrases that name a licence, with its label.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
_START_WORDS = 3
_MARKUP = re.compile(r"\[\[|\]\]|\{\{\s*\d+\s*\}\}|(?:(?!\[\[|\]\]|\{\{).)+", re.S)


class Template:
    """One template as an automaton over words."""

    def __init__(self, markup: str):
        places: list[bytes | None] = []  # the word each place takes; None takes any
        skips: list[tuple[int, int]] = []  # ways around optional places
        opened: list[int] = []
        for part in _MARKUP.findall(markup):
            if part == "[[":
                opened.append(len(places))
            elif part == "]]":
                if not opened:
                    raise ValueError("template closes optional wording that it did not open")
                skips.append((opened.pop(), len(places)))
            elif part.startswith("{{"):
                end = len(places) + int(part.strip("{} \n"))
                skips += [(i, end) for i in range(len(places), end)]
                places += [None] * (end - len(places))
            else:
                places += spaced_terms(part).split()
        if opened:
            raise ValueError("template leaves optional wording open")
        ahead = [0] * (len(places) + 1)  # bit set of the places that can follow without a word
        for i in range(len(places), -1, -1):
            ahead[i] = 1 << i
            for a, b in skips:
                if a == i and b > i:
                    ahead[i] |= ahead[b]
        must = next((i for i in range(len(places)) if places[i] is None or any(a <= i < b for a, b in skips)), len(places))
        if not must:
            raise ValueError("a template begins with mandatory wording")
        self.places, self.ahead = places, ahead
        self.start = b" " + b" ".join(places[:min(must, _START_WORDS)]) + b" "

    def match(self, words: Iterator[bytes]) -> int:
        """The number of words in the longest accepted run at the start of ``words``; 0 if none."""
        accept, at, longest = len(self.places), self.ahead[0], 0
        for n, word in enumerate(words, 1):
            following = 0
            while at:
                i = at.bit_length() - 1
                at ^= 1 << i
                if i < accept and self.places[i] in (None, word):
                    following |= self.ahead[i + 1]
            at = following
            if at >> accept & 1:
                longest = n
            if not at:
                break
        return longest


def words_from(text: bytes, at: int) -> Iterator[bytes]:
    """The words of a spaced text from the space at ``at`` on, one by one."""
    while (end := text.find(b" ", at + 1)) > 0:
        yield text[at + 1:end]
        at = end


def places_of(text: bytes, phrase: bytes) -> Iterator[tuple[int, int]]:
    """(byte, word number) of each place where a spaced phrase stands; places may overlap."""
    at, counted, word = text.find(phrase), 0, 0
    while at >= 0:
        word += text.count(b" ", counted, at)
        counted = at
        yield at, word
        at = text.find(phrase, at + 1)


class LicenseMatcher:
    """Phrases and compiled templates, applied to one text at a time."""

    def __init__(self, phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, str] = TEMPLATES):
        self.phrases = [(spaced_terms(p), label) for p, label in phrases.items()]
        self.templates = [(Template(markup), label) for label, markup in templates.items()]

    def scan(self, text: str | None) -> dict:
        """The columns of ``find_licenses`` for one text."""
        plain = spaced_terms(text)
        n_words, starts, covered = plain.count(b" ") - 1, [], []
        base, more = set(), set()
        for phrase, label in self.phrases:
            found = [word for _, word in places_of(plain, phrase)]
            if found:
                base.add(label)
                starts += found
                length = phrase.count(b" ") - 1
                covered += [(w, w + length) for w in found]
        for template, label in self.templates:
            for at, word in places_of(plain, template.start):
                if length := template.match(words_from(plain, at)):
                    more.add(label)
                    covered.append((word, word + length))
        total, reached = 0, 0
        for a, b in sorted(covered):
            total += max(0, b - max(a, reached))
            reached = max(reached, b)
        return {"n_words": n_words, "n_base": len(starts), "first_word": min(starts, default=None),
                "last_word": max(starts, default=None), "base_labels": ",".join(sorted(base)),
                "labels": ",".join(sorted(base | more)), "score": total / n_words if total else 0.0}


RESULT = pa.schema([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                    ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())])


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, str] = TEMPLATES) -> DataFrame:
    """Licence phrases and notices of every row: one result row per row, in no order.

    n_words counts the text's words; n_base the places of phrases, the first and last of which start
    at first_word and last_word (from 0).  base_labels are the phrases' labels, labels also those of
    the templates that the text fulfils, each once, sorted, joined by commas.  score is the share of
    the words that belong to either.  A null text counts as empty: zeros, no labels, null places.
    Repeated rows and null ids are kept; further columns are ignored.
    """
    spark = docs.sparkSession
    matcher = spark.sparkContext.broadcast(LicenseMatcher(phrases, templates))  # as small as the templates

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            found = pa.RecordBatch.from_pylist([matcher.value.scan(t.as_py()) for t in b["text"]], RESULT)
            yield pa.RecordBatch.from_arrays([b["id"], *found.columns], names=["id", *RESULT.names])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        scan, f"id {docs.schema[id_col].dataType.simpleString()}, n_words bigint, n_base bigint, first_word bigint, "
              "last_word bigint, base_labels string, labels string, score double").withColumnRenamed("id", id_col)


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licence phrases, licence notices and the share of licence wording in every document."""
    return find_licenses(spark.read.parquet(table_path(base, "documents")))
