"""Language identification by hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A trigram is its letters' vectors, rotated by their
place and multiplied; a text is the sum of its trigrams, and a language the sum of its texts.  The
language whose profile has the largest cosine with a text is the prediction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrecon.llm.arrays import slices
from fleetrecon.llm.quality import fold
from fleetrecon.sources.tables import table_path

DIMENSIONS = 1024
#: Texts of each language that its profile is made of, at most (about).
TEXTS_PER_LANGUAGE = 5_000
UNKNOWN = "und"
_letters: list[np.ndarray] = []
_vectors: dict[int, np.ndarray] = {}


def is_letter() -> np.ndarray:
    """Which code points are letters."""
    if not _letters:
        _letters.append(np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000))
    return _letters[0]


def letter_vector(code: int) -> np.ndarray:
    """The random vector of a letter, the same in every process; 0 stands for whatever parts words."""
    if code not in _vectors:
        _vectors[code] = np.random.default_rng((7, code)).choice(np.array([-1, 1], np.int8), DIMENSIONS)
    return _vectors[code]


def profiles(texts: pa.Array) -> np.ndarray:
    """A vector of length 1 for each text; zeros if it has no letter."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    texts = [f" {t} " for t in pc.utf8_lower(pc.fill_null(texts, "")).to_pylist()]
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    letter = is_letter()[codes]
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # one gap after each word
    keep[:-1] |= letter[1:] & (text[1:] != text[:-1])
    starts = np.flatnonzero(np.diff(text, prepend=-1))
    keep[starts] = True
    codes, text = np.where(letter, codes, 0)[keep], text[keep]
    if len(codes) < 3:
        return out
    present = np.flatnonzero(np.bincount(codes))
    small = np.zeros(int(present[-1]) + 1, np.int64)
    small[present] = np.arange(len(present))
    n, c = len(present), small[codes]
    grams = (text[2:] * n + c[:-2]) * n * n + c[1:-1] * n + c[2:]
    grams = np.sort(grams[text[2:] == text[:-2]])
    first = np.flatnonzero(np.diff(grams, prepend=-1))
    count = np.diff(np.append(first, len(grams)))
    text, gram = np.divmod(grams[first], n**3)
    gram, at = np.unique(gram, return_inverse=True)
    base = np.stack([letter_vector(int(x)) for x in present])
    once, twice = np.roll(base, 1, axis=1), np.roll(base, 2, axis=1)
    bound = (twice[gram // n**2] * once[gram // n % n] * base[gram % n]).astype(np.float32)
    ends = np.searchsorted(text, np.arange(len(texts) + 1))
    for i, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)):
        for low in range(a, b, 4096):
            high = min(b, low + 4096)
            out[i] += count[low:high].astype(np.float32) @ bound[at[low:high]]
    out[~np.isin(np.arange(len(texts)), np.unique(np.repeat(np.arange(len(texts)), [len(t) for t in texts])[letter]))] = 0
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def language_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                      per_language: int = TEXTS_PER_LANGUAGE) -> dict[str, np.ndarray]:
    """A profile of length 1 for each language, from about ``per_language`` texts each, chosen by a hash of the id."""
    rows = docs.where(F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(id_col).alias("pick"))
    shares = rows.groupBy("lang").count().select(
        "lang", F.least(F.lit(1.0), per_language / F.col("count")).alias("share"))
    # the shares are a row for each language, so texts need not meet by language
    picked = rows.join(F.broadcast(shares), "lang").where(F.pmod("pick", F.lit(1 << 30)) < F.col("share") * (1 << 30))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for b in slices(batches, limit=1 << 19):
            for lang, vector in zip(b["lang"].to_pylist(), profiles(b["text"]), strict=True):
                total[lang] = total.get(lang, 0) + vector
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.string()), pa.array([v.tolist() for v in total.values()], pa.list_(pa.float64()))],
            names=["lang", "v"])

    sums = (picked.select("lang", "text").mapInArrow(add, "lang string, v array<double>")
            .select("lang", F.posexplode("v")).groupBy("lang", "pos").agg(F.sum("col").alias("x"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "x"))).alias("v")).collect())
    found = {r["lang"]: np.array([p["x"] for p in r["v"]]) for r in sums}
    return {k: v / np.linalg.norm(v) for k, v in sorted(found.items()) if np.linalg.norm(v) > 0}


def identify_languages(docs: DataFrame, known: dict[str, np.ndarray], id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score) for every row; score is the cosine with the language's profile, 0 at least.

    A null text, one without a letter, and any text if no language is known is ``und`` with score 0.
    Of languages with the same score the first by name counts.
    """
    names = np.array([*known, UNKNOWN], object)
    matrix = np.stack([*known.values(), np.zeros(DIMENSIONS)]).astype(np.float32)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, limit=1 << 19):
            vectors = profiles(b["text"])
            cosine = vectors @ matrix.T
            best = np.where(vectors.any(axis=1), cosine[:, :max(1, len(known))].argmax(axis=1), len(known))
            score = np.clip(cosine[np.arange(len(best)), best], 0, 1).astype(np.float64)
            yield pa.RecordBatch.from_arrays([b["id"], pa.array(names[best], pa.string()), pa.array(score)],
                                             names=["id", "lang_pred", "score"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        predict, f"id {docs.schema[id_col].dataType.simpleString()}, lang_pred string, score double"
    ).withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document, from profiles of the documents outside the held-out fold."""
    docs = spark.read.parquet(table_path(base, "documents"))
    known = language_profiles(docs.where(fold("doc_id", 4) != 2))
    return identify_languages(docs, known).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
