"""SentencePiece encoding and decoding by a max-plus parallel scan.

A text is cut into the vocabulary's pieces with the highest total score.  Finding them is a product
of max-plus matrices, which is associative, so a giant document is split into chunks that are worked
on apart: each chunk yields a matrix from where the piece across its start ends to where the piece
across its end ends.  A scan over a document's matrices fixes the states at all boundaries, and
each chunk is then backtraced by itself.

Parts of a text between places that no piece can cross are independent, so equal parts are solved
once, and only the first and last part of a chunk enter its matrix: what lies between adds the same
to every path.  Scores: those of a unigram model as they are; a BPE model has only merge ranks, so
its pieces get the log probabilities of Zipf's law.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrecon.llm.arrays import slices
from fleetrecon.session import materialize
from fleetrecon.sources.tables import table_path

CHUNK_CHARS = 16_384
_LOW = -1e30
_PART = re.compile(" +[^ ]*|[^ ]+")
_CHAR_BITS = 21
#: Characters of the parts that are solved together.
_BLOCK_CHARS = 1 << 16


class Vocabulary:
    """Pieces by text, with scores and byte pieces for characters that are in no piece."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        scores = np.array([model.get_score(i) for i in plain])
        if (scores == np.round(scores)).all():
            scores = -np.log(np.arange(len(plain)) + 2.7) - np.log(np.log(len(plain) + 2.7))
        self.ids = {model.id_to_piece(i).replace("▁", " "): i for i in plain}
        self.score = dict(zip(self.ids, scores.tolist(), strict=True))
        self.unknown = float(scores.min()) - 10
        #: Scores of pieces, and None for what only begins one, so that a search can stop early.
        self.begun = {p[:k]: None for p in self.ids for k in range(1, len(p))} | self.score
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        self.crossed = any(" " in p.lstrip(" ") for p in self.ids)
        self.longest = max(map(len, self.ids))
        self.texts = [b""] * len(ids)
        for piece, i in self.ids.items():
            self.texts[i] = piece.encode()
        for value, i in self.bytes.items():
            self.texts[i] = bytes([value])
        self.text_array = pa.array(self.texts, pa.large_binary())
        # the beginnings of pieces as a tree: a node for each, found by its parent and last character
        node = {p: k for k, p in enumerate(["", *self.begun])}
        steps = np.array([node[p[:-1]] << _CHAR_BITS | ord(p[-1]) for p in self.begun])
        order = np.argsort(steps)
        self.steps, self.step_to = steps[order], order + 1
        self.node_id = np.array([-1, *(self.ids.get(p, -1) for p in self.begun)], np.int32)
        self.node_score = np.array([-np.inf, *(-np.inf if x is None else x for x in self.begun.values())])

    def spell(self, piece: str) -> list[int]:
        known = self.ids.get(piece)
        return [known] if known is not None else [self.bytes[b] for b in piece.encode()]

    def parts(self, text: str) -> list[str]:
        """Cut a text before each run of spaces, if no piece goes on from another character to a space."""
        return [text] if self.crossed else _PART.findall(text)

    def best(self, text: str, start: int = 0) -> tuple[list[float], list[int]]:
        """For each place in a text, the best score of the pieces from ``start`` to it and the last one's length."""
        look, longest, size = self.begun.get, self.longest, len(text)
        best, last = [_LOW] * (size + 1), [0] * (size + 1)
        best[start] = 0.0
        for a in range(start, size):
            so_far = best[a]
            one = look(text[a], False)
            s = so_far + (self.unknown if one is None or one is False else one)
            if s > best[a + 1]:
                best[a + 1], last[a + 1] = s, 1
            if one is False:
                continue
            for b in range(a + 2, min(size, a + longest) + 1):
                s = look(text[a:b], False)
                if s is False:
                    break
                if s is not None and so_far + s > best[b]:
                    best[b], last[b] = so_far + s, b - a
        return best, last

    def encode(self, text: str) -> list[int]:
        _, last = self.best(text)
        pieces, at = [], len(text)
        while at:
            pieces.append(text[at - last[at]:at])
            at -= last[at]
        return [i for p in reversed(pieces) for i in self.spell(p)]

    def encode_parts(self, parts: list[str]) -> list[bytes]:
        """The ids of each text, which is not empty, as 32-bit integers; texts of similar length are solved together."""
        order = sorted(range(len(parts)), key=lambda i: len(parts[i]))
        found, at = [b""] * len(parts), 0
        while at < len(order):
            some = order[at:at + max(1, _BLOCK_CHARS // len(parts[order[at]]))]
            while len(some) > 1 and len(some) * len(parts[some[-1]]) > 2 * _BLOCK_CHARS:
                some = some[:len(some) // 2]
            for i, ids in zip(some, self._encode_block([parts[i] for i in some]), strict=True):
                found[i] = ids
            at += len(some)
        return found

    def _encode_block(self, parts: list[str]) -> list[bytes]:
        size = np.array([len(p) for p in parts])
        n, wide = len(parts), int(size.max()) + self.longest
        inside = np.arange(wide) < size[:, None]
        chars = np.full(n * wide, (1 << _CHAR_BITS) - 1)  # no character, so that no piece goes past the end
        begin = np.flatnonzero(inside)
        chars[begin] = np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32)
        # every piece in the texts: where it begins and ends, its id and score
        found, at, node = [], begin, np.zeros(len(begin), np.int64)
        for k in range(self.longest):
            step = node << _CHAR_BITS | chars[at + k]
            to = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            known = self.steps[to] == step
            at, node = at[known], self.step_to[to[known]]
            piece = self.node_id[node] >= 0
            found.append((at[piece], at[piece] + k + 1, self.node_id[node[piece]], self.node_score[node[piece]]))
        lone = np.setdiff1d(begin, found[0][0], assume_unique=True)  # characters that are in no piece
        found.append((lone, lone + 1, np.full(len(lone), -1, np.int32), np.full(len(lone), self.unknown)))
        start, stop, piece_id, score = map(np.concatenate, zip(*found, strict=True))
        place = (start % wide).astype(np.int32)
        order = np.argsort(place, kind="stable")
        start, stop, piece_id, score = start[order], stop[order], piece_id[order], score[order]
        best, last = np.full(n * wide, _LOW), np.zeros(n * wide, np.int64)
        best[::wide] = 0
        cuts = np.concatenate([[0], np.cumsum(np.bincount(place))]).tolist()
        for a, z in zip(cuts[:-1], cuts[1:], strict=True):  # all texts go on by one character
            reached, to = best[start[a:z]] + score[a:z], stop[a:z]
            better = np.flatnonzero(reached > best[to])
            best[to[better]], last[to[better]] = reached[better], a + better
        taken, at = [], np.arange(n) * wide + size
        while len(at):
            taken.append(last[at])
            at = start[taken[-1]]
            at = at[at % wide > 0]
        taken = np.concatenate(taken)
        taken = taken[np.argsort(start[taken])]
        (row, at), ids, sizes = np.divmod(start[taken], wide), piece_id[taken], np.ones(len(taken), np.int64)
        odd = np.flatnonzero(ids < 0)  # characters that are in no piece
        if len(odd):
            spelt = [self.spell(parts[r][a]) for r, a in zip(row[odd].tolist(), at[odd].tolist(), strict=True)]
            sizes[odd] = [len(x) for x in spelt]
            ids = np.repeat(ids, sizes)
            ids[ids < 0] = np.concatenate(spelt)
        cuts = np.concatenate([[0], np.cumsum(np.bincount(row, sizes, n))]).astype(np.int64).tolist()
        return [ids[a:z].tobytes() for a, z in zip(cuts[:-1], cuts[1:], strict=True)]

    def matrix(self, text: str, ahead: str) -> np.ndarray:
        """Best score from each state before a chunk to each state after it, but for a constant.

        State e before: the first e characters belong to a piece of the chunk before.  State x
        after: the last piece reaches x characters into ``ahead``.
        """
        n = self.longest
        parts = self.parts(text)
        if len(parts) > 2:
            text = parts[0] + parts[-1]
        found = np.full((n, n), _LOW)
        for e in range(min(n, len(text) + 1)):
            best, _ = self.best(text, e)
            for x in range(n):
                found[e, x] = self.exit(text, ahead, best, e, x)[0]
        return found

    def exit(self, text: str, ahead: str, best: list[float], start: int, x: int) -> tuple[float, int]:
        """Best score of a path that ends x characters into ``ahead``, and where its last piece begins."""
        if x == 0:
            return best[len(text)], len(text)
        options = [(best[a] + self.score[p], a) for a in range(max(start, len(text) + x - self.longest), len(text))
                   if x <= len(ahead) and (p := text[a:] + ahead[:x]) in self.score]
        return max(options, default=(_LOW, 0), key=lambda o: (o[0], -o[1]))


class Encoder:
    """Encodes many texts, solving equal parts once; keeps the parts that a task met last."""

    def __init__(self, vocabulary: Vocabulary, keep: int = 400_000):
        self.vocabulary, self.keep, self.known = vocabulary, keep, {}

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        known, parts = self.known, [self.vocabulary.parts(t) for t in texts]
        if len(known) > self.keep:
            known.clear()
        new = [p for p in dict.fromkeys(p for some in parts for p in some) if p not in known]
        known.update(zip(new, self.vocabulary.encode_parts(new), strict=True))
        out = [np.frombuffer(b"".join([known[p] for p in some]), np.int32) for some in parts]
        for p in new:
            if len(p) >= 64:
                del known[p]
        return out

    def encode_chunk(self, text: str, ahead: str, enter: int, leave: int) -> np.ndarray:
        """Ids of the pieces that begin in a chunk, given the states at its ends."""
        text, last = text[enter:], []
        if leave:
            tail = self.vocabulary.parts(text)[-1]
            begin = self.vocabulary.exit(tail, ahead, self.vocabulary.best(tail)[0], 0, leave)[1] - len(tail) + len(text)
            last = self.vocabulary.spell(text[begin:] + ahead[:leave])
            text = text[:begin]
        return np.concatenate([*self.encode_all([text]), np.array(last, np.int32)])


@cache
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a model file, read once by each Python worker."""
    return Vocabulary(path)


@cache
def encoder(path: str) -> Encoder:
    """An encoder whose known parts serve all tasks of a Python worker."""
    return Encoder(vocabulary(path))


def with_space(text: str) -> str:
    """A text with the leading space that a first word has in the vocabulary; empty stays empty."""
    return " " + text if text else ""


def decode(ids: pa.ListArray, texts: pa.LargeBinaryArray) -> list[str]:
    """The text of each list of ids, without the leading space; null counts as empty."""
    taken = texts.take(ids.flatten())
    _, offsets, data = taken.buffers()
    data = memoryview(data or b"")
    ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()])
    cuts = np.frombuffer(offsets, np.int64)[taken.offset + ends].tolist()
    return [str(data[a:z], "utf-8")[1:] for a, z in zip(cuts[:-1], cuts[1:], strict=True)]


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Max-plus matrix product."""
    return np.maximum((a[:, :, None] + b[None, :, :]).max(axis=1), _LOW)


def boundary_states(matrices: list[np.ndarray]) -> list[int]:
    """The state before each chunk of a document and, last, after it (0), on the best path."""
    before = list(accumulate(matrices, product))
    states = [0]
    for k in range(len(matrices) - 1, 0, -1):
        states.append(int((before[k - 1][0] + matrices[k][:, states[-1]]).argmax()))
    return [0, *states[::-1]]


def encode_documents(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text",
                     chunk_chars: int = CHUNK_CHARS, decoded: bool = False) -> DataFrame:
    """(id, ids): the piece ids of every whole text; texts above ``chunk_chars`` are encoded in chunks.

    ``decoded`` adds the text that the ids stand for, made in the task that has them.
    Null counts as empty and gives no ids.  Repeated rows give repeated results.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    giant = F.length("text") > chunk_chars
    ints = pa.list_(pa.int32())

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(model)
        for b in slices(batches):
            ids = known.encode_all([with_space(t) for t in b["text"].to_pylist()])
            ids = pa.array(ids, ints)
            if decoded:
                for at in range(0, b.num_rows, 256):
                    some = ids.slice(at, 256)
                    yield pa.RecordBatch.from_arrays(
                        [b["id"].slice(at, 256), some, pa.array(decode(some, known.vocabulary.text_array), pa.string())],
                        names=["id", "ids", "text"])
            else:
                yield pa.RecordBatch.from_arrays([b["id"], ids], names=["id", "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        longest = vocabulary(model).longest
        for b in slices(batches):
            for doc, copy, text in zip(b["id"], b["copy"].to_pylist(), b["text"].to_pylist(), strict=True):
                text = with_space(text)
                at = range(0, len(text), chunk_chars)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc.as_py()] * len(at), b["id"].type), pa.array([copy] * len(at)), pa.array(range(len(at)), pa.int32()),
                     pa.array([text[k:k + chunk_chars] for k in at]),
                     pa.array([text[k + chunk_chars:k + chunk_chars + longest] for k in at])],
                    names=["id", "copy", "chunk", "text", "ahead"])

    def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(model)
        for b in slices(batches):
            found = [pieces.matrix(*t).tobytes() for t in zip(b["text"].to_pylist(), b["ahead"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([b["copy"], b["chunk"], pa.array(found, pa.binary())],
                                             names=["copy", "chunk", "matrix"])

    def scan(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        found = [np.frombuffer(m, np.float64) for m in table["matrix"].to_pylist()]
        states = boundary_states([m.reshape(2 * [round(len(m) ** 0.5)]) for m in found])
        return pa.table({"copy": table["copy"], "chunk": table["chunk"], "enter": pa.array(states[:-1], pa.int32()),
                         "leave": pa.array(states[1:], pa.int32())})

    def backtrace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(model)
        for b in slices(batches):
            ids = [known.encode_chunk(*t)
                   for t in zip(*(b[c].to_pylist() for c in ("text", "ahead", "enter", "leave")), strict=True)]
            yield pa.RecordBatch.from_arrays([b["id"], b["copy"], b["chunk"], pa.array(ids, ints)],
                                             names=["id", "copy", "chunk", "ids"])

    chunks = materialize(
        rows.where(giant).withColumn("copy", F.monotonically_increasing_id())
        .mapInArrow(cut, f"id {kind}, copy bigint, chunk int, text string, ahead string")
        .repartition("copy", "chunk"), "text-chunks")
    states = (chunks.select("copy", "chunk", "text", "ahead").mapInArrow(matrices, "copy bigint, chunk int, matrix binary")
              .groupBy("copy").applyInArrow(scan, "copy bigint, chunk int, enter int, leave int"))
    giants = (chunks.join(states, ["copy", "chunk"]).mapInArrow(backtrace, f"id {kind}, copy bigint, chunk int, ids array<int>")
              .groupBy("copy").agg(F.first("id").alias("id"), F.sort_array(F.collect_list(F.struct("chunk", "ids"))).alias("c"))
              .select("id", F.flatten("c.ids").alias("ids")))
    if decoded:
        giants = decode_documents(giants, model, "id")
    return (rows.where(~giant).mapInArrow(whole, f"id {kind}, ids array<int>" + ", text string" * decoded).union(giants)
            .withColumnRenamed("id", id_col))


def decode_documents(encoded: DataFrame, model: str, id_col: str = "doc_id") -> DataFrame:
    """(id, ids, text): the texts that (id, ids) stand for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(model).text_array
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                b = whole.slice(at, 256)
                yield pa.RecordBatch.from_arrays([b[id_col], b["ids"], pa.array(decode(b["ids"], pieces), pa.string())],
                                                 names=[id_col, "ids", "text"])
    kind = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(id_col, "ids").mapInArrow(run, f"{id_col} {kind}, ids array<int>, text string")


def model_path() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_and_decode(docs: DataFrame, model: str | None = None) -> DataFrame:
    """(doc_id, n_pieces, ids, text): piece ids of every whole text, and the text decoded from them."""
    return encode_documents(docs, model or model_path(), decoded=True).select("doc_id", F.size("ids").alias("n_pieces"), "ids", "text")


def document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Piece ids of every document, and the text decoded from them."""
    return encode_and_decode(spark.read.parquet(table_path(base, "documents")))
