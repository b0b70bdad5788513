"""Token files compressed by a static range asymmetric numeral system.

All blocks of all files share one table of token frequencies.  A block holds a run of tokens in
interleaved lanes, each with its own coder state, and can be decoded by itself; a file ends with
checkpoints (offset, first token and first document part of each block), so that readers can start
anywhere and in parallel.  Every frame carries a checksum.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetrecon.llm.arrays import slices, text_bytes
from fleetrecon.llm.frame_files import read_files, write_frames
from fleetrecon.session import materialize
from fleetrecon.sources.tables import table_path

SUFFIX = ".tokens"
SCALE = 20  # frequencies add up to 2**SCALE
LANES = 512
BLOCK_TOKENS = 1 << 17
FILE_TOKENS = 1 << 24
END_ID = 2
_WORD = np.uint64(32)
_CACHED_WORDS = 1_000_000
#: Letters from here on may be newer than a tokenizer's tables.
_RARE_LETTERS = "\u0500"
#: Which bytes are marks that no token shares with a letter; apostrophes and what special tokens are made of are not.
_MARKS = np.isin(np.arange(256), list(b'!"#$%&()*+,-./:;=?@'))
_PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
#: How byte-level vocabularies write bytes: printed characters stand for themselves, the others follow from 256 on.
_BYTE_LETTERS = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _PRINTED)}


class FrequencyTable:
    """Token frequencies scaled to 2**SCALE; every token seen has at least 1."""

    def __init__(self, symbols: np.ndarray, counts: np.ndarray):
        if len(symbols) == 1:  # a lone symbol would leave the coder nothing to tell apart
            symbols, counts = np.append(symbols, symbols[0] + 1), np.append(counts, 1)
        if len(symbols) >= 1 << SCALE:
            raise ValueError(f"more than 2**{SCALE} distinct tokens")
        spare = (1 << SCALE) - len(symbols)
        scaled = 1 + np.floor(counts / max(counts.sum(), 1) * spare).astype(np.int64)
        if len(symbols):
            scaled[scaled.argmax()] += (1 << SCALE) - scaled.sum()
        self.symbols, self.scaled = symbols.astype(np.uint32), scaled.astype(np.uint64)
        self.first = np.cumsum(self.scaled, dtype=np.uint64) - self.scaled
        self.slot = np.repeat(np.arange(len(symbols), dtype=np.uint32), scaled)

    def to_bytes(self) -> bytes:
        return self.symbols.tobytes() + self.scaled.astype(np.uint32).tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> FrequencyTable:
        symbols, scaled = np.frombuffer(data, np.uint32).reshape(2, -1)
        table = cls.__new__(cls)
        table.symbols, table.scaled = symbols, scaled.astype(np.uint64)
        table.first = np.cumsum(table.scaled, dtype=np.uint64) - table.scaled
        table.slot = np.repeat(np.arange(len(symbols), dtype=np.uint32), scaled)
        return table

    @cached_property
    def place(self) -> np.ndarray:
        """Where each token stands among the symbols."""
        place = np.zeros(int(self.symbols.max(initial=0)) + 1, np.uint32)
        place[self.symbols] = np.arange(len(self.symbols))
        return place

    def encode(self, tokens: np.ndarray) -> bytes:
        """Lane states and words of one block; lane k has tokens k, k + LANES, ..."""
        at = self.place[tokens]
        at = np.concatenate([at, np.full(-len(at) % LANES, self.scaled.argmax(), at.dtype)]).reshape(-1, LANES)[::-1]
        sizes, first = self.scaled[at], self.first[at]
        state, words = np.full(LANES, 1 << 32, np.uint64), []
        for f, most, gap, low in zip(sizes, sizes << np.uint64(64 - SCALE), np.uint64(1 << SCALE) - sizes, first, strict=True):
            full = state >= most
            words.append(state[full].astype(np.uint32))
            state = np.where(full, state >> _WORD, state)
            state += state // f * gap + low  # the quotient moves up by SCALE bits, the rest stays
        return state.tobytes() + b"".join(w.tobytes() for w in reversed(words))

    def decode(self, data: bytes, n: int) -> np.ndarray:
        state = np.frombuffer(data, np.uint64, LANES).copy()
        words = np.frombuffer(data, np.uint32, offset=8 * LANES).astype(np.uint64)
        out, at = np.empty((-(-n // LANES), LANES), np.uint32), 0
        for row in out:
            low = state & np.uint64((1 << SCALE) - 1)
            symbol = self.slot[low]
            row[:] = symbol
            state = self.scaled[symbol] * (state >> np.uint64(SCALE)) + low - self.first[symbol]
            empty = np.flatnonzero(state < 1 << 32)
            state[empty] = state[empty] << _WORD | words[at:at + len(empty)]
            at += len(empty)
        return self.symbols[out.ravel()[:n]]


def frame(kind: bytes, *parts: bytes) -> bytes:
    """Kind, checksum, number of parts, their lengths, the parts; the writer adds a line feed."""
    sizes = np.array([len(parts), *map(len, parts)], np.uint32).tobytes()
    body = sizes + b"".join(parts)
    return kind + zlib.crc32(body).to_bytes(4, "little") + body


def read_frame(data: memoryview, at: int, kind: bytes) -> tuple[list[memoryview], int]:
    """The parts of the frame at an offset, and the offset after it."""
    n = int.from_bytes(data[at + 8:at + 12], "little")
    sizes = np.frombuffer(data, np.uint32, n, at + 12).tolist()
    start = at + 12 + 4 * n
    end = start + sum(sizes)
    if data[at:at + 4] != kind or zlib.crc32(data[at + 8:end]) != int.from_bytes(data[at + 4:at + 8], "little"):
        raise ValueError("damaged token file")
    cuts = np.cumsum([start, *sizes]).tolist()
    return [data[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)], end + 1


class WordEncoder:
    """Token ids of texts from a tokenizer whose tokens hold no white space and never both a letter and one
    of the marks ``!"#$%&()*+,-./:;=?@``, and which lower-cases.

    Distinct words are encoded once; the words that a task met last are kept.  Ids take two bytes if
    the vocabulary allows it.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer, self.known = Tokenizer.from_file(path), {}
        self.model = self.tokenizer.model
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.mark = self.ids([" \x01 "])[0]

    def ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def runs_of_letters(self, words: list[str]) -> list[str | None]:
        """Words as the model reads them, if they are one run of common letters, which the model cuts up by itself."""
        found = [w.lower() if w.isascii() and w.isalpha() else None for w in words]
        other = [k for k, w in enumerate(words) if not w.isascii() and w.isalpha() and max(w) < _RARE_LETTERS]
        for at in range(0, len(other), 1000):
            some = other[at:at + 1000]
            read = self.tokenizer.normalizer.normalize_str(" ".join(words[k] for k in some))
            letters = read.encode().decode("latin-1").translate(_BYTE_LETTERS).split(chr(_BYTE_LETTERS[32]))
            for k, w, own in zip(some, read.split(" "), letters, strict=True):
                found[k] = own if w.isalpha() else None
        return found

    def learn(self, words: list[bytes]) -> None:
        kind, plain, odd = "H" if self.kind.itemsize == 2 else "I", [], []
        for w, letters in zip(words, self.runs_of_letters([w.decode() for w in words]), strict=True):
            if letters:
                self.known[w] = array(kind, [t.id for t in self.model.tokenize(letters)]).tobytes()
            else:
                (odd if b"\x01" in w else plain).append(w)
        for at in range(0, len(plain), 1000):
            some = plain[at:at + 1000]
            ids = np.array(self.ids([" \x01 ".join(w.decode() for w in some)])[0], self.kind)
            cuts = np.flatnonzero(ids == self.mark[0]).tolist()
            for w, a, b in zip(some, [-1, *cuts], [*cuts, len(ids)], strict=True):
                self.known[w] = ids[a + 1:b].tobytes()
        for w, ids in zip(odd, self.ids([w.decode() for w in odd]), strict=True):
            self.known[w] = np.array(ids, self.kind).tobytes()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Little-endian unsigned ids of each text, of the type ``kind``; null counts as empty."""
        data, ends = text_bytes(texts)
        space = (data == 32) | ((data >= 9) & (data <= 13))
        letter = ((data | 32) >= 97) & ((data | 32) <= 122)
        # the second bytes of the letters from U+00C0 to U+00FF, without the signs for times and divided by
        letter[1:] |= (data[:-1] == 0xC3) & (data[1:] & 0xDF != 0x97)
        new = np.zeros(len(data) + 1, bool)
        new[1:-1] = ~space[1:] & space[:-1] | letter[:-1] & _MARKS[data[1:]]
        new[ends] = True
        start = np.flatnonzero(new)
        words = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(start) - 1, [None, pa.py_buffer(start.astype(np.int64)), pa.py_buffer(data)]
        ).dictionary_encode()
        distinct = [w.rstrip(b"\t\n\x0b\x0c\r ") for w in words.dictionary.to_pylist()]
        if len(self.known) > _CACHED_WORDS:
            self.known.clear()
        self.learn([w for w in dict.fromkeys(distinct) if w not in self.known])
        ids = [self.known[w] for w in distinct]
        pool = np.frombuffer(b"".join(ids), self.kind)
        sizes = np.array([len(x) // self.kind.itemsize for x in ids], np.int64)
        begin, word = np.cumsum(sizes) - sizes, words.indices.to_numpy()
        n = sizes[word]
        to = np.concatenate([[0], np.cumsum(n)])
        out = pool[np.repeat(begin[word] - to[:-1], n) + np.arange(to[-1])]
        cuts = to[np.searchsorted(start, ends)]
        return [out[a:b].tobytes() for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]


@cache
def word_encoder(path: str) -> WordEncoder:
    """An encoder whose known words serve all tasks of a Python worker."""
    return WordEncoder(path)


def tokenize(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """(doc_id, n, ids): token ids of every whole text, with the end id; ``token_ids`` reads them."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        end, width = np.array([end_id], encoder.kind).tobytes(), encoder.kind.itemsize
        for b in slices(batches, limit=8 << 20):
            ids = [x + end for x in encoder.encode(b["text"])]
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array([len(x) // width for x in ids]), pa.array(ids, pa.binary())],
                                             names=["doc_id", "n", "ids"])
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(encode, "doc_id bigint, n bigint, ids binary")


def token_ids(n: pa.Scalar, ids: pa.Scalar) -> np.ndarray:
    """The ``n`` little-endian unsigned ids that a binary value holds, each in as many bytes as there are for it."""
    data = ids.as_buffer()
    return np.frombuffer(data, f"<u{len(data) // n.as_py()}")


def count_tokens(tokens: DataFrame) -> FrequencyTable:
    """Frequencies over all rows; the table is as large as the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, parts, held = np.zeros(0, np.int64), [], 0

        def add() -> None:
            nonlocal total, held
            n = np.bincount(np.concatenate(parts))
            if len(n) > len(total):
                total, n = n, total
            total[:len(n)] += n
            parts.clear()
            held = 0

        for b in batches:
            for size, ids in zip(b["n"], b["ids"], strict=True):
                parts.append(token_ids(size, ids))
                held += len(parts[-1])
                if held >= BLOCK_TOKENS:
                    add()
        if parts:
            add()
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["token", "n"])
    rows = (tokens.select("n", "ids").mapInArrow(count, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n"))
            .orderBy("token").toArrow())
    return FrequencyTable(rows["token"].to_numpy(), rows["n"].to_numpy())


def write_token_files(tokens: DataFrame) -> str:
    """Write (doc_id, n, ids) in ascending order of doc_id, null first, and return the folder of the files."""
    spark = tokens.sparkSession
    table = spark.sparkContext.broadcast(count_tokens(tokens).to_bytes())
    files = max(1, -(-(tokens.agg(F.sum("n")).first()[0] or 0) // FILE_TOKENS), spark.sparkContext.defaultParallelism)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = FrequencyTable.from_bytes(table.value)
        at, marks, parts, held, done = 0, [], [], 0, [0, 0]

        def put(data: bytes) -> pa.RecordBatch:
            nonlocal at
            at += len(data) + 1
            return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], names=["frame"])

        def block() -> pa.RecordBatch:
            nonlocal held
            ids = np.array([-1 if i is None else i for i, _, _ in parts], np.int64)
            sizes = np.array([len(x) for _, x, _ in parts], np.uint32)
            flags = np.array([(i is None) + 2 * last for i, _, last in parts], np.uint8)
            marks.append((at, *done))
            done[0] += held
            done[1] += len(parts)
            data = shared.encode(np.concatenate([x for _, x, _ in parts]))
            parts.clear()
            held = 0
            return put(frame(b"TOKB", ids.tobytes(), sizes.tobytes(), flags.tobytes(), data))

        for batch in batches:
            for doc, size, ids in zip(batch["doc_id"].to_pylist(), batch["n"], batch["ids"], strict=True):
                if not at:
                    yield put(frame(b"TOKT", table.value))
                ids = token_ids(size, ids)
                while len(ids):
                    some, ids = np.split(ids, [BLOCK_TOKENS - held])
                    parts.append((doc, some, not len(ids)))
                    held += len(some)
                    if held == BLOCK_TOKENS:
                        yield block()
        if parts:
            yield block()
        if at:
            end = at
            yield put(frame(b"TOKC", np.array(marks, np.int64).tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array([end.to_bytes(8, "little")], pa.binary())], names=["frame"])

    rows = tokens.select("doc_id", "n", "ids").repartitionByRange(int(files), "doc_id").sortWithinPartitions("doc_id")
    return write_frames(rows.mapInArrow(encode, "frame binary"), "tokens", "\n", SUFFIX)


def checkpoints(content: memoryview) -> np.ndarray:
    """(offset, tokens before, document parts before) of every block of a file."""
    end = int.from_bytes(content[-9:-1], "little")
    return np.frombuffer(read_frame(content, end, b"TOKC")[0][0], np.int64).reshape(-1, 3)


def read_block(content: memoryview, offset: int, table: FrequencyTable) -> Iterator[tuple[int | None, np.ndarray, bool]]:
    """(doc_id, ids, whether the document ends here) of each document part in the block at an offset."""
    (ids, sizes, flags, data), _ = read_frame(content, offset, b"TOKB")
    sizes = np.frombuffer(sizes, np.uint32)
    tokens = table.decode(data, int(sizes.sum()))
    flags = np.frombuffer(flags, np.uint8).tolist()
    for doc, part, flag in zip(np.frombuffer(ids, np.int64).tolist(), np.split(tokens, np.cumsum(sizes)[:-1]), flags, strict=True):
        yield None if flag & 1 else doc, part, flag >= 2


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files of ``folder``."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
                data = memoryview(content.as_buffer())
                table = FrequencyTable.from_bytes(read_frame(data, 0, b"TOKT")[0][0])
                rows, begin, crc, at = [], 0, 0, 0
                for offset in checkpoints(data)[:, 0].tolist():
                    for doc, ids, last in read_block(data, offset, table):
                        at, crc = at + len(ids), zlib.crc32(ids.tobytes(), crc)
                        if last:
                            rows.append((path, doc, begin, at - begin, crc))
                            begin, crc = at, 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (
                        pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64()), strict=True)],
                    names=["path", "doc_id", "begin", "n_tokens", "ids_crc32"])

    rows = materialize(read_files(spark, folder, SUFFIX).mapInArrow(
        index, "path string, doc_id bigint, begin bigint, n_tokens bigint, ids_crc32 bigint"), "token-index")
    files = rows.groupBy("path").agg(F.sum("n_tokens").alias("n"))  # one row for each file
    before = files.select("path", (F.sum("n").over(Window.orderBy("path")) - F.col("n")).alias("before"))
    return rows.join(F.broadcast(before), "path").select(
        "doc_id", (F.col("before") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32")


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Tokenise every document into token files and list what the files hold."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens = materialize(tokenize(spark.read.parquet(table_path(base, "documents")), tokenizer), "tokens")
    return token_index(spark, write_token_files(tokens))
