"""Web archives with a shared Zstandard dictionary (.warc.zst).

A dictionary is built from a bounded sample of the records.  Each archive starts with it, in a
skippable frame, and every record is a frame of its own, so a reader can start at any record.
Pages whose content was archived before become short revisit records.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrecon.llm.frame_files import read_files, write_frames
from fleetrecon.llm.linking import first_of_class
from fleetrecon.session import materialize
from fleetrecon.sources.tables import table_path

SUFFIX = ".warc.zst"
#: Each frame is followed by an empty skippable frame, which readers pass over.
SEPARATOR = "P*M\x18\x00\x00\x00\x00"
DICTIONARY_MAGIC = b"]*M\x18"
#: Records, and characters of each, that the dictionary is trained on.
SAMPLE_RECORDS, SAMPLE_CHARS, DICTIONARY_BYTES = 1000, 8192, 65536
ARCHIVE_DATE = "1970-01-01T00:00:00Z"
_ROW = ("page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, "
        "url string")


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
                date: str = ARCHIVE_DATE) -> bytes:
    """One WARC 1.1 record: a response, or a revisit of the record ``refers_to`` without the payload."""
    name = "none" if page_id is None else page_id
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{name}>", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}",
            f"WARC-Target-URI: {quote(url, safe='%/:=&?~#+!$,;@()*[]' + chr(39)) if url else f'urn:page:{name}'}",
            "Content-Type: application/http; msgtype=response"]
    if refers_to is None:
        block += payload
    else:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """(WARC headers, HTTP headers, body) of every record of one archive."""
    size = int.from_bytes(archive[4:8], "little")
    words = zstandard.ZstdCompressionDict(archive[8:8 + size]) if archive[:4] == DICTIONARY_MAGIC and size else None
    with zstandard.ZstdDecompressor(dict_data=words).stream_reader(archive, read_across_frames=True) as stream:
        held = b""

        def take(until: int | bytes) -> bytes:
            nonlocal held
            while len(held) < until if isinstance(until, int) else until not in held:
                more = stream.read(1 << 20)
                if not more:
                    if held or isinstance(until, int):
                        raise ValueError("the archive ends within a record")
                    return b""
                held += more
            at = until if isinstance(until, int) else held.index(until) + len(until)
            out, held = held[:at], held[at:]
            return out

        def fields(text: bytes) -> dict[str, str]:
            return dict(re.findall(r"^([^:\r\n]+): ?([^\r\n]*)", text.decode(), re.M))

        while head := take(b"\r\n\r\n"):
            warc = fields(head)
            block = take(int(warc["Content-Length"]) + 4)[:-4]
            http, _, body = block.partition(b"\r\n\r\n")
            yield warc, fields(http), body


def train_dictionary(pages: DataFrame, records: int = SAMPLE_RECORDS) -> bytes:
    """A dictionary from the ``records`` records with the smallest hash of their id; empty if there are none."""
    chosen = pages.where("page_id IS NOT NULL").select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(records)
    ids = [r.page_id for r in chosen.collect()]  # ids first, so that no task sends texts that are not wanted
    rows = (pages.where(F.col("page_id").isin(ids)).select("page_id", "url", F.left("html", F.lit(SAMPLE_CHARS)).alias("html"))
            .limit(records).collect())
    samples = [warc_record(r.page_id, r.url, (r.html or "").encode(), None) for r in rows]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few or too uniform records to train on
        return b"".join(samples)[-DICTIONARY_BYTES:]


def write_archives(pages: DataFrame, revisit_from: int = 0, date: str = ARCHIVE_DATE) -> str:
    """Archive ``pages`` (page_id, url, html), an archive for each input split, and return their folder.

    Of pages with equal payloads of ``revisit_from`` bytes or more, the one with the smallest
    page_id is a response and the others revisit it.  Null html is an empty payload.  A page
    without an id, and each of several rows with the smallest id, is a response.
    """
    keys = materialize(pages.where(F.octet_length(F.coalesce("html", F.lit(""))) >= revisit_from)
                       .select("page_id", F.sha2(F.coalesce("html", F.lit("")), 256).alias("same")), "payload-keys")
    first = first_of_class(keys, "same", "page_id", "payloads").where("copies > 1").select("same", "first_id")
    revisits = materialize(keys.join(first, "same").where("page_id != first_id")
                           .select("page_id", F.col("first_id").alias("refers_to")).distinct(), "revisits")
    words = train_dictionary(pages)
    shared = pages.sparkSession.sparkContext.broadcast(words)

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, begun = shared.value, False
        packer = zstandard.ZstdCompressor(level=6, dict_data=zstandard.ZstdCompressionDict(words) if words else None)
        for whole in batches:
            for at in range(0, whole.num_rows, 64):
                rows = whole.slice(at, 64).to_pylist()
                frames = [packer.compress(warc_record(r["page_id"], r["url"], (r["html"] or "").encode(), r["refers_to"],
                                                      date)) for r in rows]
                if not begun:
                    frames.insert(0, DICTIONARY_MAGIC + len(words).to_bytes(4, "little") + words)
                    begun = True
                yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["frame"])

    rows = pages.select("page_id", "url", "html").join(revisits, "page_id", "left")
    return write_frames(rows.mapInArrow(archive, "frame binary"), "archives", SEPARATOR, SUFFIX)


def archive_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each record of the archives in ``folder``; the payload of a response is digested anew."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for warc, http, body in read_records(content.as_py()):
                    page, refers = (re.search(r"urn:page:(-?\d+)", warc.get(k, "")) for k in
                                    ("WARC-Record-ID", "WARC-Refers-To"))
                    kind = warc["WARC-Type"]
                    digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
                    if kind == "response" and digest != base64.b32encode(hashlib.sha1(body).digest()).decode():
                        raise ValueError(f"damaged record {warc['WARC-Record-ID']}")
                    rows.append((page and int(page[1]), int(http["Content-Length"]), digest, kind,
                                 refers and int(refers[1]), warc["WARC-Target-URI"]))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (
                            pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()), strict=True)],
                        names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"])
    return read_files(spark, folder, SUFFIX).select("content").mapInArrow(index, _ROW)


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive every page and list the records read back from the archives."""
    return archive_index(spark, write_archives(spark.read.parquet(table_path(base, "pages"))))
