"""WARC archives of web pages: written as whole-file gzip streams, normalised to one gzip member per record.

A crawler that compresses a whole file as one stream leaves an archive in which no record can be reached without
inflating everything before it. The normaliser inflates each such stream once, writes every record as a member
of its own, and puts a sidecar index of offsets beside the archive, so any record is one seek away. On the way it
turns repeated payloads into revisit records that refer to one full response.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusrank.llm.files import open_store
from corpusrank.session import fresh_dir, materialize

CHUNK = 1 << 18
LEVEL = 6
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ENTRY_SCHEMA = "archive string, entry bigint, record_id string, page_id bigint, payload_bytes bigint, payload_digest string"
INDEX_SUFFIX = ".index.jsonl"


def digest_label(sha1_hex: str) -> str:
    return "sha1:" + base64.b32encode(bytes.fromhex(sha1_hex)).decode()


def response_record(record_id: str, url: str, digest: str, payload: bytes) -> bytes:
    """A response record with its HTTP head and full payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return _record({
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": digest_label(digest),
        "Content-Type": "application/http; msgtype=response",
    }, http.encode() + payload)


def revisit_record(response: bytes, refers_to: str) -> bytes:
    """The record of a payload that another record holds: the same headers and HTTP head, no payload."""
    headers, block = parse_record(response)
    headers |= {"WARC-Type": "revisit", "WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    del headers["Content-Length"]
    return _record(headers, block[: block.index(b"\r\n\r\n") + 4])


def _record(headers: dict[str, str], block: bytes) -> bytes:
    lines = [f"{name}: {' '.join(value.split())}\r\n" for name, value in headers.items()]
    head = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """The headers and the block of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in head.decode().split("\r\n")[1:])
    return headers, rest[: int(headers["Content-Length"])]


def records_of_stream(source: BinaryIO) -> Iterator[bytes]:
    """The records of a gzip file, inflated once from start to end, holding one record at a time.

    Takes a single stream as well as one with several members.
    """
    inflate = zlib.decompressobj(31)
    ready = bytearray()
    while compressed := source.read(CHUNK):
        while compressed:
            ready += inflate.decompress(compressed)
            compressed = inflate.unused_data
            if inflate.eof:
                inflate = zlib.decompressobj(31)
        start = 0
        while (head := ready.find(b"\r\n\r\n", start)) >= 0:
            length = ready.find(b"\r\nContent-Length: ", start, head + 2) + 18
            end = head + 8 + int(ready[length : ready.index(b"\r\n", length)])
            if end > len(ready):
                break
            yield bytes(ready[start:end])
            start = end
        del ready[:start]


def write_streams(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id, url, html`` to archives, each one gzip stream, and return one row per record.

    Every task attempt writes a file of its own name. Only archives named in the returned rows count, so what a
    lost attempt leaves behind is never read.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        archive, out, entry = f"{folder}/{uuid.uuid4().hex}.warc.gz", None, 0
        deflate = zlib.compressobj(1, zlib.DEFLATED, 31)
        for batch in batches:
            if out is None and len(batch):
                store, path = open_store(archive)
                out = store.open_output_stream(path, compression=None)
            rows = []
            for page_id, url, html in zip(batch["page_id"], batch["url"], batch["html"]):
                payload, record_id = html.encode(), f"urn:uuid:{uuid.uuid4()}"
                digest = hashlib.sha1(payload).hexdigest()
                out.write(deflate.compress(response_record(record_id, url, digest, payload)))
                rows.append((archive, entry, record_id, page_id, len(payload), digest))
                entry += 1
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in ENTRY_SCHEMA.split(", ")]).astype({"page_id": "Int64"})
        if out is not None:
            out.write(deflate.flush())
            out.close()

    open_store_folder(folder)
    texts = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        F.coalesce("url", F.lit("")).alias("url"),
        F.coalesce("html", F.lit("")).alias("html"),
    )
    return materialize(texts.mapInPandas(write, ENTRY_SCHEMA), f"{folder}/entries")


def open_store_folder(folder: str) -> None:
    store, path = open_store(folder)
    store.create_dir(path, recursive=True)


def mark_repeats(entries: DataFrame, smallest: int) -> DataFrame:
    """Add the record and page that hold the payload of each repeat, null for records that keep theirs.

    Of equal payloads of at least ``smallest`` bytes, the one with the largest page id keeps it.
    """
    holders = (
        entries.where(F.col("payload_bytes") >= smallest)
        .groupBy("payload_digest")
        .agg(F.max(F.struct("page_id", "record_id")).alias("holder"), F.count("*").alias("n"))
        .where("n > 1")
        .select("payload_digest", F.col("holder.record_id").alias("held_by"))
    )
    large = F.col("payload_bytes") >= smallest
    joined = entries.join(holders, "payload_digest", "left")
    return joined.withColumn("held_by", F.when(large & (F.col("held_by") != F.col("record_id")), F.col("held_by")))


def normalise_streams(entries: DataFrame, folder: str) -> DataFrame:
    """Rewrite each whole-file stream with one gzip member per record and a sidecar index of offsets.

    ``entries`` names the records of each archive and, in ``held_by``, those to turn into revisits. An index line
    holds a record's offset, compressed length and id. Returns the rewritten archives as ``archive, records``.
    """

    def rewrite(key: tuple[str], group: pd.DataFrame) -> pd.DataFrame:
        source, path = open_store(key[0])
        target = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        store, target_path = open_store(target)
        held_by = dict(zip(group["entry"], group["held_by"]))
        offset = count = 0
        with (
            source.open_input_stream(path, compression=None) as stream,
            store.open_output_stream(target_path, compression=None) as out,
            store.open_output_stream(target_path + INDEX_SUFFIX, compression=None) as index,
        ):
            for count, record in enumerate(records_of_stream(stream), 1):
                if holder := held_by[count - 1]:
                    record = revisit_record(record, holder)
                deflate = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
                member = deflate.compress(record) + deflate.flush()
                out.write(member)
                index.write(json.dumps({"offset": offset, "length": len(member)}).encode() + b"\n")
                offset += len(member)
        return pd.DataFrame({"archive": [target], "records": [count]})

    open_store_folder(folder)
    archives = entries.select("archive").distinct().count()
    # A task for each archive: these rows are few, but the work behind each is not.
    grouped = entries.select("archive", "entry", "held_by").repartition(max(1, archives), "archive").groupBy("archive")
    return materialize(grouped.applyInPandas(rewrite, "archive string, records bigint"), f"{folder}/archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """Read every record of normalised archives by way of their sidecar indexes.

    Returns ``record_id, record_type, url, payload_bytes, payload_digest, refers_to``. Length and digest are those
    of the full payload: measured on a response, taken from the kept headers of a revisit.
    """
    schema = "record_id string, record_type string, url string, payload_bytes bigint, payload_digest string, refers_to string"

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for archive in (name for batch in batches for name in batch["archive"]):
            store, path = open_store(archive)
            with store.open_input_stream(path + INDEX_SUFFIX, compression=None) as index:
                places = [json.loads(line) for line in index.read().splitlines()]
            with store.open_input_file(path) as file:
                for first in range(0, len(places), 1000):
                    rows = [_summary(file.read_at(p["length"], p["offset"])) for p in places[first : first + 1000]]
                    yield pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])

    return archives.select("archive").repartition(max(1, archives.count()), "archive").mapInPandas(read, schema)


def _summary(member: bytes) -> tuple:
    headers, block = parse_record(zlib.decompress(member, 31))
    http, _, payload = block.partition(b"\r\n\r\n")
    record_id, url = headers["WARC-Record-ID"].strip("<>"), headers["WARC-Target-URI"]
    if headers["WARC-Type"] == "revisit":
        size = int(http.rpartition(b"Content-Length: ")[2])
        digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
        return record_id, "revisit", url, size, digest, headers["WARC-Refers-To"].strip("<>")
    return record_id, "response", url, len(payload), hashlib.sha1(payload).hexdigest(), None


def archive_pages(pages: DataFrame, smallest: int = 1000, folder: str | None = None) -> DataFrame:
    """Archive ``page_id, url, html`` below ``folder`` (by default in the work folder) and read the archives back.

    Returns one row per page: ``page_id, payload_bytes, payload_digest, record_type, refers_to`` (the page id of
    the response that holds a revisit's payload), ``url`` and ``record_id``. A null html is an empty payload, a null
    url an empty one. Repeated rows get a record each. An empty table gives an empty result.
    """
    folder = folder or fresh_dir(pages.sparkSession, "warc")
    entries = write_streams(pages, f"{folder}/streams")
    archives = normalise_streams(mark_repeats(entries, smallest), f"{folder}/members")
    pages_of = entries.select("record_id", "page_id")
    holders = entries.select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("holder"))
    # Written first: what comes out of a few archive names is far larger than Spark would guess for a join.
    read = materialize(read_archives(archives), f"{folder}/read")
    read = read.join(pages_of, "record_id")
    # Responses refer to nothing, so only revisits take part in the second join.
    responses = read.where("refers_to IS NULL").withColumn("holder", F.lit(None).cast("bigint"))
    return responses.unionByName(read.where("refers_to IS NOT NULL").join(holders, "refers_to")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", F.col("holder").alias("refers_to"), "url", "record_id"
    )
