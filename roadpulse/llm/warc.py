"""WARC archives compressed with Zstandard: one frame per record and a shared dictionary.

An archive starts with a skippable frame that holds the dictionary. Each record
is a frame of its own. Spark's text writer puts the frames into files, with an
empty skippable frame as the separator, which every Zstandard reader passes over;
so archives are committed like any other table, on any storage Spark can write.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ARCHIVE_BYTES = 8 << 20
ROWS_AT_ONCE = 500
DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGIC = 0x184D2A50
SEPARATOR = struct.pack("<II", SKIPPABLE_MAGIC, 0).decode("ascii")
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = ("record_id string, record_type string, refers_to string, target_uri string, payload_bytes long, "
                 "payload_digest string, payload binary, problem string")


def payload_digest(payload: bytes) -> str:
    """Base32 of the SHA-1, as in WARC-Payload-Digest."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def render_record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """A response record, or a revisit record that keeps only the HTTP header and refers to the full response."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    address = (uri or "").replace("\r", "%0D").replace("\n", "%0A")
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>",
             f"WARC-Target-URI: {address}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to:
        lines += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(lines).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n"


@lru_cache
def header_dictionary() -> bytes:
    """A dictionary for the text that all records share: their headers and the frame of an HTML page."""
    samples = [render_record(f"urn:page:{n * 7919}", f"https://www.example.com/{n}",
                             f'<!DOCTYPE html><html lang="en"><head><meta charset="utf-8"><title>{n}</title></head>'
                             f"<body><p>{n * n}</p></body></html>".encode(), f"urn:page:{n}" if n % 3 == 0 else None)
               for n in range(2000)]
    return zstandard.train_dictionary(4096, samples).as_bytes()


def write_archives(records: DataFrame, path: str, dictionary: bytes | None = None) -> None:
    """Write records (record_id, uri, payload, refers_to) under ``path``, one archive per partition.

    An archive is later read as a single row, so partitions should hold about
    ``ARCHIVE_BYTES`` of payload. A null payload is empty.
    """
    dictionary = dictionary or header_dictionary()

    def frames(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pack = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True)
        yield pd.DataFrame({"frame": [struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary]})
        for batch in batches:
            for i in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.iloc[i: i + ROWS_AT_ONCE]
                yield pd.DataFrame({"frame": [
                    pack.compress(render_record(name, uri, bytes(payload or b""), refers_to)) for name, uri, payload, refers_to
                    in zip(rows["record_id"], rows["uri"], rows["payload"], rows["refers_to"], strict=True)]})

    (records.select("record_id", "uri", "payload", "refers_to").mapInPandas(frames, "frame binary")
     .select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR).option("compression", "none").text(path))


def split_frames(archive: bytes) -> Iterator[bytes]:
    """Decode an archive frame by frame with the dictionary from its leading skippable frame."""
    view, at, reader = memoryview(archive), 0, zstandard.ZstdDecompressor()
    while at < len(view):
        if len(view) - at < 8:
            raise ValueError("archive ends inside a frame header")
        magic, size = struct.unpack_from("<II", view, at)
        if magic & 0xFFFFFFF0 == SKIPPABLE_MAGIC:
            if magic == DICTIONARY_MAGIC and at == 0:
                content = bytes(view[8: 8 + size])
                if content[:4] == zstandard.FRAME_HEADER:
                    content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
            at += 8 + size
            continue
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if at >= len(view):
                raise ValueError("archive ends inside a record")
            piece = view[at: at + 16384]
            parts.append(frame.decompress(piece))
            at += len(piece) - len(frame.unused_data)
        yield b"".join(parts)


def parse_record(record: bytes) -> dict:
    """Read and validate one record. What is wrong with it, if anything, is in ``problem``."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    out = {"record_id": fields.get("warc-record-id", "").strip("<>") or None, "record_type": fields.get("warc-type"),
           "refers_to": fields.get("warc-refers-to", "").strip("<>") or None, "target_uri": fields.get("warc-target-uri"),
           "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
           "payload_bytes": None, "payload": None, "problem": None}
    length = fields.get("content-length", "")
    if not version.startswith("WARC/1.") or not out["record_id"] or not out["record_type"] or not length.isdecimal():
        return out | {"problem": "missing or malformed header"}
    if len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        return out | {"problem": "wrong length"}
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    stated = next((line.partition(b":")[2].strip() for line in http.split(b"\r\n")
                   if line.lower().startswith(b"content-length:")), b"")
    if out["record_type"] == "revisit":
        return out | {"payload_bytes": int(stated) if stated.isdigit() else None}
    out |= {"payload": payload, "payload_bytes": len(payload)}
    if stated.isdigit() and int(stated) != len(payload):
        return out | {"problem": "wrong payload length"}
    if out["payload_digest"] not in (None, payload_digest(payload)):
        return out | {"problem": "wrong payload digest"}
    return out | {"payload_digest": payload_digest(payload)}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read a folder of archives into one row per record.

    Invalid records stay in the result and say what is wrong in ``problem``; so does
    an archive that breaks off, in a row of its own after its readable records.
    Payloads are left out unless asked for.
    """
    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]
        for batch in batches:
            for archive in batch["content"]:
                rows = []
                try:
                    for record in split_frames(archive):
                        rows.append(parse_record(record) | ({} if payloads else {"payload": None}))
                        if len(rows) == ROWS_AT_ONCE:
                            yield pd.DataFrame(rows, columns=columns)
                            rows = []
                except (ValueError, zstandard.ZstdError) as error:
                    rows.append({"problem": f"unreadable archive: {error}"})
                yield pd.DataFrame(rows, columns=columns)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(records, RECORD_SCHEMA)


def with_revisits(pages: DataFrame, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Records for ``pages`` (page_id, url, html): of equal payloads, the largest page_id keeps the full response.

    Revisits are found among digests alone. The payloads move once, dealt by page
    into partitions of about ``archive_bytes``.
    """
    payload = F.coalesce(pages["html"], F.lit("")).cast("binary")
    hashed = pages.select(pages["page_id"].alias("page_id"), pages["url"].alias("uri"), payload.alias("payload"),
                          F.unhex(F.sha1(payload)).alias("digest"))
    archives = (pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0) // archive_bytes + 1
    digests = hashed.select("page_id", "digest")
    kept = digests.groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("copies")).where("copies > 1")
    revisits = digests.join(kept, "digest").where("page_id <> kept").select("page_id", "digest", "kept").distinct()
    name = lambda column: F.concat(F.lit("urn:page:"), F.col(column))
    return (hashed.repartition(archives, "page_id", "digest")
            .join(revisits.repartition(archives, "page_id", "digest"), ["page_id", "digest"], "left")
            .select(F.coalesce(name("page_id"), F.lit("urn:page:")).alias("record_id"), "uri", "payload",
                    name("kept").alias("refers_to")))


def archive_pages(pages: DataFrame, path: str) -> DataFrame:
    """Archive all pages under ``path`` and return what the archives hold, one row per page.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to. Null
    html is an empty payload, a null url an empty address. Repeated rows are
    archived as often as they occur. Any invalid record stops the job.
    """
    write_archives(with_revisits(pages), path)
    number = lambda column: F.regexp_extract(column, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return read_archives(pages.sparkSession, path, payloads=False).select(
        F.when(F.col("problem").isNull(), number("record_id")).otherwise(F.raise_error("problem")).alias("page_id"),
        "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))
