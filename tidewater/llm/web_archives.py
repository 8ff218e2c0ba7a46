"""WARC archives: writing them, and normalising whole-file gzip into one member per record.

Crawlers and exports often compress an archive as a single gzip stream, in which
no record can be reached without inflating all before it.  The normaliser
inflates each such file once, writes every record as a gzip member of its own, and
puts an index with the offset and length of each record beside the new file.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import Scratch, as_uri, read_file, write_file

RECORD_END = b"\r\n\r\n"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response record, or a revisit without body when ``refers_to`` names the page with the same payload."""
    name = "" if page is None else str(page)
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{name}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": "".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Payload-Length": len(payload),
        "Content-Type": "text/html; charset=utf-8",
    }
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
        payload = b""
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in head.items()), f"Content-Length: {len(payload)}"]
    return "\r\n".join(lines).encode() + RECORD_END + payload + RECORD_END


class RecordReader:
    """Takes records off a stream of WARC bytes, holding one record at a time."""

    def __init__(self, stream: io.BufferedIOBase):
        self.stream = stream

    def __iter__(self) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
        """Headers, body and the whole record as it stands."""
        while line := self.stream.readline():
            if not line.strip():
                continue
            head, fields = [line], {}
            while (line := self.stream.readline()).strip():
                head.append(line)
                name, _, value = line.decode("utf-8", "replace").partition(":")
                fields[name.strip().lower()] = value.strip()
            body = self.stream.read(int(fields.get("content-length", 0)))
            yield fields, body, b"".join([*head, line, body, self.stream.read(len(RECORD_END))])


def write_archives(pages: DataFrame, folder: str, file_bytes: int = 256_000_000) -> DataFrame:
    """Write pages (page_id, url, html) as WARC files, each one gzip stream of about ``file_bytes`` before compression.

    Of pages with equal html the one with the largest id is stored and the others
    refer to it.  Null html is empty.  Returns the files' addresses (uri).
    """
    base = as_uri(pages.sparkSession, folder)
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("html"))
    stored = pages.groupBy(F.sha1("html").alias("digest")).agg(F.max("page_id").alias("stored"), F.count(F.lit(1)).alias("n")).where("n > 1")
    rows = pages.withColumn("digest", F.sha1("html")).join(stored.drop("n"), "digest", "left")
    rows = rows.select("page_id", "url", "html", F.when(F.coalesce(F.col("page_id") != F.col("stored"), F.col("stored").isNotNull()), F.col("stored")).alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, n, out, packer, size = TaskContext.get().partitionId(), 0, None, None, 0

        def close():
            nonlocal out, n, size
            out.write(packer.flush())
            write_file(uri := f"{base}/crawl-{part:06d}-{n:04d}.warc.gz", out)
            out, n, size = None, n + 1, 0
            return pd.DataFrame({"uri": [uri]})

        whole = lambda x: None if pd.isna(x) else int(x)
        for b in batches:
            for page, url, html, refers_to in zip(b["page_id"], b["url"], b["html"], b["refers_to"], strict=True):
                if out is None:
                    out, packer = io.BytesIO(), zlib.compressobj(6, zlib.DEFLATED, 31)
                data = record(whole(page), url, html, whole(refers_to))
                out.write(packer.compress(data))
                size += len(data)
                if size >= file_bytes:
                    yield close()
        if out is not None:
            yield close()

    return rows.mapInPandas(write, "uri string")


def normalise_archives(files: DataFrame, folder: str) -> DataFrame:
    """Rewrite each gzipped WARC file (uri) with one gzip member per record and an index beside it.

    The index ``<file>.idx`` has a JSON line per record: offset, length, type and id.
    Returns uri and records of the new files, named after the old ones.
    """
    base = as_uri(files.sparkSession, folder)

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for uri in b["uri"]:
                out, index = io.BytesIO(), []
                with gzip.open(io.BytesIO(read_file(uri))) as stream:
                    for fields, _, whole in RecordReader(stream):
                        start = out.tell()
                        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                        out.write(packer.compress(whole) + packer.flush())
                        index.append(json.dumps({"offset": start, "length": out.tell() - start, "type": fields.get("warc-type"), "id": fields.get("warc-record-id")}))
                new = f"{base}/{uri.rsplit('/', 1)[1]}"
                write_file(new, out)
                write_file(f"{new}.idx", "\n".join(index).encode())
                yield pd.DataFrame({"uri": [new], "records": [len(index)]})

    return files.repartition(max(1, files.count())).mapInPandas(rewrite, "uri string, records long")


def read_record(archive: bytes, offset: int, length: int) -> tuple[dict[str, str], bytes]:
    """The headers and body of one record, inflating nothing else."""
    fields, body, _ = next(iter(RecordReader(io.BytesIO(gzip.decompress(archive[offset : offset + length])))))
    return fields, body


def read_archives(files: DataFrame) -> DataFrame:
    """Each record of normalised files, by its index: page_id, payload_bytes, payload_digest, record_type, refers_to."""
    page = lambda urn: int(x) if (x := (urn or "").removeprefix("<urn:page:").removesuffix(">")) else None

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for uri in b["uri"]:
                data, rows = read_file(uri), []
                for line in read_file(f"{uri}.idx").decode().splitlines():
                    at = json.loads(line)
                    fields, body = read_record(data, at["offset"], at["length"])
                    kind, sum_ = fields["warc-type"], fields["warc-payload-digest"].removeprefix("sha1:")
                    if kind == "response" and digest(body) != sum_:
                        raise ValueError(f"{uri}: the payload of {fields['warc-record-id']} does not match its digest")
                    rows.append((page(fields["warc-record-id"]), int(fields["payload-length"]), sum_, kind, page(fields.get("warc-refers-to"))))
                out = pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
                yield out.astype({"page_id": "Int64", "refers_to": "Int64"})

    kinds = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return files.repartition(max(1, files.count())).mapInPandas(read, kinds)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive all pages in a fresh shared folder, normalise the archives, and list the records as read back.

    One row per page, repeated rows included; of equal payloads every row with the
    largest page_id is a response.
    """
    scratch = Scratch(pages.sparkSession, "archives")
    raw = scratch.keep(write_archives(pages, scratch.folder("crawl")))
    return read_archives(scratch.keep(normalise_archives(raw, scratch.folder("normalised"))))
