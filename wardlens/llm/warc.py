"""WARC archives of web pages: write, normalise to one gzip member per record, read back.

Spark writes the records of each partition as one gzip stream. Such a stream can
only be read from its start, so the normaliser inflates it once, writes every
record again as a gzip member of its own, and lists where each member lies. A
reader then fetches single records by offset.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.sources.workdir import Scratch

CRLF = "\r\n"
END_OF_RECORD = CRLF * 2
RECORD_ID = re.compile(r"<urn:page:(-?\d+|null)>")
READ_BYTES = 1 << 20
INDEX_SCHEMA = "archive string, offset long, length long"
RECORD_SCHEMA = pa.schema([
    ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("record_type", pa.string()), ("refers_to", pa.int64()),
])
HEX_DIGITS_32, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(text: Column) -> Column:
    """SHA-1 of a text in upper-case base 32: four groups of 40 bits, eight digits each."""
    digest = F.sha1(text)
    groups = (F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4))
    return F.translate(F.concat(*groups), HEX_DIGITS_32, BASE32)


def warc_records(pages: DataFrame, min_payload_bytes: int = 0, captured: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """``(record)``: one WARC record per row of ``pages`` (``page_id, url, html``), without its closing blank lines.

    Of pages with equal payloads of at least ``min_payload_bytes``, the one with the
    largest ``page_id`` is a response and the others are revisits that refer to it.
    """
    html = F.coalesce("html", F.lit(""))
    paged = pages.select("page_id", "url", html.alias("html"), sha1_base32(html).alias("digest"))
    paged = paged.withColumn("bytes", F.octet_length("html"))
    # Smaller payloads are all responses, so they need no common page.
    first = paged.where(F.col("bytes") >= min_payload_bytes).groupBy("digest").agg(F.max("page_id").alias("first_id"))
    repeated = paged.join(first.checkpoint(), "digest", "left").withColumn(
        "revisit",
        F.coalesce((F.col("bytes") >= min_payload_bytes) & ~F.col("page_id").eqNullSafe(F.col("first_id")), F.lit(False)),
    )

    def header(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))

    def urn(page_id: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("null")), F.lit(">"))

    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
        F.col("bytes").cast("string"),
        F.lit(CRLF * 2),
    )
    block = F.when(F.col("revisit"), http).otherwise(F.concat(http, "html"))
    target = header("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "%20"))
    return repeated.withColumn("block", block).select(
        F.concat(
            F.lit(f"WARC/1.0{CRLF}"),
            header("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
            header("WARC-Record-ID", urn("page_id")),
            header("WARC-Date", F.lit(captured)),
            F.coalesce(target, F.lit("")),
            header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
            F.when(F.col("revisit"), header("WARC-Refers-To", urn("first_id"))).otherwise(""),
            header("Content-Type", F.lit("application/http; msgtype=response")),
            header("Content-Length", F.octet_length("block").cast("string")),
            F.lit(CRLF),
            "block",
        ).alias("record")
    )


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and plain path of a location on storage that all executors share."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def header_fields(head: bytes) -> dict[str, str]:
    lines = head.decode().split(CRLF)[1:]
    return {name.lower(): value for name, value in (line.split(": ", 1) for line in lines if line)}


def stream_records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Complete records, closing blank lines included, from the pieces of an inflated archive."""
    buffer = bytearray()
    need = None
    for chunk in chunks:
        buffer += chunk
        while True:
            if need is None:
                end = buffer.find(b"\r\n\r\n")
                if end < 0:
                    break
                need = end + 4 + int(header_fields(bytes(buffer[:end]))["content-length"]) + 4
            if len(buffer) < need:
                break
            yield bytes(buffer[:need])
            del buffer[:need]
            need = None
    if buffer:
        raise ValueError(f"archive ends inside a record, {len(buffer)} bytes left")


def inflate(source) -> Iterator[bytes]:
    inflater = zlib.decompressobj(wbits=31)
    while data := source.read(READ_BYTES):
        while data:
            yield inflater.decompress(data)
            data = inflater.unused_data
            if inflater.eof:
                inflater = zlib.decompressobj(wbits=31)


def normalise_archives(spark: SparkSession, source_dir: str, target_dir: str) -> DataFrame:
    """Rewrite every gzip stream of ``source_dir`` with one member per record.

    The index ``(archive, offset, length)`` is written to ``<target_dir>/index`` and
    returned. An archive appears under its name only when complete, and a repeated
    task writes the same bytes again.
    """

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["path"]):
            name = re.sub(r"(\.txt)?\.gz$", ".warc.gz", path.rsplit("/", 1)[1])
            archive = f"{target_dir}/{name}"
            source_fs, source = open_store(path)
            target_fs, target = open_store(archive)
            target_fs.create_dir(target.rsplit("/", 1)[0])
            partial, offset, rows = f"{target}.{uuid.uuid4().hex}", 0, []
            with source_fs.open_input_stream(source, None) as inp, target_fs.open_output_stream(partial, None) as out:
                for record in stream_records(inflate(inp)):
                    packer = zlib.compressobj(wbits=31)
                    member = packer.compress(record) + packer.flush()
                    out.write(member)
                    rows.append((archive, offset, len(member)))
                    offset += len(member)
            target_fs.move(partial, target)
            yield pd.DataFrame(rows, columns=["archive", "offset", "length"])

    streams = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source_dir).select("path")
    streams.mapInPandas(rewrite, INDEX_SCHEMA).write.parquet(f"{target_dir}/index")
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{target_dir}/index")


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` lists: ``page_id, payload_bytes, payload_digest, record_type, refers_to``.

    Size and digest of a response are taken from its payload; a revisit holds
    none and states those of the page it refers to.
    """

    def page_of(urn: str | None) -> int | None:
        number = RECORD_ID.fullmatch(urn)[1] if urn else "null"
        return None if number == "null" else int(number)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for archive, members in groupby(zip(*(column.to_pylist() for column in batch.columns)), key=lambda m: m[0]):
                store, path = open_store(archive)
                with store.open_input_file(path) as f:
                    for _, offset, length in members:
                        f.seek(offset)
                        head, block = zlib.decompress(f.read(length), wbits=31)[:-4].split(b"\r\n\r\n", 1)
                        http, payload = block.split(b"\r\n\r\n", 1)
                        fields = header_fields(head)
                        kind = fields["warc-type"]
                        size = len(payload) if kind == "response" else int(header_fields(http)["content-length"])
                        digest = fields["warc-payload-digest"].removeprefix("sha1:")
                        if kind == "response":
                            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                        refers_to = page_of(fields.get("warc-refers-to"))
                        rows.append((page_of(fields["warc-record-id"]), size, digest, kind, refers_to))
            # Whole numbers stay whole beside NULL, whatever their size.
            columns = [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 5, RECORD_SCHEMA.types)]
            yield pa.RecordBatch.from_arrays(columns, schema=RECORD_SCHEMA)

    return index.select("archive", "offset", "length").mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )


def archive_pages(pages: DataFrame, folder: str, min_payload_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) as WARC archives below ``folder`` and read them back.

    A NULL html is an empty payload and a NULL url leaves the header out. Rows that
    repeat the largest ``page_id`` of a payload are all responses. A NULL
    ``page_id`` comes back as NULL. Other columns are ignored; an empty table gives
    no records. Returns the rows of ``read_records``.
    """
    scratch = Scratch(pages.sparkSession)
    streams = scratch.path()
    warc_records(pages, min_payload_bytes).write.text(streams, compression="gzip", lineSep=END_OF_RECORD)
    index = normalise_archives(pages.sparkSession, streams, f"{folder}/archives")
    scratch.remove()
    return read_records(index)
