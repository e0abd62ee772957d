"""Web archives in which every record can be read on its own, and reading them back.

Pages are written as WARC 1.1 records. Each archive begins with a skippable Zstandard frame that
holds a dictionary trained on its own records, followed by one compressed frame per record. Pages
with equal payloads are stored once: the page with the smallest id is a response, the others are
revisit records that refer to it and carry no payload.

Archives are written by Spark's committed text output, whose record separator is an empty skippable
frame, so a lost executor or a retried task leaves neither gaps nor half-written archives.

Defined results for odd input: a null page is an empty payload; a page without an id is a response
unless a page with an id has the same payload; rows that repeat the responding page's id and payload
are responses too; an empty table gives no records; other columns are left out of the archive.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, islice

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardmart.session import work_folder

DICTIONARY_FRAME = 0x184D2A5D
#: An empty skippable frame; all its bytes are ASCII, so it can stand between the text output's rows.
SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
DICTIONARY_BYTES = 64 << 10
#: Records from which an archive's dictionary is trained: the first ones up to so many bytes.
TRAINING_BYTES = 4 << 20
#: An archive ends after so many bytes of records, or so many frames; both bound what reading it back takes.
ARCHIVE_BYTES = 128 << 20
ARCHIVE_FRAMES = 20_000
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def record(page_id: int | None, url: str | None, payload: bytes, sha1: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; with ``refers_to``, a revisit record without the payload."""
    digest = base64.b32encode(bytes.fromhex(sha1)).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = (url or "about:blank").replace("\r", "%0D").replace("\n", "%0A")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}"]
    head += [f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}", f"WARC-Target-URI: {target}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def train(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary from the records; their own bytes where they are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=512, d=8, level=3)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(records)[:DICTIONARY_BYTES], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def frames(records: Iterator[bytes]) -> Iterator[bytes]:
    """The frames of one archive: the dictionary, then each record compressed with it."""
    first, size = [], 0
    for one in records:
        first.append(one)
        size += len(one)
        if size >= TRAINING_BYTES:
            break
    if not first:
        return
    dictionary = train(first)
    content = dictionary.as_bytes()
    yield struct.pack("<II", DICTIONARY_FRAME, len(content)) + content
    compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
    yield from map(compressor.compress, first)
    yield from map(compressor.compress, records)


def portion(records: Iterator[bytes], archive_bytes: int) -> Iterator[bytes]:
    """The next records up to an archive's limits; leaves room for a dictionary and one empty frame."""
    size = 0
    for one in islice(records, ARCHIVE_FRAMES - 2):
        yield one
        size += len(one)
        if size >= archive_bytes:
            return


def rows_of_archives(records: Iterator[bytes], archive_bytes: int) -> Iterator[list[bytes]]:
    """The frames of one archive after another, as output rows.

    The output begins a new file after every ``ARCHIVE_FRAMES`` rows, so an archive that ends earlier is
    filled up with empty frames before the next one.
    """
    written = 0
    for one in records:
        if written:
            yield [b""] * (ARCHIVE_FRAMES - written)
        written = 0
        for frame in frames(portion(chain([one], records), archive_bytes)):
            written += 1
            yield [frame]


def read_records(archive: bytes) -> Iterator[tuple]:
    """The records of one archive, in the columns of ``RECORDS``; checks each payload's digest."""
    magic, size = struct.unpack_from("<II", archive)
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive doesn't begin with a dictionary frame")
    dictionary = zstandard.ZstdCompressionDict(archive[8 : 8 + size])
    source = io.BytesIO(archive)
    source.seek(8 + size)
    stream = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(source, read_across_frames=True), 1 << 20)
    while stream.readline():
        head = dict(line.split(": ", 1) for line in iter(lambda: stream.readline().decode().rstrip("\r\n"), ""))
        block = stream.read(int(head["Content-Length"]))
        stream.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        length = int(http.rpartition(b"Content-Length: ")[2])
        digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
        if head["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"the payload of {head['WARC-Record-ID']} doesn't match its digest")
        ids = [head.get(k, "").removeprefix("<urn:page:").removesuffix(">") for k in ("WARC-Record-ID", "WARC-Refers-To")]
        page_id, refers_to = (int(i) if i else None for i in ids)
        yield page_id, head["WARC-Target-URI"], head["WARC-Type"], refers_to, length, digest, payload


def write_archives(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> str:
    """Write one record per page into archives in a new shared folder; return that folder.

    Payloads under ``least_bytes`` are never replaced by a revisit. An archive ends with the record that
    brings it to ``archive_bytes`` before compression.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html"))
    rows = rows.withColumn("sha1", F.sha1("html"))
    firsts = rows.where(F.octet_length("html") >= least_bytes).groupBy("sha1").agg(F.min("page_id").alias("first_id"))
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")).alias("refers_to")
    linked = rows.join(firsts.hint("shuffle_hash"), "sha1", "left").select("page_id", "url", "html", "sha1", refers_to)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def archive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def whole(value):
            return None if pd.isna(value) else int(value)

        records = (
            record(whole(page_id), url, html.encode(), sha1, whole(refers_to), date)
            for batch in batches
            for page_id, url, html, sha1, refers_to in zip(*(batch[c].tolist() for c in batch))
        )
        for rows in rows_of_archives(records, archive_bytes):
            yield pd.DataFrame({"value": rows})

    as_text = linked.select(F.col("page_id").cast("string").alias("page_id"), "url", "html", "sha1", F.col("refers_to").cast("string").alias("refers_to"))
    path = f"{work_folder(pages.sparkSession, 'archives')}/warc"
    written = as_text.mapInPandas(archive, "value binary").select(F.col("value").cast("string")).write
    written.option("lineSep", SEPARATOR).option("maxRecordsPerFile", ARCHIVE_FRAMES).text(path)
    return path


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in ``path``, in the columns of ``RECORDS``."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in RECORDS.split(", ")]
        for batch in batches:
            for archive in batch["content"]:
                chunk, size = [], 0
                for row in read_records(archive):
                    chunk.append(row)
                    size += len(row[-1])
                    if size >= TRAINING_BYTES:
                        yield pd.DataFrame(chunk, columns=names, dtype=object)
                        chunk, size = [], 0
                if chunk:
                    yield pd.DataFrame(chunk, columns=names, dtype=object)

    return spark.read.format("binaryFile").load(path).where("length > 0").select("content").mapInPandas(read, RECORDS)
