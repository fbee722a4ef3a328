"""WARC archives compressed with Zstandard, one frame per record and a shared dictionary.

Each archive begins with a skippable frame that holds a dictionary built from the
archive's own first records; every record is then a frame of its own that needs only this
dictionary, so single records can be read and archives can be joined by concatenation.

Archives are written by Spark's text writer, which commits whole files on any file system
and replaces the output of lost tasks. It puts a separator after each row, here an empty
skippable frame, which Zstandard readers pass over.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

DICTIONARY_MAGIC = 0x184D2A5D
SEPARATOR = struct.pack("<II", 0x184D2A50, 0)
DICTIONARY_BYTES = 1 << 16
SAMPLE_BYTES = 3 << 20
BATCH_BYTES = 4 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SMALLEST_REVISIT = 100


def mark_revisits(pages: DataFrame, smallest: int = SMALLEST_REVISIT) -> DataFrame:
    """Rows to archive from ``page_id``, ``url`` and ``html``: the payload is the page in
    UTF-8, a NULL page an empty one. ``refers_to`` names the smallest page id with the
    same payload when that is another page and the payload has ``smallest`` bytes or more.

    Rows that repeat both the page id and the payload of a response are responses too.
    A NULL page id never is the smallest unless all are NULL. Other columns are left out.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    first = (rows.where(F.octet_length("payload") >= smallest).groupBy("digest")
             .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
             .select("digest", "first_id"))
    revisit = F.col("first_id").isNotNull() & ~F.col("first_id").eqNullSafe(F.col("page_id"))
    return rows.join(first, "digest", "left").select(
        "page_id", "url", "digest", F.octet_length("payload").alias("length"),
        F.when(revisit, F.col("first_id")).alias("refers_to"),
        F.when(~revisit, F.col("payload")).alias("payload"))


def _record(row: dict, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['length']}\r\n\r\n".encode()
    block = http + (row["payload"] or b"")
    revisit = row["refers_to"] is not None
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: <urn:page:{'' if row['page_id'] is None else row['page_id']}>", f"WARC-Date: {date}"]
    if row["url"]:
        lines.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in row["url"]))
    if revisit:
        lines += [f"WARC-Refers-To: <urn:page:{row['refers_to']}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    lines += [f"WARC-Payload-Digest: sha256:{row['digest']}",
              "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def _archive(date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        def batch_of(frames: list[bytes]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"frame": pa.array(frames, pa.binary())})

        records = (_record({c: batch.column(c)[i].as_py() for c in batch.schema.names}, date)
                   for batch in batches for i in range(batch.num_rows))
        sample, size = [], 0
        for record in records:
            sample.append(record)
            size += len(record)
            if size >= SAMPLE_BYTES:
                break
        if not sample:
            return
        try:
            dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, [r[:1 << 17] for r in sample], k=200, d=8)
        except zstandard.ZstdError:  # too few records to learn from, so they are the dictionary themselves
            dictionary = zstandard.ZstdCompressionDict(b"".join(sample)[-DICTIONARY_BYTES:], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=3)
        raw = dictionary.as_bytes()
        yield batch_of([struct.pack("<II", DICTIONARY_MAGIC, len(raw)) + raw])
        compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
        frames, size = [], 0
        for part in (sample, records):
            for record in part:
                frames.append(compressor.compress(record))
                size += len(frames[-1])
                if size >= BATCH_BYTES:
                    yield batch_of(frames)
                    frames, size = [], 0
        if frames:
            yield batch_of(frames)
    return write


def write_archives(records: DataFrame, folder: str, date: str) -> None:
    """Write rows of ``mark_revisits`` as archives, one per partition, to a new folder.
    ``date`` is the capture time of all records."""
    frames = records.mapInArrow(_archive(date), StructType([StructField("frame", BinaryType())]))
    (frames.select(F.col("frame").cast(StringType()).alias("value")).write
     .option("encoding", "ISO-8859-1").option("lineSep", SEPARATOR.decode("latin-1")).text(folder))


def _records(archive: pa.Buffer) -> Iterator[dict]:
    import zstandard
    magic, length = struct.unpack("<II", archive[:8]) if archive.size >= 8 else (0, 0)
    options = {"dict_data": zstandard.ZstdCompressionDict(archive[8:8 + length].to_pybytes())} if magic == DICTIONARY_MAGIC else {}
    stream = io.BufferedReader(zstandard.ZstdDecompressor(**options).stream_reader(archive, read_across_frames=True), 1 << 17)

    def headers() -> dict[str, str]:
        lines = iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
        return {k.lower(): v for k, _, v in (x.decode().partition(": ") for x in lines)}

    number = lambda urn: int(urn[len("<urn:page:"):-1]) if len(urn) > len("<urn:page:>") else None
    while stream.readline():
        warc = headers()
        block = io.BytesIO(stream.read(int(warc["content-length"])))
        stream.read(4)
        http = {k.lower(): v for k, _, v in (x.decode().rstrip("\r\n").partition(": ")
                                             for x in iter(block.readline, b"\r\n"))}
        revisit = warc["warc-type"] == "revisit"
        yield {"page_id": number(warc["warc-record-id"]), "url": warc.get("warc-target-uri"),
               "record_type": warc["warc-type"], "refers_to": number(warc.get("warc-refers-to", "")),
               "length": int(http["content-length"]), "digest": warc["warc-payload-digest"].removeprefix("sha256:"),
               "payload": None if revisit else block.read()}


_RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                     ("refers_to", pa.int64()), ("length", pa.int64()), ("digest", pa.string()),
                     ("payload", pa.binary())])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column(0):
            rows, size = [], 0
            for record in _records(content.as_buffer()):
                rows.append(record)
                size += len(record["payload"] or b"") + 200
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, _RECORD)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of the archives in ``folder``: ``page_id``, ``url``, ``record_type``,
    ``refers_to``, ``length`` and ``digest`` as recorded, and ``payload`` (NULL for
    revisits). A task holds one compressed archive at a time."""
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return archives.select("content").mapInArrow(
        _read, "page_id long, url string, record_type string, refers_to long, length long, digest string, payload binary")
