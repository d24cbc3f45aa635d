"""Write and read WARC archives, and put the records of each capture together.

A capture is spread over records: the request, the response (or a revisit that
refers to an earlier response with the same payload) and metadata.  They name
each other in WARC-Concurrent-To.

Files are written and read in pieces: memory holds single records, never a file.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from adpulse.llm.storage import measured, stored

# Records in one file of an archive; a file is read by one task.
FILE_RECORDS = 6000
# Bytes read at a time; what follows a gzip member in a piece is copied once for each member.
PIECE = 1 << 16
GZIP = b"\x1f\x8b\x08"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = "\r\n\r\n"
HEADERS = {"WARC-Type": "type", "WARC-Record-ID": "record_id", "WARC-Date": "date", "WARC-Target-URI": "target_uri",
           "WARC-Concurrent-To": "concurrent_to", "WARC-Refers-To": "refers_to", "WARC-Payload-Digest": "payload_digest",
           "Content-Type": "content_type"}
_RECORD = ", ".join(f"{name} string" for name in HEADERS.values()) + ", block binary, problem string"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of ``data`` in base 32 (A-Z, 2-7), as WARC headers write it: five bytes make eight digits."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(data), 10 * i + 1, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def with_revisits(responses: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Turn responses whose payload another one also has into revisits of that one.

    ``responses`` has id (number) and payload; type, payload_digest and refers_to (an
    id, else null) are added.  Of equal payloads of ``least_bytes`` or more, the one
    with the largest id stays a response.  A null payload counts as empty.
    """
    rows = responses.withColumn("payload_digest", base32_sha1(F.encode(F.coalesce("payload", F.lit("")), "UTF-8")))
    large = F.octet_length(F.coalesce("payload", F.lit(""))) >= least_bytes
    same = (rows.where(large).groupBy("payload_digest").agg(F.max("id").alias("original"), F.count("*").alias("n"))
            .where("n > 1").drop("n"))
    other = large & F.col("original").isNotNull() & (F.col("id") < F.col("original"))
    return (rows.join(measured(stored(same)), "payload_digest", "left").withColumn("type", F.when(other, "revisit").otherwise("response"))
            .withColumn("refers_to", F.when(other, F.col("original"))).drop("original"))


@F.pandas_udf(BinaryType())
def _compressed(records: pd.Series) -> pd.Series:
    """Each record as a gzip member, without the last byte of its size."""
    def member(data: bytes) -> bytes:
        packer = zlib.compressobj(6, wbits=31)
        packed = packer.compress(data) + packer.flush()
        if packed[-1]:  # from 16 MB on the size needs that byte; an empty member behind it ends with 0 again
            packer = zlib.compressobj(6, wbits=31)
            packed += packer.flush()
        return packed[:-1]

    return records.map(member)


def write_archive(records: DataFrame, folder: str) -> None:
    """Write records as WARC files to a new folder, each record compressed by itself with gzip.

    ``records`` has the columns that ``read_archive`` returns but for problem, with block as
    text; a header whose column is null is left out, and line breaks in headers are
    percent-encoded.  Revisits get the profile of equal payloads.  An empty table
    gives a folder without records.

    Spark's text files end each row with a separator.  A gzip member ends with its size in
    four bytes, the last of which is 0, and that byte serves as the separator here.
    """
    def header(name: str, value: Column) -> Column:
        value = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    block = F.coalesce("block", F.lit(""))
    text = F.concat(F.lit("WARC/1.1\r\n"), *[header(name, F.col(column)) for name, column in HEADERS.items()],
                    header("WARC-Profile", F.when(F.col("type") == "revisit", SAME_PAYLOAD)),
                    F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit(END), block, F.lit(END))
    (records.select(_compressed(F.encode(text, "UTF-8")).cast("string").alias("value")).write.option("lineSep", "\0")
     .option("compression", "none").option("maxRecordsPerFile", FILE_RECORDS).text(folder))


def unpacked(file) -> Iterator[bytes | None]:
    """The content of a plain or gzip-compressed file in pieces; None stands for a part that cannot be unpacked."""
    data = file.read(PIECE)
    if not data.startswith(GZIP):
        while data:
            yield data
            data = file.read(PIECE)
        return
    member = None
    while data:
        if member is None:
            start = data.find(GZIP)
            if start < 0:  # the mark of the next member may have begun
                more = file.read(PIECE)
                data = data[-2:] + more if more else b""
                continue
            data, member = data[start:], zlib.decompressobj(31)
        try:
            piece = member.decompress(data, PIECE)
        except zlib.error:
            yield None
            data, member = data[1:], None
            continue
        if piece:
            yield piece
        if member.eof:
            data, member = member.unused_data, None
        else:
            data = member.unconsumed_tail
        data = data or file.read(PIECE)
    if member is not None:
        yield None


def parsed(pieces: Iterator[bytes | None]) -> Iterator[dict]:
    """The records in the pieces of a WARC file; lengths in the headers say where each one ends.

    ``problem`` is null for a sound record, else "cut off" (the data end or break before the
    record does), "no length", or "digest" (the payload has another SHA-1 than its header
    says).  Reading goes on at the next record that can be told from the damaged part.
    """
    data, open_ = bytearray(), True

    def more() -> bool:
        nonlocal open_
        piece = next(pieces, b"")
        open_ = piece != b""
        data.extend(piece or b"")
        return bool(piece)

    while data or open_:
        start = data.find(b"WARC/")
        if start < 0:
            del data[:-4]
            if not more() and not open_:
                return
            continue
        del data[:start]
        seen, whole = 0, True
        while (end := data.find(b"\r\n\r\n", seen)) < 0 and whole:
            seen = max(0, len(data) - 3)
            whole = more()
        fields = {}
        for line in bytes(data[:end] if end >= 0 else data).decode("utf-8", "replace").split("\r\n")[1:]:
            name, _, value = line.partition(":")
            fields.setdefault(name.strip().lower(), value.strip())
        row = {column: fields.get(name.lower()) for name, column in HEADERS.items()}
        length = fields.get("content-length", "")
        if end < 0 or not (length.isascii() and length.isdigit()):
            yield row | {"block": None, "problem": "cut off" if end < 0 else "no length"}
            del data[:end + 4 if end >= 0 else len(data)]
            continue
        stop = end + 4 + int(length)
        while len(data) < stop and whole:
            whole = more()
        row["block"] = bytes(data[end + 4:stop])
        yield row | {"problem": "cut off" if len(data) < stop else None if _digest_holds(row) else "digest"}
        del data[:stop]


def _digest_holds(row: dict) -> bool:
    """Whether a record's payload has the SHA-1 that its header states; true where there is none or no payload."""
    kind, _, digest = (row["payload_digest"] or "").rpartition(":")
    if not digest or kind.lower() not in ("", "sha1") or row["type"] == "revisit":
        return True
    http = (row["content_type"] or "").startswith("application/http")
    payload = row["block"].partition(b"\r\n\r\n")[2] if http else row["block"]
    return base64.b32encode(hashlib.sha1(payload).digest()).decode() == digest.upper()


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the WARC files in a folder, plain or compressed with gzip, with what is wrong with them (see ``parsed``).

    Tasks open the files by their address, so that they can read them in pieces.
    """
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(name, pa.string()) for name in HEADERS.values()] + [("block", pa.binary()), ("problem", pa.string())])
        for batch in batches:
            for path in batch["path"].to_pylist():
                files, name = pyarrow.fs.FileSystem.from_uri(path)
                with files.open_input_stream(name, compression=None) as file:
                    rows, size = [], 0
                    for row in parsed(unpacked(file)):
                        rows.append(row)
                        size += len(row["block"] or b"")
                        if len(rows) == 500 or size > 256 * PIECE:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(folder).select("path").mapInArrow(records, _RECORD)


def captures(records: DataFrame) -> DataFrame:
    """One row for each response or revisit: capture_id, response, request, metadata and others.

    Requests and metadata belong to the record that they name in concurrent_to, or
    that names them.  Of several requests (or metadata records) of a capture the one with
    the least record_id is taken, and ``others`` counts the rest.  Missing ones are null;
    records that belong to no capture are left out.  A repeated record counts once.
    """
    whole = F.struct(*records.columns)
    main = records.where("type in ('response', 'revisit')").select(F.col("record_id").alias("capture_id"), whole.alias("response"))
    side = records.where("type in ('request', 'metadata')")
    named = main.where("response.concurrent_to is not null").select(F.col("response.concurrent_to").alias("record_id"), "capture_id")
    linked = (side.where("concurrent_to is not null").select(F.col("concurrent_to").alias("capture_id"), "type", whole.alias("record"))
              .union(side.join(named, "record_id").select("capture_id", "type", whole.alias("record"))))
    first = [F.min(F.when(F.col("type") == kind, F.struct(F.col("record.record_id").alias("id"), "record"))).getField("record").alias(kind)
             for kind in ("request", "metadata")]
    sides = linked.groupBy("capture_id").agg(*first, F.count_distinct("record.record_id").alias("n"))
    found = F.when(F.col("request").isNotNull(), 1).otherwise(0) + F.when(F.col("metadata").isNotNull(), 1).otherwise(0)
    return (main.join(sides, "capture_id", "left")
            .select("capture_id", "response", "request", "metadata", (F.coalesce("n", F.lit(0)) - found).alias("others")))
