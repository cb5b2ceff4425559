"""Web archives (WARC) compressed with Zstandard: one frame per record, with a shared dictionary in front."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.shared import join_saved, saved, text_bytes

# First bytes of the skippable frame that holds a dictionary, and of any skippable frame.
_DICTIONARY, _SKIPPABLE = b"\x5d\x2a\x4d\x18", b"\x2a\x4d\x18"
# An empty skippable frame. Spark's text writer puts it after each record, so that whole files are valid archives.
_SEPARATOR = "P*M\x18\0\0\0\0"
# Records of a file from which its dictionary is made, and the dictionary's largest size in bytes.
_SAMPLE, _DICTIONARY_BYTES = 400, 65_536

_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_REQUIRED = ("WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length")

RECORDS = ("file string, position bigint, record_id string, record_type string, target_uri string, refers_to string, "
           "payload_digest string, payload_bytes bigint, payload binary, error string")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record: a response with its payload, or a revisit that names the record with an equal payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    headers = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date}
    if url is not None:
        headers["WARC-Target-URI"] = quote(url, safe="".join(map(chr, range(33, 127))))
    if refers_to:
        headers |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": _REVISIT}
    headers |= {"WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
                "Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _frames(batches: Iterator[pa.RecordBatch], date: str) -> Iterator[pa.RecordBatch]:
    """The frames of one file: its dictionary, then each row's record."""
    records = (record(i, url, payload, refers_to, date) for batch in batches for i, url, payload, refers_to in zip(
        *(batch.column(k).to_pylist() for k in ("record_id", "url", "payload", "refers_to"))))
    sample = [r for _, r in zip(range(_SAMPLE), records)]
    dictionary = None
    if len(sample) > 20:
        size = min(_DICTIONARY_BYTES, sum(map(len, sample)) // 10)
        try:
            dictionary = zstandard.train_dictionary(max(size, 1_024), sample)
        except zstandard.ZstdError:
            pass  # records that have nothing in common need no dictionary
    if dictionary:
        data = dictionary.as_bytes()
        yield pa.RecordBatch.from_pydict({"frame": [_DICTIONARY + len(data).to_bytes(4, "little") + data]})
    compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
    for r in chain(sample, records):
        yield pa.RecordBatch.from_pydict({"frame": [compressor.compress(r)]})


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html") -> None:
    """Write one record per page into archive files below ``path``, one file per partition.

    Of pages with equal payloads the one with the largest id is stored in full,
    the others as revisits of it. A null payload counts as empty. Pages without
    an id are always stored in full. Spark's text writer stores the files, so
    any file system and a repeated task will do.
    """
    payload = text_bytes(payload_col)
    ids = pages.filter(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.sha1(payload).alias("digest"))
    kept = ids.groupBy("digest").agg(F.max("id").alias("kept"), F.count("*").alias("n")).filter("n > 1")
    revisits = saved(ids.join(kept, "digest").filter("id <> kept").select("id", "digest", "kept").distinct())
    rows = join_saved(pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"),
                                   F.sha1(payload).alias("digest")), revisits, ["id", "digest"], "left")
    urn = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    rows = rows.select(F.coalesce(urn("id"), F.lit("urn:page:")).alias("record_id"), "url", "payload",
                       urn("kept").alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    frames = rows.mapInArrow(lambda batches: _frames(batches, date), "frame binary")
    frames.select(F.col("frame").cast("string").alias("value")).write.option("lineSep", _SEPARATOR).text(path)


def frame_end(data: memoryview, start: int) -> int:
    """Where the frame that begins at ``start`` ends, by the lengths that its blocks state."""
    if data[start + 1:start + 4] == _SKIPPABLE and data[start] >> 4 == 5:
        return start + 8 + int.from_bytes(data[start + 4:start + 8], "little")
    head = data[start:start + 18]
    at = start + zstandard.frame_header_size(head)
    last = False
    while not last:
        if at + 3 > len(data):
            raise ValueError("the frame is cut off")
        block = int.from_bytes(data[at:at + 3], "little")
        last = bool(block & 1)
        at += 3 + (1 if block >> 1 & 3 == 1 else block >> 3)
    return at + 4 * zstandard.get_frame_parameters(head).has_checksum


def parse_record(data: bytes) -> dict:
    """Fields of a record; raises ValueError if its headers, lengths or digest are wrong."""
    head, found, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    if not found or not version.startswith("WARC/1."):
        raise ValueError("no record header")
    headers = {k.strip(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if missing := [k for k in _REQUIRED if k not in headers]:
        raise ValueError(f"header without {', '.join(missing)}")
    size = int(headers["Content-Length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"the block has {len(rest) - 4} bytes, the header says {size}")
    named = lambda k: headers[k].strip("<>") if k in headers else None
    digest = headers.get("WARC-Payload-Digest", "").removeprefix("sha1:") or None
    fields = {"record_id": named("WARC-Record-ID"), "record_type": headers["WARC-Type"], "target_uri": headers.get("WARC-Target-URI"),
              "refers_to": named("WARC-Refers-To"), "payload_digest": digest}
    if headers["WARC-Type"] not in ("response", "revisit"):
        return fields | {"payload_bytes": size, "payload": rest[:size]}
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    lengths = [line.partition(b":")[2] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
    length = int(lengths[0]) if lengths else len(payload)
    if headers["WARC-Type"] == "revisit":
        return fields | {"payload_bytes": length, "payload": None}
    if length != len(payload):
        raise ValueError(f"the payload has {len(payload)} bytes, its header says {length}")
    if digest and digest != payload_digest(payload):
        raise ValueError("the payload doesn't match its digest")
    return fields | {"payload_bytes": length, "payload": payload}


def read_records(content: bytes) -> Iterator[dict]:
    """The records of one archive file, in order; what can't be read gives a row with ``error`` instead."""
    data, at, dictionary = memoryview(content), 0, None
    while at < len(data):
        start = at
        try:
            at = frame_end(data, start)
            if at > len(data):
                raise ValueError("the frame is cut off")
            if start == 0 and data[:4] == _DICTIONARY:
                raw = bytes(data[8:at])
                if raw[:4] == b"\x28\xb5\x2f\xfd":  # the dictionary may be compressed itself
                    raw = zstandard.ZstdDecompressor().decompressobj().decompress(raw)
                dictionary = zstandard.ZstdCompressionDict(raw)
            elif data[start + 1:start + 4] != _SKIPPABLE:
                decompressor = zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()
                yield {"position": start, **parse_record(decompressor.decompressobj().decompress(data[start:at]))}
        except (ValueError, zstandard.ZstdError) as e:
            yield {"position": start, "error": str(e)}
            if at in (start, len(data)) or at > len(data):
                return  # where the next frame begins isn't known


def _read(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file, content in zip(*batch.columns):
            rows, size = [], 0
            for row in read_records(content.as_buffer()):
                rows.append(row | {"file": file.as_py()})
                size += len(row.get("payload") or b"")
                if size > 8_000_000 or len(rows) == 5_000:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archive files below ``path``.

    ``payload_bytes`` is the full payload's length, also for revisits, which
    have no ``payload`` themselves. Records whose frame, headers, lengths or
    digest are wrong have an ``error`` and, where it could be read, nothing else.
    A file is read whole by one task, so files should have some hundred MB at most.
    """
    types = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(name, types[kind]) for name, kind in (c.split() for c in RECORDS.split(", "))])
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(lambda batches: _read(batches, schema), RECORDS)
