"""Conversion of legacy ARC web archives to WARC, with repeated payloads stored once.

An ARC file opens with a record that names its version and the fields of every later header line. Each record is such
a line, then as many bytes as the line declares. WARC identifiers, timestamps, types and digests don't exist there
and are derived here. Files may be compressed with gzip as a whole or record by record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.tasks import map_rows

#: HTTP header in which a crawl may carry its own record number.
KEY_HEADER = "X-Record-Key"

#: Payloads of fewer bytes are always stored again.
SHARED_BYTES = 0

_REVISIT = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def _content(data: bytes) -> bytes:
    return gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data


def sha1(data: bytes) -> str:
    """SHA-1 in upper-case base32, the form that WARC digests take."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def http_parts(block: bytes) -> tuple[dict[str, str], bytes, bytes]:
    """(headers by lower-case name, head, payload) of an HTTP response; a block without a status line is all payload."""
    if not block.startswith(b"HTTP/"):
        return {}, b"", block
    head, gap, payload = block.partition(b"\r\n\r\n")
    lines = (line.partition(":") for line in head.decode("latin-1").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}, head + gap, payload


def arc_records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(offset, header fields, content) of each record after the one that describes the file."""
    data, at, fields = _content(data), 0, None
    while at < len(data):
        end = data.index(b"\n", at)
        line = data[at:end].decode("utf-8", "replace").strip("\r")
        if not line:
            at = end + 1
            continue
        length = int(line.rpartition(" ")[2])
        content = data[end + 1 : end + 1 + length]
        if len(content) < length:
            raise ValueError(f"the record at byte {at} declares {length} bytes, {len(content)} are left")
        if line.startswith("filedesc://"):
            version, names = content.decode("utf-8", "replace").splitlines()[:2]
            if version.split()[0] not in ("1", "2"):
                raise ValueError(f"unknown ARC version: {version}")
            fields = [name.lower() for name in names.split()]
        elif fields is None:
            raise ValueError("the file does not begin with its description")
        else:
            # only the address may hold spaces
            values = line.rsplit(" ", len(fields) - 1)
            yield at, dict(zip(fields, values)), content
        at = end + 1 + length


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Records of the ARC files in a folder, with what WARC needs: id, time, payload digest and HTTP head."""

    def make():
        def records(row):
            name = row["path"].rpartition("/")[2]
            for at, fields, block in arc_records(row["content"]):
                headers, head, payload = http_parts(block)
                key = headers.get(KEY_HEADER.lower(), "")
                stamp = fields["archive-date"].ljust(14, "0")
                time = f"{stamp[:4]}-{stamp[4:6]}-{stamp[6:8]}T{stamp[8:10]}:{stamp[10:12]}:{stamp[12:14]}Z"
                record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{fields['url']} {stamp} {name} {at}')}>"
                number = int(key) if key.lstrip("-").isdigit() else None
                address = fields.get("ip-address", "0.0.0.0")
                yield record_id, number, fields["url"], address, time, len(payload), sha1(payload), head, payload

        return records

    schema = "record_id string, key long, url string, ip string, time string, bytes long, digest string, head binary"
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return map_rows(files, make, f"{schema}, payload binary")


def with_originals(records: DataFrame, shared_bytes: int = SHARED_BYTES) -> DataFrame:
    """Add ``refers_to``: the record that keeps a payload which this one repeats, else null.

    The record with the largest key keeps it; without keys, or where keys are equal, the largest record id decides.
    """
    order = F.struct(F.col("key"), F.col("record_id"))
    groups = records.where(F.col("bytes") >= shared_bytes).groupBy("digest")
    kept = groups.agg(F.max(order).alias("last"), F.count("*").alias("n")).where("n > 1")
    kept = kept.select("digest", F.col("last.record_id").alias("original"), F.lit(shared_bytes).alias("least"))
    joined = records.join(kept, "digest", "left")
    repeats = (F.col("bytes") >= F.col("least")) & (F.col("original") != F.col("record_id"))
    return joined.withColumn("refers_to", F.when(repeats, F.col("original"))).drop("original", "least")


def write_warc(records: DataFrame, path: str) -> None:
    """Write ``with_originals`` records as WARC files. A repeat is a revisit record: its HTTP head, no payload."""

    def make():
        def record(row):
            repeat = row["refers_to"]
            block = row["head"] + (b"" if repeat else row["payload"])
            fields = {
                "WARC-Type": "revisit" if repeat else "response" if row["head"] else "resource",
                "WARC-Record-ID": row["record_id"],
                "WARC-Date": row["time"],
                "WARC-Target-URI": row["url"],
                "WARC-IP-Address": row["ip"],
                "WARC-Payload-Digest": f"sha1:{row['digest']}",
                "WARC-Block-Digest": f"sha1:{sha1(block)}",
                "Content-Type": "application/http; msgtype=response" if row["head"] else "application/octet-stream",
                "Content-Length": str(len(block)),
            }
            if repeat:
                fields |= {"WARC-Refers-To": repeat, "WARC-Profile": _REVISIT}
            lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
            yield (f"WARC/1.0\r\n{lines}\r\n".encode() + block,)

        return record

    # the text writer copies each row's bytes; the separator is what ends a WARC record
    rows = map_rows(records, make, "record binary").select(F.col("record").cast("string"))
    rows.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def warc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields by lower-case name, block) of each record."""
    data, at = _content(data), 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = (line.partition(": ") for line in data[at:end].decode("utf-8").split("\r\n")[1:])
        fields = {name.lower(): value for name, _, value in lines}
        stop = end + 4 + int(fields["content-length"])
        yield fields, data[end + 4 : stop]
        at = stop + 4


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """What WARC files say of each record; size and digest are those of the full payload, also for revisits."""

    def make():
        def records(row):
            for fields, block in warc_records(row["content"]):
                headers, _, payload = http_parts(block)
                kind, digest = fields["warc-type"], fields["warc-payload-digest"].removeprefix("sha1:")
                if kind != "revisit" and sha1(payload) != digest:
                    raise ValueError(f"{fields['warc-record-id']} does not match its digest")
                size = int(headers["content-length"]) if kind == "revisit" else len(payload)
                key = headers.get(KEY_HEADER.lower())
                number = int(key) if key else None
                yield fields["warc-record-id"], number, size, digest, kind, fields.get("warc-refers-to")

        return records

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    schema = "record_id string, key long, bytes long, digest string, record_type string, refers_to string"
    return map_rows(files, make, schema)
