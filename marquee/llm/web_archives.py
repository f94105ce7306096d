"""Web archives: WARC records in ZIP packages, read by byte ranges.

A package holds a WARC file of separately compressed records, stored without further
compression, and an index of the records. A reader needs three small reads to find its way (the
end of the file, the central directory, the index; large packages have a ZIP64 directory) and
then fetches any record, or a run of neighbouring ones, by its byte range without unpacking.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import stored, text_of
from marquee.session import read_table, run_folder

WARC_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/index.jsonl"
# A task starts a new package beyond this size; a reader fetches neighbouring records up to this size at once.
PACKAGE_BYTES, RANGE_BYTES = 512_000_000, 4_000_000
# Compressed bytes that one task reads back.
TASK_BYTES = 16_000_000
REVISIT_LEAST = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("record_id long, record_type string, url string, refers_to long, payload_digest string, "
          "payload_bytes long, payload binary")


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def warc_record(record_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record; a revisit has the HTTP header of its payload but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>" if record_id is None else f"<urn:page:{record_id}>",
        "WARC-Date": datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(raw: bytes) -> dict:
    """Fields of one uncompressed WARC record, as the columns of RECORD."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "record_id": page("WARC-Record-ID"), "record_type": fields["WARC-Type"], "url": fields.get("WARC-Target-URI"),
        "refers_to": page("WARC-Refers-To"),
        "payload_digest": fields["WARC-Payload-Digest"].split(":")[1] if revisit else hashlib.sha256(payload).hexdigest(),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload),
        "payload": None if revisit else payload,
    }


def write_packages(records: DataFrame, folder: str) -> DataFrame:
    """Write ``records`` (record_id, url, payload, refers_to) as packages under ``folder``.

    Returns the path and record count of each package. Every attempt of a task writes files of
    its own names, and only those of successful attempts are in the returned table.
    """
    def write(batches):
        rows = (row for b in batches for s in range(0, len(b), 200) for row in b.slice(s, 200).to_pylist())
        row = next(rows, None)
        while row:
            system, root = _open(folder)
            system.create_dir(root, recursive=True)
            name, index, at = f"{uuid.uuid4().hex}.zip", [], 0
            with system.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(WARC_MEMBER, "w", force_zip64=True) as member:
                    while row and at < PACKAGE_BYTES:
                        record = gzip.compress(warc_record(row["record_id"], row["url"], row["payload"], row["refers_to"]), 5)
                        member.write(record)
                        index.append(json.dumps({"id": row["record_id"], "url": row["url"], "offset": at, "length": len(record)}))
                        at += len(record)
                        row = next(rows, None)
                package.writestr(INDEX_MEMBER, "\n".join(index))
            yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "records": len(index)}])

    return stored(records.select("record_id", "url", "payload", "refers_to").mapInArrow(
        write, "path string, records long"), "packages")


def package_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Offset and size of every stored member of a ZIP or ZIP64 file."""
    size = file.size()
    tail_at = max(0, size - 65_577)  # the longest comment, the end record and the ZIP64 locator
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":
        record = file.read_at(56, struct.unpack_from("<Q", tail, end - 12)[0])
        count, length, start = struct.unpack_from("<QQQ", record, 32)
    directory, at, members = file.read_at(length, start), 0, {}
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, name_n, extra_n, note_n = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_n].decode()
        extra, x = directory[at + 46 + name_n:at + 46 + name_n + extra_n], 0
        while x + 4 <= len(extra):
            tag, n = struct.unpack_from("<HH", extra, x)
            if tag == 1:  # 64-bit values of the fields that are full, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, x + 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            x += 4 + n
        if method == 0:
            local = file.read_at(30, header)
            members[name] = (header + 30 + sum(struct.unpack_from("<HH", local, 26)), packed)
        at += 46 + name_n + extra_n + note_n
    return members


def _ranges(batches):
    """Byte ranges of neighbouring records, from the packages' indexes."""
    for batch in batches:
        for path in batch.column(0).to_pylist():
            system, name = _open(path)
            with system.open_input_file(name) as file:
                members = package_members(file)
                offset, size = members[INDEX_MEMBER]
                index = [json.loads(line) for line in file.read_at(size, offset).splitlines()]
            first, ranges = members[WARC_MEMBER][0], []
            for record in index:
                if not ranges or ranges[-1]["length"] >= RANGE_BYTES:
                    ranges.append({"path": path, "start": first + record["offset"], "length": 0})
                ranges[-1]["length"] += record["length"]
            yield pa.RecordBatch.from_pylist(ranges)


def _records(batches):
    kinds = pa.schema([("record_id", pa.int64()), ("record_type", pa.string()), ("url", pa.string()), ("refers_to", pa.int64()),
                       ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
    for batch in batches:
        for r in batch.to_pylist():
            system, name = _open(r["path"])
            with system.open_input_file(name) as file:
                rest, found = file.read_at(r["length"], r["start"]), []
            while rest:
                member = zlib.decompressobj(31)
                found.append(parse_record(member.decompress(rest)))
                rest = member.unused_data
            yield pa.RecordBatch.from_pylist(found, schema=kinds)


def read_packages(packages: DataFrame) -> DataFrame:
    """All records of the packages whose ``path`` is given, with the columns of RECORD.

    A task reads about TASK_BYTES of the archives.
    """
    ranges = stored(packages.select("path").mapInArrow(_ranges, "path string, start long, length long"), "archive_ranges")
    tasks = 1 + (ranges.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES
    return ranges.repartition(tasks, "path", "start").mapInArrow(_records, RECORD)


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) under ``folder``; see ``write_packages``.

    Of equal payloads of at least 100 bytes the one with the smallest page id is archived in
    full and the others refer to it. A null page body is an empty payload; a null address is
    left out of the record. A page without an id is archived in full and read back without one.
    """
    rows = pages.select(F.col("page_id").alias("record_id"), "url", F.encode(text_of("html"), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    repeated = rows.where(F.octet_length("payload") >= REVISIT_LEAST).groupBy("digest").agg(
        F.min("record_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    refers = F.when(F.col("first") != F.col("record_id"), F.col("first"))
    return write_packages(rows.join(repeated, "digest", "left").withColumn("refers_to", refers), folder)


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages as archive packages, read them back and report every record."""
    packages = archive_pages(read_table(spark, base, "pages", ["page_id", "url", "html"]), run_folder(spark, "web_archive"))
    return read_packages(packages).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
