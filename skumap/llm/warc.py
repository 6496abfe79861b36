"""Write pages as WARC archives, and read archives back even where they are damaged.

Spark's text writer writes the archives, with the end of a record as its line
separator, so they can go to any store Spark reaches. The reader checks
every record. Where a check fails it looks for the next valid record, at a version
line or, in compressed archives, at the start of a gzip member, and reports
the bytes passed over as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skumap.sources.tables import fresh_dir, write_table

END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_PER_FILE = 20_000
READ = (
    "path string, start long, end long, gap string, record_type string, record_id string, target_uri string, "
    "refers_to string, payload_digest string, payload_bytes long, payload binary"
)
_FIELDS = [f.split()[0] for f in READ.split(", ")]
_TYPES = [{"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[f.split()[1]] for f in READ.split(", ")]
_MEMBER = b"\x1f\x8b\x08"


def base32_sha1(value: Column) -> Column:
    """Upper-case base32 SHA-1 digest, 20 bits (4 characters) at a time."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(value), i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*digits)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, *, page_id: str = "page_id", url: str = "url", html: str = "html", revisit_from: int = 0) -> None:
    """Write one record per page to new archives in ``path``.

    Of pages with equal payloads of ``revisit_from`` bytes or more, the one with
    the largest id is stored as a response; the others become revisits that
    refer to it and repeat only its HTTP head. A null payload is an empty one,
    a null url leaves the target out. Pages without an id are responses.
    """
    payload = F.coalesce(html, F.lit("")).cast("binary")
    digests = pages.where(F.octet_length(payload) >= revisit_from).groupBy(base32_sha1(payload).alias("digest"))
    repeated = digests.agg(F.max(page_id).alias("kept_id"), F.count("*").alias("copies")).where("copies > 1 AND kept_id IS NOT NULL").drop("copies")
    repeated = write_table(repeated, fresh_dir(pages.sparkSession, "repeated-payloads"))

    rows = pages.select(F.col(page_id).alias("id"), F.regexp_replace(url, r"[\r\n]", "").alias("url"), F.coalesce(html, F.lit("")).alias("html"))
    rows = rows.withColumn("digest", base32_sha1(F.col("html").cast("binary"))).join(repeated, "digest", "left")
    revisit = (F.col("id") != F.col("kept_id")) & (F.octet_length("html") >= revisit_from)
    revisit = F.coalesce(revisit, F.lit(False))
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html").cast("string"), F.lit(END))
    block = F.concat(head, F.when(revisit, "").otherwise(F.col("html")))
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value), F.lit(""))
    record = F.concat(
        F.lit("WARC/1.1"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("id").cast("string"), F.lit(">"))),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        line("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("kept_id").cast("string"), F.lit(">")))),
        line("WARC-Profile", F.when(revisit, PROFILE)),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit(END),
        block,
    )
    rows.select(record).write.option("lineSep", END).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _differs(body: bytes, digest: str) -> bool:
    """Whether a payload contradicts its digest, written in base32 or hexadecimal; unknown algorithms don't count."""
    name, _, value = digest.rpartition(":")
    name = (name or "sha1").lower().replace("-", "")
    if name not in ("md5", "sha1", "sha256", "sha512"):
        return False
    found = hashlib.new(name, body)
    return value.upper().rstrip("=") not in (base64.b32encode(found.digest()).decode().rstrip("="), found.hexdigest().upper())


def _record(data: bytes, start: int) -> tuple[dict | None, int, str]:
    """The record at ``start`` and its end, or none and the check that failed."""
    if not data.startswith(b"WARC/1.", start):
        return None, start, "no version line"
    head_end = data.find(b"\r\n\r\n", start)
    if head_end < 0:
        return None, start, "unfinished head"
    fields = {}
    for row in data[start:head_end].split(b"\r\n")[1:]:
        name, _, value = row.partition(b":")
        fields[name.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")
    length = fields.get("content-length", "")
    block, end = head_end + 4, head_end + 4 + (int(length) if length.isascii() and length.isdigit() else -1)
    if end < block:
        return None, start, "no valid length"
    if data[end : end + 4] != b"\r\n\r\n":
        return None, start, "no end at the given length"
    kind, body = fields.get("warc-type"), data[block:end]
    if fields.get("content-type", "").startswith("application/http"):
        head, _, body = body.partition(b"\r\n\r\n")
        size = next((int(x[15:]) for x in head.lower().split(b"\r\n") if x.startswith(b"content-length:") and x[15:].strip().isdigit()), len(body))
    else:
        size = len(body)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if kind != "revisit" and digest and _differs(body, digest):
        return None, start, "payload differs from its digest"
    return {
        "record_type": kind, "record_id": fields.get("warc-record-id"), "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to"),
        "payload_digest": digest, "payload_bytes": size if kind == "revisit" else len(body), "payload": None if kind == "revisit" else body,
    }, end + 4, ""


def _unpacked(data: bytes, start: int) -> tuple[bytes, int, str]:
    """What the gzip member at ``start`` holds, up to its damage if it has any, and where it ends."""
    unpack, at, out = zlib.decompressobj(31), start, []
    while not unpack.eof and at < len(data):
        before = unpack.copy()
        try:
            out.append(unpack.decompress(data[at : at + (1 << 16)]))
        except zlib.error:
            try:
                while True:  # byte by byte, to lose nothing before the damage
                    out.append(before.decompress(data[at : at + 1]))
                    at += 1
            except zlib.error:
                return b"".join(out), at, "damaged member"
        at += 1 << 16
    end = min(at, len(data)) - len(unpack.unused_data)
    return b"".join(out), end, "" if unpack.eof else "unfinished member"


def _records(data: bytes) -> Iterator[dict]:
    at = 0
    while at < len(data):
        record, end, failed = _record(data, at)
        start = at
        while record is None:
            start = data.find(b"WARC/1.", start + 1)
            if start < 0:
                yield {"start": at, "end": len(data), "gap": failed}
                return
            if data[start - 1 : start] == b"\n":
                record, end, _ = _record(data, start)
        if start > at:
            yield {"start": at, "end": start, "gap": failed}
        yield {"start": start, "end": end, **record}
        at = end


def _packed_records(data: bytes) -> Iterator[dict]:
    at, gap = 0, None
    while at < len(data):
        content, end, failed = _unpacked(data, at)
        held, found = [], False
        for row in _records(content):
            if failed and row["end"] == len(content):
                break  # nothing behind it shows that the damage isn't in this record
            held.append(row | {"start": at, "end": end})
            if "gap" in row:
                continue
            if gap:
                yield gap | {"end": at}
            yield from held
            held, found, gap = [], True, None
        if found and not failed:
            yield from held
        elif not gap:
            gap = {"start": at, "gap": failed or (held[0]["gap"] if held else "empty member")}
        if failed:
            end = data.find(_MEMBER, at + 1)
        at = end if end >= 0 else len(data)
    if gap:
        yield gap | {"end": len(data)}


def salvage(data: bytes) -> Iterator[dict]:
    """All valid records of an archive in order, and the gaps between them with what failed first.

    In a compressed archive, ``start`` and ``end`` are those of the gzip member that
    holds the record or gap. A damaged member gives the records before its damage,
    except one that ends right there, whose checksum can't be tested.
    """
    packed = data[:3] == _MEMBER or (data.find(_MEMBER) >= 0 and data.find(b"WARC/1.") < 0)
    return _packed_records(data) if packed else _records(data)


def read_archives(spark: SparkSession, path: str, *, payloads: bool = True) -> DataFrame:
    """Records and gaps of all archives in a folder.

    A row with a ``gap`` names the bytes passed over and the check that failed
    there; all other rows are valid records. ``payload_bytes`` of a revisit is the
    size of the payload it stands for. An empty archive has no rows.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"]):
                rows, size = [], 0
                for row in salvage(content.as_py()):
                    size += len(row.get("payload") or b"") if payloads else 0
                    rows.append(row | {"path": file.as_py()} | ({} if payloads else {"payload": None}))
                    if size > 16 << 20 or len(rows) >= 5000:
                        yield pa.RecordBatch.from_arrays([pa.array([r.get(f) for r in rows], t) for f, t in zip(_FIELDS, _TYPES)], _FIELDS)
                        rows, size = [], 0
                yield pa.RecordBatch.from_arrays([pa.array([r.get(f) for r in rows], t) for f, t in zip(_FIELDS, _TYPES)], _FIELDS)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, READ)
