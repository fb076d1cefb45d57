"""Legacy ARC web archives converted to WARC, with repeated payloads stored once.

An ARC file states its version in its first record; the version decides which fields a header line
holds.  Each record is cut out by its declared length and becomes a WARC record with a stable
identifier, an ISO timestamp, a type and digests.  Of records with equal payloads the first is a
response and the others are revisits that refer to it and hold no payload.

WARC records end with two line ends.  Spark's text writer sets that between its rows, so plain
``df.write`` makes valid archives on any storage that Spark reaches.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termstream.llm.frames import saved, small_side

#: Fields of a header line by version; a url may hold spaces, so lines are read from the right.
ARC_FIELDS = {
    "1": ("url", "ip", "date", "mime", "length"),
    "2": ("url", "ip", "date", "mime", "result_code", "checksum", "location", "offset", "filename", "length"),
}
RECORD_END = "\r\n\r\n"
#: Records in one archive file, which bounds what a task reads at once.
RECORDS_PER_FILE = 4096
#: Bytes of payload handed to Spark at a time.
BATCH_BYTES = 16 << 20

HEAD_TYPE = "record_id string, archive string, offset long, type string, uri string, ip string, date string, mime string, head string, digest string, payload_bytes long"


def sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def arc_records(archive: str, content: bytes) -> Iterator[dict]:
    """The records of one ARC file, unpacked or gzipped, with what their WARC form needs.

    Empty lines between records are skipped.  A record whose declared length reaches beyond the
    file holds what there is.  A header line that does not fit the version raises ValueError.
    """
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at, version = 0, "1"
    while at < len(content):
        end = content.find(b"\n", at)
        end = len(content) if end < 0 else end
        line = content[at:end].decode("utf-8", "replace").strip("\r")
        if not line:
            at = end + 1
            continue
        if line.startswith("filedesc:"):  # the length comes last in either version
            version = content[end + 1 : end + 2].decode("ascii", "replace")
        fields = ARC_FIELDS.get(version, ())
        values = line.rsplit(" ", len(fields) - 1) if fields else []
        if len(values) != len(fields) or not values or not values[-1].isdigit():
            raise ValueError(f"{archive}: no ARC {version} header at byte {at}")
        named = dict(zip(fields, values))
        block = content[end + 1 : end + 1 + int(named["length"])]
        split = block.find(b"\r\n\r\n") + 4 if block.startswith(b"HTTP/") else 0
        kind = "warcinfo" if line.startswith("filedesc:") else "response" if split > 3 else "resource"
        split = split if split > 3 else 0
        yield {
            "record_id": str(uuid.uuid5(uuid.NAMESPACE_URL, f"{archive}#{at}")), "archive": archive, "offset": at, "type": kind,
            "uri": named["url"], "ip": named["ip"], "date": iso_date(named["date"]), "mime": named["mime"],
            "head": block[:split].decode("latin-1"), "digest": sha1(block[split:]), "payload_bytes": len(block) - split, "payload": block[split:],
        }
        at = end + 1 + int(named["length"])


def iso_date(stamp: str) -> str:
    """``YYYYMMDDhhmmss``, possibly cut short, as an ISO timestamp."""
    full = stamp + "00000101000000"[len(stamp):]
    return f"{full[:4]}-{full[4:6]}-{full[6:8]}T{full[8:10]}:{full[10:12]}:{full[12:14]}Z"


def read_heads(archives: DataFrame) -> DataFrame:
    """The records of ``archives`` (``path, content``, as Spark's binaryFile source reads them)
    without their payloads."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, content in zip(batch["path"], batch["content"]):
                rows = [{k: v for k, v in record.items() if k != "payload"} for record in arc_records(archive, content)]
                if rows:
                    yield pd.DataFrame(rows)

    return archives.select("path", "content").mapInPandas(read, HEAD_TYPE)


def warc_record(record: dict, refers_to: str | None) -> bytes:
    """A WARC record without the line ends that close it.  A revisit keeps the head of the response
    and states the length of the payload that it leaves out."""
    revisit = refers_to is not None
    head, payload = record["head"].encode("latin-1"), b"" if revisit else record["payload"]
    fields = {
        "WARC-Type": "revisit" if revisit else record["type"],
        "WARC-Record-ID": f"<urn:uuid:{record['record_id']}>",
        "WARC-Date": record["date"],
        "WARC-Target-URI": None if record["type"] == "warcinfo" else record["uri"],
        "WARC-Filename": record["uri"].removeprefix("filedesc://") if record["type"] == "warcinfo" else None,
        "WARC-IP-Address": record["ip"] if record["type"] == "response" else None,
        "WARC-Refers-To": f"<urn:uuid:{refers_to}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Payload-Digest": f"sha1:{record['digest']}",
        "WARC-Block-Digest": f"sha1:{sha1(head + payload)}",
        "X-Payload-Length": record["payload_bytes"],
        "Content-Type": "application/http; msgtype=response" if record["type"] == "response" else record["mime"],
        "Content-Length": len(head) + len(payload),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + head + payload


def revisits(records: DataFrame, first_by: Column, least_payload: int) -> DataFrame:
    """``(archive, revisits)``: for each archive the records whose payload an earlier response holds,
    as a map to that response."""
    same = records.where((F.col("type") == "response") & (F.col("payload_bytes") >= least_payload))
    order = F.struct(first_by.isNull().alias("unplaced"), first_by.alias("rank"), F.col("record_id"))
    firsts = (same.groupBy("digest").agg(F.min(order)["record_id"].alias("refers_to"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").select("digest", "refers_to"))
    return (same.join(firsts, "digest").where("record_id != refers_to").groupBy("archive")
            .agg(F.map_from_entries(F.collect_list(F.struct("record_id", "refers_to"))).alias("revisits")))


def convert_archives(archives: DataFrame, folder: str, first_by: Column | None = None, least_payload: int = 0) -> None:
    """Write the ARC files ``archives`` (``path, content``) as gzipped WARC files into ``folder``.

    ``first_by`` orders responses with equal payloads (default: by date, archive and place); the
    least is stored and the others revisit it.  Null ranks come last.  Payloads below
    ``least_payload`` bytes are always stored.  Archives are read twice, first for their heads
    only, so no payload is kept in between; an empty table makes an empty folder.
    """
    first_by = F.struct("date", "archive", "offset") if first_by is None else first_by
    again = saved(revisits(saved(read_heads(archives)), first_by, least_payload))

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, content, known in zip(batch["path"], batch["content"], batch["revisits"]):
                known, formed, held = dict(known or {}), [], 0
                for record in arc_records(archive, content):
                    formed.append(warc_record(record, known.get(record["record_id"])))
                    held += len(formed[-1])
                    if held > BATCH_BYTES:
                        yield pd.DataFrame({"record": formed})
                        formed, held = [], 0
                yield pd.DataFrame({"record": formed})

    files = archives.select("path", "content").join(small_side(again), F.col("path") == F.col("archive"), "left")
    (files.select("path", "content", "revisits").mapInPandas(convert, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", RECORD_END).option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def warc_heads(stream: BinaryIO) -> Iterator[dict]:
    """The fields of each WARC record in a stream and the head of its HTTP response, payloads skipped."""
    while line := stream.readline():
        if not line.strip():
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        http = block.startswith(b"HTTP/") and fields["content-type"].startswith("application/http")
        fields["head"] = block[: block.find(b"\r\n\r\n") + 4].decode("latin-1") if http else ""
        yield fields


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """``(record_id, type, uri, date, digest, payload_bytes, refers_to, head)`` of each record in the
    gzipped WARC files of ``folder``."""
    names = {"record_id": "warc-record-id", "type": "warc-type", "uri": "warc-target-uri", "date": "warc-date",
             "digest": "warc-payload-digest", "payload_bytes": "x-payload-length", "refers_to": "warc-refers-to", "head": "head"}

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                with gzip.open(io.BytesIO(content)) as stream:
                    rows = pd.DataFrame([[f.get(n) for n in names.values()] for f in warc_heads(stream)], columns=list(names))
                yield rows.astype({"payload_bytes": "int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
    found = files.mapInPandas(read, "record_id string, type string, uri string, date string, digest string, payload_bytes long, refers_to string, head string")
    bare = {c: F.regexp_extract(c, "<urn:uuid:(.*)>", 1) for c in ("record_id", "refers_to")}
    return found.withColumns(bare | {"digest": F.regexp_replace("digest", "^sha1:", "")})
