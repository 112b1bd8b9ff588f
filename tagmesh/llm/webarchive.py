"""Convert legacy ARC web archives to WARC and read WARC archives.

ARC records start with one line of fields that depends on the version named in
the archive's own header: five fields in version 1, ten in version 2.  The last
field declares the record's length.  The converter gives each record what WARC
asks for and ARC lacks: an identifier, an ISO timestamp, a type and a payload
digest.  Records whose payload repeats an earlier one become revisits that
refer to it and hold no payload.

Archives are read and written through Spark, so they can lie in any store that
it reaches.  One task holds one archive file at a time.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagmesh.sources.tables import materialize

ARC_FIELDS = {b"1": 5, b"2": 10}
ARC_COLUMNS = ("archive string, position bigint, url string, ip string, date string, content_type string, "
               "http_head binary, payload binary, payload_bytes bigint, payload_digest string, truncated boolean")
WARC_COLUMNS = ("record_id string, record_type string, date string, url string, refers_to string, http_head binary, "
                "payload binary, payload_bytes bigint, payload_digest string")
END = "\r\n\r\n"


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def unzipped(content: bytes) -> bytes:
    """Content of a file that may be one or several gzip members; a cut one yields what it holds."""
    parts, at = [], 0
    while content[at : at + 2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        while at < len(content) and not member.eof:
            # Small pieces, as a member copies what it was given beyond its end.
            piece = content[at : at + 16_384]
            parts.append(member.decompress(piece))
            at += len(piece) - len(member.unused_data)
    return b"".join(parts) if parts else content


def http_parts(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP head and the payload of a record; without a head, all is payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    ends = [(at, len(mark)) for mark in (b"\r\n\r\n", b"\n\n") if (at := block.find(mark)) >= 0]
    at, size = min(ends, default=(len(block), 0))
    return block[:at], block[at + size :]


def arc_records(content: bytes) -> Iterator[tuple]:
    """Records of one archive: (position, url, ip, date, content type, head, payload, size, digest, cut short).

    Lines that are no record header are passed over up to the next one.  A
    record that declares more than the file holds is returned as far as it goes.
    """
    at, n_fields = 0, 5
    while at < len(content):
        end = content.find(b"\n", at)
        end = len(content) if end < 0 else end
        line = content[at:end].rstrip(b"\r")
        version = line.startswith(b"filedesc:")
        # The archive's own header always has the fields of version 1 or 2 and
        # names the version at the start of its block.
        if version:
            n_fields = ARC_FIELDS.get(content[end + 1 : end + 2], 5)
        fields = line.rsplit(b" ", n_fields - 1)
        if len(fields) < n_fields or not fields[-1].isdigit():
            at = end + 1
            continue
        start, size = end + 1, int(fields[-1])
        if not version:
            head, payload = http_parts(content[start : start + size])
            url, ip, date, kind = (f.decode("utf-8", "replace") for f in fields[:4])
            yield at, url, ip, date, kind, head, payload, len(payload), digest(payload), start + size > len(content)
        at = start + size


def warc_records(content: bytes) -> Iterator[tuple]:
    """Records of one archive in the order of :data:`WARC_COLUMNS`."""
    at = content.find(b"WARC/")
    while at >= 0:
        end = content.find(b"\r\n\r\n", at)
        if end < 0:
            return
        fields = dict(line.split(b": ", 1) for line in content[at:end].split(b"\r\n")[1:] if b": " in line)
        fields = {k.lower(): v.decode("utf-8", "replace") for k, v in fields.items()}
        start = end + 4
        stop = start + int(fields[b"content-length"])
        head, payload = http_parts(content[start:stop])
        kind, refers = fields[b"warc-type"], fields.get(b"warc-refers-to")
        if kind == "revisit":
            payload, size = None, int(fields.get(b"x-payload-length", 0))
            code = fields.get(b"warc-payload-digest", "").removeprefix("sha1:")
        else:
            size, code = len(payload), digest(payload)
        yield (fields[b"warc-record-id"], kind, fields[b"warc-date"], fields.get(b"warc-target-uri"), refers, head,
               payload, size, code)
        at = content.find(b"WARC/", stop)


def _read(spark: SparkSession, path: str, parse, columns: str, named: bool, payloads: bool) -> DataFrame:
    schema = StructType.fromDDL(columns)
    every = schema.names
    if not payloads:
        schema = StructType([f for f in schema if f.name != "payload"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        target = to_arrow_schema(schema)

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            found = dict(zip(every, zip(*rows)))
            return pa.RecordBatch.from_arrays([pa.array(found[f.name], f.type) for f in target], schema=target)

        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows, size = [], 0
                for record in parse(unzipped(content.as_py())):
                    rows.append((name.rsplit("/", 1)[-1], *record) if named else record)
                    size += 200 + sum(len(v) for v in record if isinstance(v, bytes))
                    if size > 4 << 20:
                        yield packed(rows)
                        rows, size = [], 0
                if rows:
                    yield packed(rows)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(run, schema)


def read_arc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the ARC files at ``path``, plain or gzip, with :data:`ARC_COLUMNS`."""
    return _read(spark, path, arc_records, ARC_COLUMNS, True, payloads)


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the WARC files at ``path``, plain or gzip, with :data:`WARC_COLUMNS`.

    Size and digest of a response are taken from its payload as read, those of
    a revisit from its header.
    """
    return _read(spark, path, warc_records, WARC_COLUMNS, False, payloads)


def _identifier() -> Column:
    """A name-based UUID from where the record lies and what it holds."""
    name = F.md5(F.concat_ws("\n", "archive", F.col("position").cast("string"), "url", "date", "payload_digest"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(
        name, r"^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "$1-$2-3$3-8$4-$5"), F.lit(">"))


def _timestamp() -> Column:
    """ISO form of a 14-digit ARC date; the epoch for anything else."""
    return F.when(F.col("date").rlike(r"^\d{14}$"), F.regexp_replace(
        "date", r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")).otherwise("1970-01-01T00:00:00Z")


def convert_arc(spark: SparkSession, source: str, target: str, rank: Column | None = None, least_bytes: int = 0,
                records_per_file: int = 10_000) -> None:
    """Write the ARC archives at ``source`` as gzip WARC archives to the new folder ``target``.

    Of records whose equal payloads have ``least_bytes`` or more, the one with
    the smallest ``rank`` (by default its place in the archives) is the
    response and the others revisit it.  Smaller payloads are all kept.
    Without records, ``target`` holds no archive with records.
    """
    place = F.struct("archive", "position")
    rank = place if rank is None else rank
    records = read_arc(spark, source, payloads=False).select(
        "payload_digest", "payload_bytes", F.struct(rank.alias("rank"), _identifier().alias("id"), "url",
                                                    _timestamp().alias("date")).alias("it"))
    firsts = materialize(
        records.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest").agg(
            F.min("it").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "archive-firsts")
    own = read_arc(spark, source).withColumn("id", _identifier()).withColumn("date", _timestamp())
    own = own.join(firsts, (own.payload_digest == firsts.payload_digest) & (F.col("payload_bytes") >= least_bytes),
                   "left").drop(firsts.payload_digest)
    again = F.coalesce(F.col("first.id") != F.col("id"), F.lit(False))
    no_bytes = F.lit("").cast("binary")
    head = F.when(F.length("http_head") > 0, F.concat("http_head", F.lit(END).cast("binary"))).otherwise(no_bytes)
    block = F.concat(head, F.when(again, no_bytes).otherwise(F.col("payload")))

    def field(name: str, value) -> Column:
        """A header line; none where the value is null."""
        return F.concat(F.lit(f"\r\n{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "))

    lines = [
        field("WARC-Type", F.when(again, "revisit").otherwise("response")), field("WARC-Record-ID", F.col("id")),
        field("WARC-Date", F.col("date")), field("WARC-Target-URI", F.col("url")), field("WARC-IP-Address", F.col("ip")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        field("X-Payload-Length", F.col("payload_bytes")),
        field("WARC-Truncated", F.when(F.col("truncated"), "disconnect")),
        F.when(again, F.concat(
            field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            field("WARC-Refers-To", F.col("first.id")), field("WARC-Refers-To-Target-URI", F.col("first.url")),
            field("WARC-Refers-To-Date", F.col("first.date")))),
        field("Content-Type", F.when(F.length("http_head") > 0, "application/http; msgtype=response").otherwise(
            F.col("content_type"))),
        field("Content-Length", F.length(block)),
    ]
    header = F.concat_ws("", F.lit("WARC/1.1"), *lines, F.lit(END))
    own.select(F.concat(header.cast("binary"), block).cast("string").alias("record")).write.mode("errorifexists").option(
        "compression", "gzip").option("lineSep", END).option("maxRecordsPerFile", records_per_file).text(target)
