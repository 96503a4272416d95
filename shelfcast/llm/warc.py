"""WARC archives as a Spark data source, and web pages archived with revisit records for repeated payloads."""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from hashlib import sha1

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, EqualTo, In, InputPartition, WriterCommitMessage

from shelfcast.llm.common import stored
from shelfcast.session import shared_dir

#: Compressed bytes per read task, and per piece of a record header that is inflated at once.
SPLIT_BYTES, HEAD_BYTES = 64 << 20, 4096
MANIFEST = "_archives.json"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)
#: Record headers by the column that holds them.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
}


def archive_pages(pages: DataFrame, least: int = 0) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) and return what the archives hold.

    The payload is the html in UTF-8; null is empty.  Of equal payloads of at
    least ``least`` bytes the one with the smallest page_id becomes a response
    and the others revisits of it; shorter payloads are responses.  Rows that
    repeat a page_id are records of their own, and all but revisits of another
    page are responses.  A null page_id ranks last and is read back as null.
    The archives are read whole, and each payload is checked against its digest.

    Returns page_id, payload_bytes, payload_digest, record_type, refers_to.
    """
    spark = pages.sparkSession
    path = f"{shared_dir(spark)}/shelfcast/llm/archive-{uuid.uuid4().hex}"
    html = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", html.alias("payload")).withColumn("sha1", F.sha1("payload"))
    long_enough = rows.where(F.octet_length("payload") >= least)
    firsts = long_enough.groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    firsts = stored(firsts.where("n > 1 and first is not null").drop("n"), "first-pages")
    record = rows.join(firsts, "sha1", "left")
    again = F.coalesce((F.col("page_id") != F.col("first")) | (F.col("page_id").isNull() & F.col("first").isNotNull()), F.lit(False))
    write_archives(
        record.select(
            page_urn("page_id").alias("record_id"),
            F.when(again, "revisit").otherwise("response").alias("record_type"),
            F.col("url").alias("target_uri"),
            F.when(again, page_urn("first")).alias("refers_to"),
            F.lit(None).cast("string").alias("payload_digest"),
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            "payload",
        ),
        path,
    )
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return read_archives(spark, path).select(
        page_number("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page_number("refers_to").alias("refers_to"),
    )


def page_urn(column: str) -> Column:
    """The record id of a page."""
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("none")), F.lit(">"))


def page_number(column: str) -> Column:
    """The page that a record id names."""
    return F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def write_archives(records: DataFrame, path: str) -> None:
    """Write records (columns of SCHEMA) to the new folder ``path``, one archive per partition."""
    records.sparkSession.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").save(path)


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records in the archives of folder ``path``; without ``payload`` only headers are inflated.

    Equality filters on header columns are applied before a payload is
    inflated.  That needs Spark's filter pushdown for Python sources, which this turns on.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


class WarcSource(DataSource):
    """Archives of gzip members, one per record.

    A member starts with an extra field that gives its compressed size, so a
    reader can pass over a record after its headers.  Archives without the field are inflated throughout.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true") == "true")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


@dataclass
class Written(WriterCommitMessage):
    """An archive that a task has finished, with the places where a reader may start."""

    file: str
    size: int
    starts: list[int]


class WarcWriter(DataSourceWriter):
    """Each task attempt writes a file of its own; the manifest names those of the attempts that count."""

    def __init__(self, path: str) -> None:
        self.path = path

    def write(self, iterator: Iterator) -> Written:
        store, folder = fs.FileSystem.from_uri(self.path)
        store.create_dir(folder)
        name, size, starts = f"{uuid.uuid4().hex}.warc.gz", 0, [0]
        with store.open_output_stream(f"{folder}/{name}", compression=None) as out:
            for row in iterator:
                if size - starts[-1] >= SPLIT_BYTES:
                    starts.append(size)
                size += out.write(gzip_member(record_bytes(row.asDict())))
        return Written(name, size, starts)

    def commit(self, messages: list) -> None:
        store, folder = fs.FileSystem.from_uri(self.path)
        store.create_dir(folder)
        files = [{"file": m.file, "size": m.size, "starts": m.starts} for m in messages if m]
        with store.open_output_stream(f"{folder}/{MANIFEST}", compression=None) as out:
            out.write(json.dumps(files).encode())

    def abort(self, messages: list) -> None:
        store, folder = fs.FileSystem.from_uri(self.path)
        for m in messages:
            if m:
                store.delete_file(f"{folder}/{m.file}")


@dataclass
class Piece(InputPartition):
    """A range of an archive that starts and ends with a record; an open end reaches to the end of the file."""

    file: str
    start: int
    end: int | None


class WarcReader(DataSourceReader):
    """Reads the pieces that the manifest names, or whole archives where there is none."""

    def __init__(self, path: str, payload: bool) -> None:
        self.path, self.payload, self.wanted = path, payload, {}

    def pushFilters(self, filters: list) -> Iterator:
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, In)) else None
            if column in HEADERS and column not in self.wanted:
                self.wanted[column] = set(f.value) if isinstance(f, In) else {f.value}
            else:
                yield f

    def partitions(self) -> list[Piece]:
        store, folder = fs.FileSystem.from_uri(self.path)
        if store.get_file_info(f"{folder}/{MANIFEST}").type == fs.FileType.NotFound:
            found = store.get_file_info(fs.FileSelector(folder))
            return [Piece(f.base_name, 0, None) for f in found if f.base_name.endswith(".warc.gz")]
        with store.open_input_stream(f"{folder}/{MANIFEST}", compression=None) as file:
            files = json.loads(file.read())
        return [
            Piece(f["file"], a, b) for f in files if f["size"] for a, b in zip(f["starts"], [*f["starts"][1:], f["size"]])
        ]

    def read(self, piece: Piece | None) -> Iterator[tuple]:
        if piece is None:
            return
        store, folder = fs.FileSystem.from_uri(self.path)
        with store.open_input_file(f"{folder}/{piece.file}") as file:
            at, end = piece.start, piece.end if piece.end is not None else file.size()
            while at < end:
                row, at = self._record(file, at)
                if row:
                    yield row

    def _record(self, file, at: int) -> tuple[tuple | None, int]:
        """The record at ``at``, or None if it isn't wanted, and where the next one starts."""
        file.seek(at)
        data = file.read(HEAD_BYTES)
        size = member_size(data)
        inflate = zlib.decompressobj(31)
        text, used = inflate.decompress(data), len(data)

        def more() -> bytes:
            nonlocal used
            data = b"" if inflate.eof else file.read(max(HEAD_BYTES, (size or 0) - used))
            used += len(data)
            return data

        def read_past(blank_lines: int) -> None:
            nonlocal text
            while text.count(b"\r\n\r\n") < blank_lines and (data := more()):
                text += inflate.decompress(data)

        read_past(1)
        head = text.partition(b"\r\n\r\n")[0]
        fields = header_fields(head)
        values = {c: fields.get(h.lower()) for c, h in HEADERS.items()}
        if values["payload_digest"]:
            values["payload_digest"] = values["payload_digest"].removeprefix("sha1:")
        has_http = values["record_type"] in ("response", "revisit")
        if has_http:
            read_past(2)
        wanted = all(values[c] in v for c, v in self.wanted.items())
        full = self.payload and wanted and values["record_type"] == "response"
        if full or not size:
            text = b"".join([text, *(inflate.decompress(data) for data in iter(more, b""))])
        following = at + (size or used - len(inflate.unused_data))
        if not wanted:
            return None, following
        block = text[len(head) + 4 :]
        http = block.partition(b"\r\n\r\n")[0] if has_http else b""
        start = len(http) + 4 if has_http else 0
        length = max(0, int(fields.get("content-length", 0)) - start)
        if values["record_type"] == "revisit":  # it has the headers of its page, but no payload
            length = int(header_fields(http).get("content-length", 0))
        body = block[start : start + length] if full else None
        digest = values["payload_digest"] or ""
        if full and len(digest) == 32 and digest != payload_digest(body):  # other kinds of digest aren't checked
            raise OSError(f"{file}: the payload of {values['record_id']} doesn't match its digest")
        return (*values.values(), length, body), following


def record_bytes(row: dict) -> bytes:
    """A response or revisit record; a revisit has the HTTP headers of its page but no payload."""
    payload = bytes(row["payload"] or b"")
    revisit = row["record_type"] == "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {h: row[c] for c, h in HEADERS.items() if row[c] is not None}
    fields["WARC-Payload-Digest"] = "sha1:" + payload_digest(payload)
    fields["WARC-Date"] = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    fields |= {"WARC-Profile": PROFILE} if revisit else {}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{k}: {' '.join(str(v).split())}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 of the SHA-1."""
    return b32encode(sha1(payload).digest()).decode()


def header_fields(head: bytes) -> dict[str, str]:
    """Header values by lower-case name."""
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def gzip_member(data: bytes) -> bytes:
    """``data`` as a gzip member whose extra field ``sl`` gives the compressed and the original size."""
    squeeze = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = squeeze.compress(data) + squeeze.flush()
    size = 24 + len(body) + 8
    extra = struct.pack("<2sHII", b"sl", 8, size, len(data) & 0xFFFFFFFF)
    head = b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H", len(extra)) + extra
    return head + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


def member_size(data: bytes) -> int | None:
    """The compressed size that a gzip member states, if it does."""
    if data[:4] == b"\x1f\x8b\x08\x04" and data[12:16] == b"sl\x08\x00":
        return struct.unpack("<I", data[16:20])[0]
    return None
