"""Web archive (WARC) files as a Spark data source, with payloads stored once."""

from __future__ import annotations

import base64
import gzip
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    WriterCommitMessage,
)

from tierlake.llm.common import utf8
from tierlake.workspace import ship_to_executors

SCHEMA = (
    "record_type string, record_id string, target_uri string, date string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)
_HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
# Each write leaves a list of its files, and of the lists it replaces.
_LIST = re.compile(r"_files-.*\.json")
_BATCH_BYTES = 8_000_000
_ARROW = pa.schema([(name, pa.string()) for name in _HEADERS] + [("payload_bytes", pa.int64()), ("payload", pa.binary())])
_LENGTH = re.compile(rb"\ncontent-length:\s*([0-9]+)", re.IGNORECASE)
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def _header_value(name: str, value: str | None) -> str | None:
    """The value a column shows: ids without brackets, digests in lower-case hex."""
    if value is None or name not in ("record_id", "refers_to", "payload_digest"):
        return value
    if name == "payload_digest":
        algorithm, _, digest = value.partition(":")
        return base64.b32decode(digest).hex() if algorithm == "sha1" and len(digest) == 32 else value
    return value.strip("<>")


def records(stream: io.BufferedIOBase, wanted: dict[str, set], with_payload: bool) -> Iterator[dict]:
    """Parse records; those whose headers ``wanted`` rules out are skipped unread."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue  # blank lines between records
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        size = int(headers.get("content-length", 0))
        row = {name: _header_value(name, headers.get(header)) for name, header in _HEADERS.items()}
        if any(row[name] not in values for name, values in wanted.items()):
            stream.seek(size, io.SEEK_CUR)
            continue
        block = stream.read(size)
        http = headers.get("content-type", "").startswith("application/http")
        head, _, payload = block.partition(b"\r\n\r\n") if http else (b"", b"", block)
        stated = _LENGTH.search(head)
        yield row | {
            "payload_bytes": int(stated[1]) if stated else len(payload),
            "payload": payload if with_payload and row["record_type"] != "revisit" else None,
        }


@dataclass
class _File(InputPartition):
    path: str


def _lists(store: fs.FileSystem, folder: str) -> dict[str, dict]:
    """The lists of a folder's files that no later write has replaced."""
    found = {}
    for x in store.get_file_info(fs.FileSelector(folder, allow_not_found=True)):
        if _LIST.fullmatch(x.base_name):
            with store.open_input_stream(x.path) as f:
                found[x.base_name] = json.loads(f.read())
    replaced = {name for written in found.values() for name in written["replaces"]}
    return {name: written for name, written in found.items() if name not in replaced}


class WarcReader(DataSourceReader):
    """One partition for each archive file; header filters are applied before payloads are read."""

    def __init__(self, options: dict):
        self._path = options["path"]
        self._with_payload = options.get("payload", "true").lower() == "true"
        self._wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, EqualTo | In) and len(f.attribute) == 1 and f.attribute[0] in _HEADERS:
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                name = f.attribute[0]
                self._wanted[name] = self._wanted.get(name, values) & values - {None}
            else:
                yield f

    def partitions(self) -> Sequence[InputPartition]:
        store, folder = fs.FileSystem.from_uri(self._path)
        info = store.get_file_info(folder)
        if info.type == fs.FileType.File:
            return [_File(folder)]
        names, lists = [x.base_name for x in store.get_file_info(fs.FileSelector(folder))], _lists(store, folder)
        if lists:
            names = [name for written in lists.values() for name in written["files"]]
        return [_File(f"{folder}/{n}") for n in sorted(names) if n.endswith((".warc", ".warc.gz"))]

    def read(self, partition: _File | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # an archive without files
            return
        store, _ = fs.FileSystem.from_uri(self._path)
        with store.open_input_file(partition.path) as raw:
            stream = io.BufferedReader(gzip.GzipFile(fileobj=raw) if partition.path.endswith(".gz") else raw)
            rows, held = [], 0
            for row in records(stream, self._wanted, self._with_payload):
                rows.append(row)
                held += 500 + len(row["payload"] or b"")
                if held >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _ARROW)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, _ARROW)


@dataclass
class _Written(WriterCommitMessage):
    name: str | None


def _text(value: str) -> str:
    """A header value on one line."""
    return value.replace("\r", "%0D").replace("\n", "%0A")


def record_bytes(row: dict, date: str) -> bytes:
    """One record: a response with its payload, or a revisit that names the response."""
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    block = http.encode() + (payload if row["record_type"] != "revisit" else b"")
    lines = ["WARC/1.0", f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: <{_text(row['record_id'])}>"]
    lines += [f"WARC-Date: {row.get('date') or date}"]
    if row["target_uri"]:
        lines.append(f"WARC-Target-URI: {_text(row['target_uri'])}")
    if row["refers_to"]:
        lines += [f"WARC-Refers-To: <{_text(row['refers_to'])}>", f"WARC-Profile: {_SAME_PAYLOAD}"]
    digest = base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
    lines += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    lines += [f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


class WarcWriter(DataSourceArrowWriter):
    """One gzip archive for each task; a list of the committed files makes retries harmless."""

    def __init__(self, options: dict, overwrite: bool):
        self._path, self._overwrite = options["path"], overwrite
        self._date = options.get("date") or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        store, folder = fs.FileSystem.from_uri(self._path)
        name, out = f"part-{uuid.uuid4().hex}.warc.gz", None
        for b in iterator:
            for at in range(0, b.num_rows, 500):
                for row in b.slice(at, 500).to_pylist():
                    if out is None:
                        store.create_dir(folder, recursive=True)
                        out = store.open_output_stream(f"{folder}/{name}", compression=None)
                    packer = zlib.compressobj(4, zlib.DEFLATED, 31)  # each record is a gzip member
                    out.write(packer.compress(record_bytes(row, self._date)) + packer.flush())
        if out is None:
            return _Written(None)
        out.close()
        return _Written(name)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        store, folder = fs.FileSystem.from_uri(self._path)
        store.create_dir(folder, recursive=True)
        files = [m.name for m in messages if m and m.name]
        replaces = list(_lists(store, folder)) if self._overwrite else []
        with store.open_output_stream(f"{folder}/_files-{uuid.uuid4().hex}.json") as f:
            f.write(json.dumps({"files": files, "replaces": replaces}).encode())


class WarcDataSource(DataSource):
    """``spark.read.format("warc")`` and ``df.write.format("warc")``.

    Reading: ``path`` is a file or folder of ``.warc`` or ``.warc.gz`` files;
    with ``payload`` set to false payloads come as null.  Writing takes the
    columns of ``SCHEMA``.  Mode ``append`` keeps what the folder holds;
    after ``overwrite`` only the new records are read, and the old files stay
    in the folder, unlisted.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(dict(self.options))

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        return WarcWriter(dict(self.options), overwrite)


def register(spark: SparkSession) -> None:
    """Make the ``warc`` format known to a session, with filters pushed down to it."""
    ship_to_executors(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def page_records(pages: DataFrame, min_shared_bytes: int = 1000) -> DataFrame:
    """Archive records of pages ``(page_id, url, html)``, in the columns of ``SCHEMA``.

    Of pages with equal payloads of at least ``min_shared_bytes`` bytes, the
    one with the largest id is the response and the others revisit it; all
    others are responses.  A null ``html`` is an empty payload, a null url is
    left out.  Rows that repeat a page id each give a record.
    """
    rows = pages.select("page_id", "url", utf8("html").alias("payload"))
    digests = rows.select("page_id", F.sha1("payload").alias("digest"), F.length("payload").alias("size")).distinct()
    large = digests.where(F.col("size") >= min_shared_bytes)
    shared = large.groupBy("digest").agg(F.max("page_id").alias("response"), F.count("*").alias("n")).where("n > 1")
    # Ids of revisits only, so that payloads never gather by their digest.
    revisits = large.join(shared, "digest").where("page_id != response").select("page_id", F.col("digest").alias("of"), "response")
    digest = F.sha1("payload")
    joined = rows.withColumn("digest", digest).join(
        revisits.withColumnRenamed("page_id", "revisit"), (F.col("page_id") == F.col("revisit")) & (F.col("digest") == F.col("of")), "left"
    )
    return joined.select(
        F.when(F.col("response").isNull(), "response").otherwise("revisit").alias("record_type"),
        F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"),
        F.col("url").alias("target_uri"),
        F.lit(None).cast("string").alias("date"),
        F.concat(F.lit("urn:page:"), F.col("response").cast("string")).alias("refers_to"),
        F.col("digest").alias("payload_digest"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.when(F.col("response").isNull(), F.col("payload")).alias("payload"),
    )
