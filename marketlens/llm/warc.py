"""Writing and reading WARC archives of web pages.

The writer is deterministic: records are sorted by page within ranges of
pages, all headers, record ids and digests are made anew from the page alone,
and a file is closed when its compressed size reaches the limit. A task writes
under temporary names and reports its files; only the files of tasks that
succeeded get their final names and enter the manifest, so a repeated or
abandoned task attempt never shows. A reader follows the manifest.
"""

from __future__ import annotations

import gzip
import json
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import range_cuts, range_number, read_table, shared_folder, small_side

FILE_BYTES = 256 << 20
PAGES_PER_RANGE = 4000
MOST_RANGES = 2000
CAPTURED = "2026-01-01T00:00:00Z"
MANIFEST = "manifest.json"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_END = b"\r\n\r\n"


def _digest(data: bytes) -> str:
    return b32encode(sha1(data).digest()).decode()


def _place(folder: str) -> tuple[FileSystem, str]:
    """File system and path of a folder given as a URI or a local path."""
    return FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else \
        FileSystem.from_uri(f"file://{folder}")


def _record(kind: str, fields: list[tuple[str, str]], block: bytes) -> bytes:
    """One WARC record as a gzip member of its own."""
    lines = [("WARC-Type", kind), *fields, ("WARC-Date", CAPTURED),
             ("WARC-Block-Digest", f"sha1:{_digest(block)}"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in lines) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + _HTTP_END) + packer.flush()


def page_record(page_id: int | None, copy: int, url: str | None, payload: bytes,
                refers_to: int | None) -> bytes:
    """A page's response record, or a revisit record naming the page with the same payload."""
    name = f"urn:page:{'' if page_id is None else page_id}"
    fields = [("WARC-Record-ID", f"<{name}{f':{copy}' if copy else ''}>"),
              ("WARC-Target-URI", " ".join((url or "").split())),
              ("WARC-Payload-Digest", f"sha1:{_digest(payload)}"),
              ("Content-Type", "application/http;msgtype=response")]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    if refers_to is None:
        return _record("response", fields, http.encode() + _HTTP_END + payload)
    fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", SAME_PAYLOAD)]
    return _record("revisit", fields, http.encode() + _HTTP_END)


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES,
                   least_revisit_bytes: int = 0) -> str:
    """Write ``pages`` (``page_id``, ``url``, ``html``) below ``folder`` and return the manifest's path.

    Among pages with the same payload of ``least_revisit_bytes`` or more, the
    smallest ``page_id`` keeps it and the others become revisits. NULL html is
    an empty payload, a NULL url an empty one. Rows that repeat a ``page_id``
    get numbered record ids; a NULL ``page_id`` is never referred to. An empty
    table gives a manifest without files. ``folder`` must be one that all
    executors reach, as a URI of any file system that Arrow can open.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    keyed = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html")) \
        .withColumn("payload_key", F.sha2("html", 256))
    # Records are named by page_id, and those that repeat one by a number as well.
    name = F.concat(F.col("page_id"), F.when(F.col("copy") > 0, F.concat(F.lit(":"), "copy")).otherwise(""))
    number = F.row_number().over(Window.partitionBy("page_id").orderBy("url", "payload_key")) - 1
    names = keyed.select("page_id", "url", "payload_key", F.octet_length("html").alias("size")) \
        .withColumn("copy", number)
    first = names.filter(F.col("size") >= least_revisit_bytes).groupBy("payload_key").agg(
        F.min_by(name, F.when(F.col("page_id").isNotNull(), F.struct("page_id", "copy"))).alias("refers_to"),
        F.count("*").alias("times")).filter("times > 1")
    cuts = range_cuts(pages, "page_id", min(MOST_RANGES, pages.count() // PAGES_PER_RANGE + 1))
    same = Window.partitionBy("range", "page_id").orderBy("url", "payload_key")
    ranged = keyed.join(small_side(first.select("payload_key", "refers_to")), "payload_key", "left") \
        .withColumn("range", range_number(F.col("page_id"), cuts)) \
        .repartition("range").withColumn("copy", F.row_number().over(same) - 1) \
        .withColumn("refers_to", F.when(F.col("page_id").isNull() | (F.col("refers_to") != name),
                                        F.col("refers_to"))) \
        .sortWithinPartitions("range", "page_id", "copy")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _place(folder)
        task, out, done, size, part = TaskContext.get(), None, [], 0, 0
        current = None
        for batch in batches:
            for span, page_id, copy, url, text, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None or span != current or size >= file_bytes:
                    if out is not None:
                        out.close()
                    part = part + 1 if span == current else 0
                    current, size = span, 0
                    held = f"_temporary-{task.taskAttemptId()}-{uuid4().hex}"
                    out = store.open_output_stream(f"{path}/{held}", compression=None)
                    done.append([held, f"pages-{span:05d}-{part:05d}.warc.gz", 0, 0])
                record = page_record(page_id, copy, url, text.encode(), refers_to)
                out.write(record)
                size += len(record)
                done[-1][2:] = [done[-1][2] + 1, size]
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_pylist(
            [dict(zip(("held", "name", "records", "bytes"), row)) for row in done],
            pa.schema([("held", pa.string()), ("name", pa.string()), ("records", pa.int64()),
                       ("bytes", pa.int64())]))

    store, path = _place(folder)
    store.create_dir(path, recursive=True)
    files = ranged.select("range", "page_id", "copy", "url", "html", "refers_to") \
        .mapInArrow(write, "held string, name string, records long, bytes long").collect()
    for file in files:
        store.move(f"{path}/{file.held}", f"{path}/{file.name}")
    listing = [{"name": f.name, "records": f.records, "bytes": f.bytes}
               for f in sorted(files, key=lambda f: f.name)]
    with store.open_output_stream(f"{path}/_{MANIFEST}") as out:
        out.write(json.dumps(listing, indent=1).encode())
    store.move(f"{path}/_{MANIFEST}", f"{path}/{MANIFEST}")
    return f"{folder}/{MANIFEST}"


def records_of(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record in an opened, unpacked archive."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        if stream.read(4) != _HTTP_END:
            raise ValueError("a record does not end where its length says")
        yield fields, block


def _page_of(name: str | None) -> int | None:
    number = (name or "").strip("<>").split(":")[2:3]
    return int(number[0]) if number and number[0] else None


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in the manifest, checked against its digests.

    Columns ``page_id``, ``url``, ``html`` (NULL for revisits), ``payload_bytes``,
    ``payload_digest``, ``record_type`` and ``refers_to``.
    """
    store, path = _place(folder)
    with store.open_input_stream(f"{path}/{MANIFEST}") as opened:
        names = [f["name"] for f in json.loads(opened.read())]
    schema = ("page_id long, url string, html string, payload_bytes long, payload_digest string, "
              "record_type string, refers_to long")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _place(folder)
        kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64())
        labels = [field.split()[0] for field in schema.split(", ")]

        def batch_of(rows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], labels)

        for batch in batches:
            for name in batch.column(0).to_pylist():
                with store.open_input_stream(f"{path}/{name}", compression=None) as packed:
                    rows, held = [], 0
                    for fields, block in records_of(gzip.GzipFile(fileobj=packed)):
                        head, _, payload = block.partition(_HTTP_END)
                        digest = fields["warc-payload-digest"].removeprefix("sha1:")
                        whole = fields["warc-type"] == "response"
                        if _digest(block) != fields["warc-block-digest"].removeprefix("sha1:") or \
                                whole and _digest(payload) != digest:
                            raise ValueError(f"damaged record {fields['warc-record-id']} in {name}")
                        size = int(head.rpartition(b": ")[2])
                        rows.append((_page_of(fields["warc-record-id"]), fields["warc-target-uri"],
                                     payload.decode() if whole else None, size, digest, fields["warc-type"],
                                     _page_of(fields.get("warc-refers-to"))))
                        held += len(payload)
                        if held > 8 << 20:
                            yield batch_of(rows)
                            rows, held = [], 0
                    if rows:
                        yield batch_of(rows)

    listed = spark.createDataFrame([(n,) for n in names], "name string")
    return listed.repartition(max(1, len(names)), "name").mapInArrow(read, schema)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives in the shared folder, read them back and describe each record."""
    target = f"{shared_folder(spark)}/warc-{uuid4().hex}"
    write_archives(read_table(spark, folder, "pages"), target)
    return read_archives(spark, target).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
