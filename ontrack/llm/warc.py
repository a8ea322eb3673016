"""Web archives (WARC) with an index that is used to read them.

Each task writes one archive of separately compressed records and returns, for
each record, its file, offset, length, URL and digest.  That index is the only way
in: wanted records are chosen there, neighbouring byte ranges are joined into few
larger reads, and each read is taken apart again."""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ontrack.llm.components import saved
from ontrack.session import fresh_path

#: Ranges with at most this gap between them are read together ...
LARGEST_GAP = 64 << 10
#: ... up to this size.
LARGEST_READ = 8 << 20
#: A task reads about so many bytes, less while there are idle cores.
BYTES_OF_A_TASK, LEAST_BYTES_OF_A_TASK = 128 << 20, 4 << 20
COMPRESSION_LEVEL = 3

_INDEX = ("record_key long, page_id long, url string, file string, offset long, length long, "
          "payload_digest string, record_type string")
_RECORDS = ("page_id long, url string, record_type string, payload_digest string, "
            "refers_to long, payload binary")


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1 as web archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(record_type: str, page_id: int | None, url: str | None, digest: str,
                 refers_to: int | None, payload: bytes) -> bytes:
    """One WARC 1.1 record as a gzip member.  A revisit has no payload of its
    own; it names the record that has."""
    head = ["WARC/1.1", f"WARC-Type: {record_type}", f"WARC-Record-ID: <urn:page:{page_id}>",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}",
            f"Content-Length: {0 if record_type == 'revisit' else len(payload)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if record_type == "revisit":
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
        payload = b""
    raw = "\r\n".join(head).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"
    return gzip.compress(raw, COMPRESSION_LEVEL, mtime=0)


def parse_record(member: bytes) -> dict:
    """The fields of a record written by ``record_bytes``."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = {name: fields.get(name, "<urn:page:None>")[10:-1] for name in
              ("WARC-Record-ID", "WARC-Refers-To")}
    as_id = {name: None if value == "None" else int(value) for name, value in number.items()}
    return {"page_id": as_id["WARC-Record-ID"], "url": fields.get("WARC-Target-URI"),
            "record_type": fields["WARC-Type"],
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "refers_to": as_id["WARC-Refers-To"], "payload": rest[:int(fields["Content-Length"])]}


def with_record_types(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``pages`` with ``original``: the largest ``page_id`` among pages with the
    same payload, if the payload has at least ``least_bytes``, else the page's own."""
    digest = F.sha1(F.coalesce("html", F.lit("")).cast("binary"))
    marked = pages.withColumn("_digest", digest)
    originals = (marked.where(F.coalesce(F.octet_length("html"), F.lit(0)) >= least_bytes)
                 .groupBy("_digest").agg(F.max("page_id").alias("original"), F.count("*").alias("_n"))
                 .where("_n > 1").select("_digest", "original"))
    return (marked.join(originals, "_digest", "left")
            .withColumn("original", F.coalesce("original", "page_id")).drop("_digest"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``, ``original``) to archives
    in ``folder`` and return their index, saved.

    A page whose id is ``original`` is a response, any other a revisit of it; a
    null html is an empty payload.  A repeated task writes a new file, and only the
    files of finished tasks are in the index."""
    schema = pa.schema([("record_key", pa.int64()), ("page_id", pa.int64()), ("url", pa.string()),
                        ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        file, offset, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            if out is None:
                store.create_dir(root)
                out = store.open_output_stream(f"{root}/{file}", compression=None)
            index = []
            for key, page_id, url, html, original in zip(*(batch.column(i) for i in range(5)), strict=True):
                payload = (html.as_py() or "").encode()
                digest, page, first = payload_digest(payload), page_id.as_py(), original.as_py()
                kind = "response" if page == first else "revisit"
                member = record_bytes(kind, page, url.as_py(), digest, first, payload)
                out.write(member)
                index.append((key.as_py(), page, url.as_py(), file, offset, len(member), digest, kind))
                offset += len(member)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*index), schema, strict=True)]
                if index else [pa.nulls(0, f.type) for f in schema], schema=schema)
        if out is not None:
            out.close()

    numbered = pages.select(F.monotonically_increasing_id(), "page_id", "url", "html", "original")
    return saved(numbered.mapInArrow(write, _INDEX), "warc-index")


def coalesced_reads(index: DataFrame, largest_gap: int = LARGEST_GAP,
                    largest_read: int = LARGEST_READ) -> DataFrame:
    """One row for each read: ``file``, ``start``, ``size`` and the ``parts`` (offset
    within the read and length) to take out of it.  Records are grouped by the
    stretch of ``largest_read`` bytes they begin in, so no group outgrows a read."""
    stretch = Window.partitionBy("file", "stretch").orderBy("offset")
    before = F.lag(F.col("offset") + F.col("length")).over(stretch)
    return (index.withColumn("stretch", F.floor(F.col("offset") / largest_read))
            .withColumn("new", (F.col("offset") - F.coalesce(before, F.lit(-1 << 60)) > largest_gap).cast("int"))
            .withColumn("part", F.sum("new").over(stretch))
            .groupBy("file", "stretch", "part")
            .agg(F.min("offset").alias("start"),
                 (F.max(F.col("offset") + F.col("length")) - F.min("offset")).alias("size"),
                 F.sort_array(F.collect_list(F.struct("offset", "length"))).alias("parts"))
            .select("file", "start", "size", "parts"))


def reading_tasks(index: DataFrame) -> int:
    """How many tasks share the reading, by the bytes that ``index`` points to: the
    index itself is far too small to tell."""
    total = index.agg(F.sum("length")).first()[0] or 0
    cores = index.sparkSession.sparkContext.defaultParallelism
    return 1 + max(total // BYTES_OF_A_TASK, min(total // LEAST_BYTES_OF_A_TASK, cores))


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that the rows of ``index`` point to, read from ``folder``."""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("payload_digest", pa.string()), ("refers_to", pa.int64()),
                        ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in range(batch.num_rows):
                file, start, size, parts = (batch.column(i)[row].as_py() for i in range(4))
                with store.open_input_file(f"{root}/{file}") as source:
                    data = source.read_at(size, start)
                records = [parse_record(data[p["offset"] - start:p["offset"] - start + p["length"]])
                           for p in parts]
                yield pa.RecordBatch.from_pylist(records, schema=schema)

    reads = coalesced_reads(index).repartition(reading_tasks(index), "file", "start")
    return reads.mapInArrow(read, _RECORDS)


def run_web_archive_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Archive every page and return what is read back from the archives.
    Revisits have the size and digest of the payload that they refer to."""
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url", "html")
    folder = fresh_path(spark, "llm", "warc")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    index = write_archives(with_record_types(pages), folder)
    records = saved(read_records(index, folder).select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"), "payload_digest",
        "record_type", "refers_to"), "warc-records")
    sizes = (records.where("record_type = 'response'").groupBy("payload_digest")
             .agg(F.max("payload_bytes").alias("full_bytes")))
    revisits = records.where("record_type = 'revisit'").join(sizes, "payload_digest", "left")
    return (records.where("record_type = 'response'")
            .unionByName(revisits.withColumn("payload_bytes", F.col("full_bytes")).drop("full_bytes"))
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))
