"""Web pages as WARC archives that can be read record by record.

Spark's text writer compresses each file as one gzip stream. Such an archive is valid, but a reader must
inflate all of it to reach its last record. The normaliser inflates each stream once, writes every record as a
gzip member of its own, and lists the members' places in an index beside the archives.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menagerie.llm.storage import stored
from menagerie.session import new_run_folder
from menagerie.sources.tables import scan_table, table_path

#: Equal payloads of fewer bytes are stored again; a record that refers to another would be no smaller.
LEAST_SHARED_BYTES = 100
RECORD_END = "\r\n\r\n"
BLOCK = 1 << 20
#: A reader passes its payloads on when it holds so many bytes of them.
MOST_HELD = 16 << 20
INDEX_SCHEMA = "archive string, position bigint, length bigint, page_id bigint"
RECORD_SCHEMA = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
_LENGTH = re.compile(rb"\r\nContent-Length: (\d+)\r\n")


def worker_address(path: str) -> str:
    """The address under which pyarrow opens a path that Spark knows.

    Both read hdfs, viewfs, gs and abfss addresses. Spark has names of its own for S3, and a Databricks file
    store is mounted at /dbfs on every worker. Credentials come from the workers' environment.
    """
    scheme, colon, rest = path.partition(":")
    if not colon or "/" in scheme:
        return f"file://{os.path.abspath(path)}"
    if scheme in ("file", "dbfs"):
        return f"file://{'/dbfs' if scheme == 'dbfs' else ''}/{rest.lstrip('/')}"
    return f"{'s3' if scheme in ('s3a', 's3n') else scheme}:{rest}"


def _file_system(path: str):
    """The file system of a path and the path within it, on a worker."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(worker_address(path))


def page_records(pages: DataFrame) -> DataFrame:
    """Each page's WARC record as text: page_id and record.

    Of pages with equal payloads of at least ``LEAST_SHARED_BYTES`` bytes, that with the smallest page_id is a
    response; the others are revisits that refer to it and hold no payload.
    """
    page = pages.select(F.col("page_id").cast("bigint"), "url", F.coalesce("html", F.lit("")).alias("html"))
    page = page.withColumn("payload_bytes", F.octet_length("html").cast("bigint")).withColumn("digest", F.sha2("html", 256))
    shared = page.filter(F.col("payload_bytes") >= LEAST_SHARED_BYTES).groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
    shared = stored(shared.filter("n > 1").select(F.col("digest").alias("of_digest"), "first_id"), "archive-shared")
    page = page.join(shared, F.col("digest") == F.col("of_digest"), "left")
    revisit = F.coalesce((F.col("first_id") != F.col("page_id")) | F.col("page_id").isNull(), F.lit(False)) & F.col("first_id").isNotNull()
    one_line = lambda c: F.regexp_replace(F.coalesce(c, F.lit("")), r"[\r\n]", " ")
    text = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">\r\nWARC-Target-URI: "), one_line(F.col("url")),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), F.col("first_id").cast("string"), F.lit(">"))).otherwise(""),
        F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("digest"), F.lit("\r\nX-Payload-Length: "), F.col("payload_bytes").cast("string"),
        F.lit("\r\nContent-Length: "), F.when(revisit, "0").otherwise(F.col("payload_bytes").cast("string")), F.lit("\r\n\r\n"), F.when(revisit, "").otherwise(F.col("html")),
    )
    return page.select("page_id", text.alias("record"))


def inflated(stream):
    """The content of a gzip file in parts of at most ``BLOCK`` bytes, however well it is compressed."""
    inflate = zlib.decompressobj(31)
    while block := stream.read(BLOCK):
        full = False
        while block or full:
            part = inflate.decompress(block, BLOCK)
            block, full = inflate.unconsumed_tail, len(part) == BLOCK
            if inflate.eof:
                block, full, inflate = inflate.unused_data, False, zlib.decompressobj(31)
            yield part


def records(stream):
    """The records of a gzip file, inflated in one pass; memory holds one record and one part."""
    held, need = bytearray(), 0
    for part in inflated(stream):
        held += part
        at = 0
        while len(held) - at >= max(need, 4):
            head = held.find(b"\r\n\r\n", at)
            if head < 0:
                break
            size = head + 4 + int(_LENGTH.search(held, at, head + 2)[1]) + len(RECORD_END) - at
            if len(held) - at < size:
                need = size
                break
            yield bytes(held[at : at + size])
            at, need = at + size, 0
        del held[:at]
    if held:
        raise ValueError(f"the archive ends within a record, {len(held)} bytes after the last one")


def _normalised(folder: str):
    def run(batches):
        for batch in batches:
            for path in batch.column("path").to_pylist():
                source, inner = _file_system(path)
                target, out = _file_system(f"{folder}/{uuid.uuid4().hex}.warc.gz")  # a repeated task writes a file of its own
                places: list[tuple] = []
                position = 0
                with source.open_input_stream(inner, compression=None) as stream, target.open_output_stream(out, compression=None) as archive:
                    for record in records(stream):
                        deflate = zlib.compressobj(4, zlib.DEFLATED, 31)
                        member = deflate.compress(record) + deflate.flush()
                        archive.write(member)
                        page = re.search(rb"<urn:page:(-?\d*)>", record)[1]
                        places.append((os.path.basename(out), position, len(member), int(page) if page else None))
                        position += len(member)
                for i in range(0, len(places), 10_000):
                    yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*places[i : i + 10_000]), (pa.string(), pa.int64(), pa.int64(), pa.int64()))], names=["archive", "position", "length", "page_id"])

    return run


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write every page (page_id, url, html) as a WARC record to a new folder.

    ``folder``/archives gets the archives with one gzip member for each record, ``folder``/index their places
    (archive, position, length, page_id) as Parquet. Files of repeated tasks are not in the index. The folder
    must be shared by all executors.
    """
    spark = pages.sparkSession
    page_records(pages).select("record").write.option("lineSep", RECORD_END).option("compression", "gzip").text(f"{folder}/streams")
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/streams")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    names = sorted(s.getPath().toString() for s in files.listStatus(path) if s.getPath().getName().endswith(".gz"))
    files.mkdirs(spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/archives"))
    paths = spark.createDataFrame([(n,) for n in names], "path string").repartition(max(1, len(names)), "path")
    paths.mapInArrow(_normalised(f"{folder}/archives"), INDEX_SCHEMA).write.parquet(f"{folder}/index")
    files.delete(path, True)  # the streams that this call wrote; the archives hold all their records


def _read(folder: str, payloads: bool):
    names = [field.split(" ")[0] for field in RECORD_SCHEMA.split(", ")] + ["payload"] * payloads
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())

    def table(rows):
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], type=kinds[i]) for i in range(len(names))], names=names)

    def run(batches):
        open_name, archive = None, None
        for batch in batches:
            rows, held = [], 0
            for name, position, length in zip(*(batch.column(c).to_pylist() for c in ("archive", "position", "length"))):
                if name != open_name:
                    system, inner = _file_system(f"{folder}/archives/{name}")
                    open_name, archive = name, system.open_input_file(inner)
                head, _, body = zlib.decompress(archive.read_at(length, position), 31).partition(b"\r\n\r\n")
                payload = body[: -len(RECORD_END)]
                fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                digest, size = fields["WARC-Payload-Digest"].removeprefix("sha256:"), int(fields["X-Payload-Length"])
                if fields["WARC-Type"] == "response" and (hashlib.sha256(payload).hexdigest(), len(payload)) != (digest, size):
                    raise ValueError(f"{name}: the payload at {position} is not the one that was written")
                ids = [int(v[10:-1]) if (v := fields.get(k, "")) and v[10:-1] else None for k in ("WARC-Record-ID", "WARC-Refers-To")]
                rows.append((ids[0], size, digest, fields["WARC-Type"], ids[1], *[payload] * payloads))
                held += len(payload) * payloads
                if held >= MOST_HELD:
                    yield table(rows)
                    rows, held = [], 0
            yield table(rows)

    return run


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of ``write_archives``, found by the index.

    Returns page_id, payload_bytes and payload_digest (both of the full payload, also for revisits),
    record_type, refers_to (the page that a revisit repeats) and, if ``payloads``, payload (empty for revisits).
    Payloads are checked against their digest in any case.
    """
    places = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index").select("archive", "position", "length")
    return places.mapInArrow(_read(folder, payloads), RECORD_SCHEMA + ", payload binary" * payloads)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives in a new shared folder and return what the archives hold, without payloads.

    NULL html is an empty payload; a NULL url is empty. Repeated rows get a record each, and so do rows without
    a page_id. An empty table gives no rows.
    """
    folder = new_run_folder(pages.sparkSession, "archives")
    write_archives(pages, folder)
    return read_archives(pages.sparkSession, folder, payloads=False)


def run_archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archives of the whole ``pages`` table, read back."""
    return archived_pages(scan_table(spark, table_path(source_dir, "pages")))
