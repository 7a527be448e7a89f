"""Web archives: write pages as WARC records, normalise compressed archives, and read them back.

An archive may be one gzip stream from end to end. Then no record can be read without inflating all
before it. The normaliser inflates such a file once, as a stream, and rewrites every record as its
own gzip member; a sidecar index beside the new file gives each record's offset and length.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vellum.sources.files import arrow_uri

#: Payloads from this size on are stored once; later equal ones only refer to the first.
SHARED_FROM = 100
LEVEL = 6
_GZIP = 16 + zlib.MAX_WBITS


def record(page: int | None, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record (the headers only) if it refers to another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page is None else page}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in url))
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def headers(data: bytes) -> dict[str, str]:
    lines = data.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def inflate(stream, size: int = 1 << 16) -> Iterator[bytes]:
    """The plain bytes of a gzip file of one or many members."""
    unpacker = zlib.decompressobj(_GZIP)
    while data := stream.read(size):
        while data:
            yield unpacker.decompress(data)
            data = unpacker.unused_data
            if unpacker.eof:
                unpacker = zlib.decompressobj(_GZIP)


def split_records(parts: Iterator[bytes]) -> Iterator[bytes]:
    """Whole records of a plain archive; at most one record is held, plus what was just read."""
    held = bytearray()

    def more() -> bool:
        part = next(parts, None)
        held.extend(part or b"")
        return part is not None

    while held or more():
        while (head := held.find(b"\r\n\r\n")) < 0:
            if not more():
                if held.strip():
                    raise ValueError("the archive ends inside a record's headers")
                return
        length = head + 4 + int(headers(bytes(held[:head]))["content-length"]) + 4
        while len(held) < length:
            if not more():
                raise ValueError("the archive ends inside a record")
        yield bytes(held[:length])
        del held[:length]


def _system(path: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(path)


def _shared() -> Column:
    return (F.col("size") >= SHARED_FROM) & F.col("page").isNotNull()


def _responses(rows: DataFrame) -> DataFrame:
    """Rows that are stored with their payload. A task sends one copy of each shared payload."""
    first = rows.where(_shared()).groupBy("digest", "size").agg(F.min(F.struct("page", "url", "payload")).alias("first")).select("first.*", "size", "digest")
    return first.unionByName(rows.where(~_shared())).withColumn("refers_to", F.lit(None).cast("long"))


def _revisits(rows: DataFrame) -> DataFrame:
    """Every other row, without its payload.

    Rows equal to a response cannot be told from it, so equal rows are counted, and the response is
    taken off.
    """
    light = rows.where(_shared()).select("page", "url", "size", "digest")
    counted = light.groupBy("digest", "size", "page", "url").agg(F.count(F.lit(1)).alias("copies"))
    first = counted.groupBy("digest", "size").agg(F.min(F.struct("page", "url", "copies")).alias("first"))
    is_first = (F.col("page") == F.col("first.page")) & F.col("url").eqNullSafe(F.col("first.url"))
    found = counted.join(first, ["digest", "size"]).withColumn("copies", F.col("copies") - is_first.cast("long")).where("copies > 0")
    # Two steps keep each generated array short, however often a row is repeated.
    found = found.withColumn("from", F.explode(F.expr("sequence(1L, copies, 10000L)")))
    found = found.withColumn("one", F.explode(F.expr("sequence(from, least(from + 9999, copies))")))
    return found.select("page", "url", F.lit(b"").alias("payload"), "size", "digest", F.col("first.page").alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, *, key: str = "page_id", url: str = "url", html: str = "html", date: str = "1970-01-01T00:00:00Z") -> list[str]:
    """Write every page into archives of one gzip stream each, and return their paths.

    Of pages with equal payloads of at least 100 bytes, the one with the smallest key is a response
    and the others are revisits of it. If that page stands in several rows, one of them (with the
    smallest url) is the response and the others revisit it. A page with a NULL key is always a
    response. A NULL html is an empty payload. `folder` must be shared by all executors. A repeated
    task writes a new file; only the returned paths count.
    """
    folder = arrow_uri(folder).rstrip("/")
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).cast("long").alias("page"), F.col(url).alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"size": F.octet_length("payload").cast("long"), "digest": F.sha2("payload", 256)})
    rows = _responses(rows).unionByName(_revisits(rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = None
        path = f"{folder}/pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}.warc.gz"
        packer = zlib.compressobj(LEVEL, zlib.DEFLATED, _GZIP)
        for batch in batches:
            for row in batch.to_pylist():
                if stream is None:
                    system, place = _system(path)
                    system.create_dir(place.rsplit("/", 1)[0], recursive=True)
                    stream = system.open_output_stream(place, compression=None)
                stream.write(packer.compress(record(row["page"], row["url"], row["payload"], row["size"], row["digest"], row["refers_to"], date)))
        if stream:
            stream.write(packer.flush())
            stream.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return sorted(r["path"] for r in rows.mapInArrow(run, "path string").collect())


def _files(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.createDataFrame([(p,) for p in paths], "path string").repartition(max(1, len(paths)))


def normalise_archives(spark: SparkSession, paths: list[str], folder: str) -> list[str]:
    """Rewrite archives with one gzip member per record into `folder`, each with an index.

    The index of `x.warc.gz` is `x.warc.gz.index`, a JSON line per record: offset, length, type and
    record id. Archives whose records already are members come out the same way.
    """
    folder = arrow_uri(folder).rstrip("/")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                target = f"{folder}/{path.rsplit('/', 1)[-1].removesuffix('.warc.gz')}-{uuid.uuid4().hex[:12]}.warc.gz"
                (source, old), (system, new) = _system(path), _system(target)
                system.create_dir(new.rsplit("/", 1)[0], recursive=True)
                with source.open_input_stream(old, compression=None) as stream, system.open_output_stream(new, compression=None) as out, system.open_output_stream(f"{new}.index") as index:
                    at = 0
                    for data in split_records(inflate(stream)):
                        packer = zlib.compressobj(LEVEL, zlib.DEFLATED, _GZIP)
                        member = packer.compress(data) + packer.flush()
                        named = headers(data[: data.find(b"\r\n\r\n")])
                        index.write(json.dumps([at, len(member), named["warc-type"], named["warc-record-id"]]).encode() + b"\n")
                        out.write(member)
                        at += len(member)
                yield pa.RecordBatch.from_pydict({"path": [target]})

    return sorted(r["path"] for r in _files(spark, paths).mapInArrow(run, "path string").collect()) if paths else []


def read_record(file, offset: int, length: int) -> tuple[dict[str, str], dict[str, str], bytes]:
    """A record by its place in a normalised archive: WARC headers, HTTP headers and payload."""
    file.seek(offset)
    data = zlib.decompress(file.read(length), _GZIP)
    head, _, block = data.partition(b"\r\n\r\n")
    http, _, payload = block[:-4].partition(b"\r\n\r\n")
    return headers(head), headers(http), payload


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def read_archives(spark: SparkSession, paths: list[str], key: str = "page_id") -> DataFrame:
    """The records of normalised archives, found by their indexes: the key, `url`, `record_type`,
    `payload_digest`, `payload_bytes` (of the full payload), `refers_to` and `payload`, which is
    NULL for revisits.

    Size and digest of a response are those of the payload that was read. A response whose headers
    name others is damaged and raises an error. A revisit has no payload, so its headers count.
    """
    names = [key, "url", "record_type", "payload_digest", "payload_bytes", "refers_to", "payload"]
    kinds = [T.LongType(), T.StringType(), T.StringType(), T.StringType(), T.LongType(), T.LongType(), T.BinaryType()]
    schema = T.StructType([T.StructField(n, k) for n, k in zip(names, kinds)])
    types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, place = _system(path)
                with system.open_input_stream(f"{place}.index") as stream:
                    index = [json.loads(line) for line in stream.read().splitlines()]
                rows, held = [], 0
                with system.open_input_file(place) as file:
                    for offset, length, kind, name in index:
                        warc, http, payload = read_record(file, offset, length)
                        digest, size = warc["warc-payload-digest"].removeprefix("sha256:"), int(http["content-length"])
                        if kind == "response":
                            named, digest, size = (digest, size), hashlib.sha256(payload).hexdigest(), len(payload)
                            if named != (digest, size):
                                raise ValueError(f"the payload of {name} in {path} does not match its headers")
                        refers_to = _page(warc.get("warc-refers-to"))
                        rows.append((_page(name), warc.get("warc-target-uri"), kind, digest, size, refers_to, payload if kind == "response" else None))
                        held += len(payload)
                        if held > 8_000_000 or len(rows) == 5_000:
                            yield batch_of(rows)
                            rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    return _files(spark, paths).mapInArrow(run, schema) if paths else spark.createDataFrame([], schema)
