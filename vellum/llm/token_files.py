"""Token ids in files of compressed planes, with an index of their chunks.

A file holds the ids of neighbouring documents end to end, cut into chunks of a fixed number of
ids. Each chunk is transposed, so that equal bytes (or bits) of all its ids stand together, and
every such plane is compressed with zstandard. Small ids leave the upper planes all zero.

Layout: the magic bytes, the planes of all chunks, the compressed document table (keys, numbers
of ids, and which keys are NULL), a JSON index (block size, plane kind, and for each chunk its offset and the
length of each plane), and the length of the index as eight little-endian bytes.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.llm.text import groups
from vellum.llm.tokens import encoder
from vellum.sources.files import arrow_uri

MAGIC = b"VTOKENS1"
BLOCK = 1 << 16


def to_planes(ids: np.ndarray, kind: str) -> list[bytes]:
    """The ids' byte planes (4) or bit planes (32), lowest first."""
    table = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if kind == "bit":
        bits = np.unpackbits(table, axis=1, bitorder="little")
        return [row.tobytes() for row in np.packbits(bits.T, axis=1, bitorder="little")]
    return [row.tobytes() for row in np.ascontiguousarray(table.T)]


def from_planes(planes: list[bytes], kind: str, count: int) -> np.ndarray:
    rows = np.stack([np.frombuffer(p, np.uint8) for p in planes])
    if kind == "bit":
        bits = np.unpackbits(rows, axis=1, count=count, bitorder="little")
        rows = np.packbits(bits.T, axis=1, bitorder="little").T
    return np.ascontiguousarray(rows.T).view("<u4").reshape(-1)


class Writer:
    """Writes one file; `add` takes the ids of the next documents."""

    def __init__(self, stream, kind: str = "byte", block: int = BLOCK):
        self.stream, self.kind, self.block = stream, kind, block
        self.packer = zstandard.ZstdCompressor(level=3)
        self.rest: list[np.ndarray] = []
        self.held = self.at = self.count = 0
        self.chunks: list[list] = []
        self.keys: list[np.ndarray] = []
        self.nulls: list[np.ndarray] = []
        self.sizes: list[np.ndarray] = []
        self._put(MAGIC)

    def _put(self, data: bytes) -> int:
        self.stream.write(data)
        self.at += len(data)
        return len(data)

    def add(self, keys: pa.Array, sizes: np.ndarray, ids: np.ndarray) -> None:
        self.keys.append(keys.fill_null(0).to_numpy(zero_copy_only=False).astype("<i8"))
        self.nulls.append(keys.is_null().to_numpy(zero_copy_only=False))
        self.sizes.append(sizes.astype("<i8"))
        self.rest.append(ids)
        self.held += len(ids)
        if self.held >= self.block:
            ids = np.concatenate(self.rest)
            whole = len(ids) // self.block * self.block
            for start in range(0, whole, self.block):
                self._chunk(ids[start : start + self.block])
            self.rest, self.held = [ids[whole:]], len(ids) - whole

    def _chunk(self, ids: np.ndarray) -> None:
        start = self.at
        self.chunks.append([start, len(ids), [self._put(self.packer.compress(p)) for p in to_planes(ids, self.kind)]])
        self.count += len(ids)

    def close(self) -> None:
        if self.held:
            self._chunk(np.concatenate(self.rest))
        start = self.at
        table = [self._put(self.packer.compress(np.concatenate([np.zeros(0, "<i8"), *part]).tobytes())) for part in (self.keys, self.sizes)]
        table.append(self._put(self.packer.compress(np.concatenate([np.zeros(0, bool), *self.nulls]).tobytes())))
        index = json.dumps({"kind": self.kind, "block": self.block, "chunks": self.chunks, "table": [start, *table]}).encode()
        self._put(index)
        self._put(len(index).to_bytes(8, "little"))


class Reader:
    """Reads a file's document table, and its ids chunk by chunk or by range."""

    def __init__(self, file):
        self.file, self.unpacker = file, zstandard.ZstdDecompressor()
        size = file.size()
        length = int.from_bytes(self._get(size - 8, 8), "little")
        self.index = json.loads(self._get(size - 8 - length, length))
        if self._get(0, len(MAGIC)) != MAGIC:
            raise ValueError("not a token file")
        start, keys, sizes, *nulls = self.index["table"]
        self.keys = np.frombuffer(self.unpacker.decompress(self._get(start, keys)), "<i8")
        self.sizes = np.frombuffer(self.unpacker.decompress(self._get(start + keys, sizes)), "<i8")
        # Files without this part have no NULL keys.
        self.nulls = np.frombuffer(self.unpacker.decompress(self._get(start + keys + sizes, nulls[0])), bool) if nulls else np.zeros(len(self.keys), bool)

    def _get(self, start: int, length: int) -> bytes:
        self.file.seek(start)
        return self.file.read(length)

    def chunk(self, number: int) -> np.ndarray:
        start, count, lengths = self.index["chunks"][number]
        data, planes = self._get(start, sum(lengths)), []
        for length in lengths:
            planes.append(self.unpacker.decompress(data[:length]))
            data = data[length:]
        return from_planes(planes, self.index["kind"], count)

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from place `start` to `end` of the file; reads only the chunks they lie in."""
        block = self.index["block"]
        first = start // block
        parts = [self.chunk(i) for i in range(first, -(-end // block))] if end > start else []
        return np.concatenate([np.zeros(0, np.uint32), *parts])[start - first * block : end - first * block]


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, *, key: str = "doc_id", text: str = "text", end_id: int = 0, planes: str = "byte"
) -> list[dict]:
    """Tokenize all documents and write their ids in ascending order of an integer key.

    Each task writes the file of one key range into `folder`, which all executors must share.
    A repeated task writes a new file; only the files named in the returned manifest count. Its
    entries, one per file in order of the keys, hold the file's path, `start` (ids in earlier
    files), `n_docs` and `n_ids`. A NULL or empty text gives only the end id. Rows with a
    NULL key come first. Rows that share a key stand in the order of a hash of their texts, which
    makes the result the same in every run and lets many of them fill several files. Other columns
    are ignored. An empty table gives an empty manifest.
    """
    folder = arrow_uri(folder).rstrip("/")
    count = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        coder, writer, stream, part = encoder(tokenizer), None, None, TaskContext.get().partitionId()
        path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex[:12]}.tokens"
        documents = 0
        for batch in batches:
            documents += len(batch)
            for texts in groups(batch.column(1)):
                if writer is None:
                    system, place = fs.FileSystem.from_uri(path)
                    system.create_dir(place.rsplit("/", 1)[0], recursive=True)
                    stream = system.open_output_stream(place)
                    writer = Writer(stream, planes)
                ids, offsets = coder.encode(texts)
                ids = np.insert(ids, offsets[1:], end_id).astype(np.uint32)
                writer.add(batch.column(0).slice(texts.first, len(texts)), np.diff(offsets) + 1, ids)
        coder.forget()
        if writer:
            writer.close()
            stream.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "n_docs": [documents], "n_ids": [writer.count]})

    order = [F.col(key), F.xxhash64(text)]
    ordered = docs.select(key, text).repartitionByRange(count, *order).sortWithinPartitions(*order, text)
    files = ordered.mapInArrow(run, "part long, path string, n_docs long, n_ids long").collect()
    manifest, start = [], 0
    for file in sorted(files, key=lambda row: row["part"]):
        manifest.append({"path": file["path"], "start": start, "n_docs": file["n_docs"], "n_ids": file["n_ids"]})
        start += file["n_ids"]
    return manifest


def read_token_files(spark: SparkSession, manifest: list[dict], key: str = "doc_id") -> DataFrame:
    """A row per document of the files: its key, `start` (ids of all documents before it) and `ids`
    (unsigned 32-bit little-endian). Each file is read by one task, a few chunks at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        for batch in batches:
            for row in batch.to_pylist():
                system, place = fs.FileSystem.from_uri(row["path"])
                with system.open_input_file(place) as file:
                    reader = Reader(file)
                    ends = np.cumsum(reader.sizes)
                    first = at = 0
                    held = np.zeros(0, np.uint32)
                    for number in range(len(reader.index["chunks"])):
                        held = np.concatenate([held, reader.chunk(number)])
                        last = int(np.searchsorted(ends, at + len(held), side="right"))
                        if last > first:
                            cuts = np.concatenate([[at], ends[first:last]]) - at
                            data = held[: cuts[-1]].astype("<u4").tobytes()
                            ids = pa.Array.from_buffers(pa.binary(), last - first, [None, pa.py_buffer((4 * cuts).astype(np.int32)), pa.py_buffer(data)])
                            starts = row["start"] + at + cuts[:-1]
                            yield pa.RecordBatch.from_arrays([pa.array(reader.keys[first:last], mask=reader.nulls[first:last]), pa.array(starts), ids], names=[key, "start", "ids"])
                            held, at, first = held[cuts[-1] :], at + int(cuts[-1]), last

    schema = f"`{key}` long, start long, ids binary"
    if not manifest:
        return spark.createDataFrame([], schema)
    files = spark.createDataFrame([(f["path"], f["start"]) for f in manifest], "path string, start long")
    return files.repartition(len(manifest)).mapInArrow(run, schema).select(key, "start", F.col("ids"))
