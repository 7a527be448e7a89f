"""The objects of a file store as a Spark data source, for batch reads and for streams.

    spark.dataSource.register(StoredFiles)
    spark.read.format("stored_files").option("root", uri).option("prefix", "landing/pdfs").load()

The names never pass through the driver.  Every task looks into the upper folders and keeps its own
share of their files and of the folders below, so a flat folder spreads over all tasks.  What lies in
a lower folder belongs to one task, and no other looks into it.

A stream looks at the whole store once for every micro-batch, as files may arrive with any name and
any modification time.  Its offsets number these looks.  A file is therefore seen again and again, and
the query drops the paths that it already knows (its state is part of the checkpoint).
"""

from __future__ import annotations

import time
import zlib
from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

#: So many levels of folders, from the prefix on, are looked into by every task.
SHARED_LEVELS = 3

SCHEMA = "path string, file_name string, size_bytes bigint, modified_at timestamp"


class Share(InputPartition):
    def __init__(self, number: int):
        self.number = number


class _Walker:
    """Options: `root`, a URI; `prefix`, a folder below it; `shares`, the number of tasks."""

    def __init__(self, options: dict[str, str]):
        self.root, self.prefix = options["root"], options.get("prefix", "").strip("/")
        self.shares = int(options.get("shares", "8"))

    def partitions(self, *offsets: dict) -> list[Share]:
        return [Share(i) for i in range(self.shares)]

    def read(self, partition: Share) -> Iterator[tuple]:
        from pyarrow import fs as pafs

        filesystem, base = pafs.FileSystem.from_uri(self.root)
        base = base.rstrip("/")
        folders = [(f"{base}/{self.prefix}".rstrip("/"), 1)]
        while folders:
            folder, level = folders.pop()
            for item in filesystem.get_file_info(pafs.FileSelector(folder, allow_not_found=True)):
                path = item.path[len(base) + 1 :]
                own = level > SHARED_LEVELS or zlib.crc32(path.encode()) % self.shares == partition.number
                if item.type == pafs.FileType.Directory and (own or level < SHARED_LEVELS):
                    folders.append((item.path, level + 1))
                elif item.type == pafs.FileType.File and own:
                    yield path, path.rsplit("/", 1)[-1], item.size, item.mtime


class _Reader(_Walker, DataSourceReader):
    pass


class _StreamReader(_Walker, DataSourceStreamReader):
    def initialOffset(self) -> dict:
        return {"look": 0}

    def latestOffset(self) -> dict:
        return {"look": time.time_ns() // 1_000_000}

    def commit(self, end: dict) -> None:
        """Nothing to forget: the store itself is the record of what has arrived."""


class StoredFiles(DataSource):
    @classmethod
    def name(cls) -> str:
        return "stored_files"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _Reader(self.options)

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _StreamReader(self.options)
