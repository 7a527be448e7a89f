"""Document files in an object store or file system, touched from executors only.

Paths in listings and routing plans are relative to a store root URI (``file:///...``,
``s3://bucket``, ``gs://bucket``, ``hdfs://...``) that :mod:`pyarrow.fs` understands.
The functions shipped to executors are closures that import only pyarrow and pandas, so
workers need nothing but those libraries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from vellum.sources.listing import StoredFiles


def arrow_uri(path: str) -> str:
    """A location as :mod:`pyarrow.fs` expects it.

    Accepts the forms Spark uses: a bare local path, ``file:/x`` (Hadoop's qualified local
    form), ``file:///x``, and ``s3a://`` (read as ``s3://``); other URIs pass through.
    """
    if path.startswith("/"):
        return f"file://{path}"
    if path.startswith("file:") and not path.startswith("file://"):
        return "file://" + path[len("file:"):]
    if path.startswith("s3a://"):
        return "s3://" + path[len("s3a://"):]
    return path


def _mover(store_root: str):
    """A ``mapInPandas`` function that moves each plan row's file and reports the outcome."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        filesystem, base = pafs.FileSystem.from_uri(store_root)
        base = base.rstrip("/")

        def move_one(source: str, destination: str) -> tuple[bool, str | None]:
            # Safe to repeat after a lost task: a source that is gone while the
            # destination exists counts as already moved.  The file is renamed by the
            # file system (copy and delete on object stores); nothing else is removed,
            # and a failure leaves the source where it was.
            src, dst = f"{base}/{source}", f"{base}/{destination}"
            try:
                if filesystem.get_file_info(src).type == pafs.FileType.NotFound:
                    if filesystem.get_file_info(dst).type == pafs.FileType.File:
                        return True, None
                    return False, "source not found"
                filesystem.create_dir(dst.rsplit("/", 1)[0], recursive=True)
                filesystem.move(src, dst)
                if filesystem.get_file_info(dst).type != pafs.FileType.File:
                    return False, "destination missing after move"
                return True, None
            except Exception as exc:  # one file's failure must not fail the run
                return False, f"{type(exc).__name__}: {exc}"

        for batch in batches:
            results = [move_one(s, d) for s, d in zip(batch["source"], batch["destination"])]
            batch = batch.copy()
            batch["moved"] = [r[0] for r in results]
            batch["move_error"] = [r[1] for r in results]
            yield batch

    return run


def _spread(df: DataFrame, column: str) -> DataFrame:
    """Rows dealt over as many tasks as a shuffle has partitions.

    The number is given, as adaptive execution would else merge partitions by their size.  Rows that
    name files are small, but each stands for a file's input and output.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), column)


def move_files(plan: DataFrame, store_root: str) -> DataFrame:
    """Carry out a routing plan (``source``, ``destination`` columns) on the executors.

    Adds ``moved`` and ``move_error``.  The plan is spread over tasks so file I/O runs in
    parallel; write the result once (the outcomes table) before using it, since Spark may
    re-run a task and a second pass must find the files already moved.
    """
    out_schema = StructType(
        list(plan.schema.fields)
        + [StructField("moved", BooleanType(), False), StructField("move_error", StringType(), True)]
    )
    return _spread(plan, "source").mapInPandas(_mover(arrow_uri(store_root)), out_schema)


def list_objects(spark, store_root: str, prefix: str) -> DataFrame:
    """Every object under ``prefix`` (recursively): ``path, file_name, size_bytes, modified_at``.

    Unlike the ``binaryFile`` source this keeps zero-byte objects and names starting with ``_``.
    All listing runs in tasks (see :mod:`vellum.sources.listing`).
    """
    spark.dataSource.register(StoredFiles)
    reader = spark.read.format("stored_files").option("shares", max(8, spark.sparkContext.defaultParallelism))
    return reader.option("root", arrow_uri(store_root)).option("prefix", prefix).load()


def pdf_first_page_text(content: bytes) -> str | None:
    """Text of page 1 of a PDF, using ``pypdf``.

    Raises ImportError when the library is missing: silently returning nothing would skip
    the content check for every file and let mismatched invoices through as VALID.  A file
    the library cannot parse gives None (page 1 unreadable).
    """
    import io

    from pypdf import PdfReader  # imported on the executor

    try:
        reader = PdfReader(io.BytesIO(content))
        return reader.pages[0].extract_text() if reader.pages else None
    except Exception:
        return None


def _fetcher(store_root: str, extract: Callable[[bytes], str | None]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        filesystem, base = pafs.FileSystem.from_uri(store_root)
        base = base.rstrip("/")
        for batch in batches:
            texts, errors = [], []
            for path in batch["path"]:
                try:
                    with filesystem.open_input_stream(f"{base}/{path}") as f:
                        content = f.read()
                except Exception as exc:  # the file could not be fetched
                    texts.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
                    continue
                texts.append(extract(content))
                errors.append(None)
            batch = batch.copy()
            batch["page1_text"] = texts
            batch["fetch_error"] = errors
            yield batch

    return run


def fetch_documents(
    listing: DataFrame, store_root: str, extract: Callable[[bytes], str | None] = pdf_first_page_text
) -> DataFrame:
    """Read each listed file on an executor and add ``page1_text`` and ``fetch_error``.

    Bytes never leave the task that read them: only the extracted page-1 text is kept.
    ``extract`` turns a file's bytes into its page-1 text (None when unreadable); it must
    be importable or picklable for the executors.
    """
    out_schema = StructType(
        [f for f in listing.schema.fields if f.name not in ("page1_text", "fetch_error")]
        + [StructField("page1_text", StringType(), True), StructField("fetch_error", StringType(), True)]
    )
    base = listing.drop(*[c for c in ("page1_text", "fetch_error") if c in listing.columns])
    return _spread(base, "path").mapInPandas(_fetcher(arrow_uri(store_root), extract), out_schema)
