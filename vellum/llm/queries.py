"""The corpus operators applied to a folder of tables: `documents`, `pages`, `benchmark`, `labels`.

Each function takes the session and the folder, and returns one row per document or page (or per
piece of one). Where an operator returns texts, ids or files, the query reduces them to sizes and
checksums, so that results of different runs and systems can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.llm import contamination, extraction, merkle, near, packing, ranking, rules, suffixes, token_files, warc
from vellum.session import scratch_location
from vellum.sources.tables import read_table


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the bytes that 200-byte passages occurring more than once cover."""
    cut = suffixes.cut_repeats(read_table(spark, folder, "documents"), length=200)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of at most 2048 tokens."""
    pieces = packing.pack(read_table(spark, folder, "documents"), tokenizer_file(), end_id=1, max_tokens=2048)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "loss_tokens"
    )


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to plane-compressed files and read them back."""
    place = scratch_location(spark, "token-files")
    manifest = token_files.write_token_files(read_table(spark, folder, "documents"), place, tokenizer_file(), end_id=0)
    rows = token_files.read_token_files(spark, manifest)
    return rows.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document, on two-word shingles."""
    return near.near_duplicates(read_table(spark, folder, "documents"), size=2, percent=80)


def ranked_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones outside the held-out third."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = ranking.held_out("doc_id", 3, 1)
    model = ranking.learn_ranking(docs, labels.where(~held_out), label="quality")
    scored = ranking.rank_documents(docs.select("doc_id", "text"), model)
    score = F.col("quality_score")
    return scored.select("doc_id", held_out.alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics of every document and whether an isolation forest finds them usual."""
    docs = read_table(spark, folder, "documents")
    return rules.apply_rules(docs, rules.learn_forest(docs, read_table(spark, folder, "labels")))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document contains, on five-word shingles."""
    return contamination.contained_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, normalise these, and list what a reader finds in them."""
    place = scratch_location(spark, "archives")
    written = warc.write_archives(read_table(spark, folder, "pages"), f"{place}/written")
    records = warc.read_archives(spark, warc.normalise_archives(spark, written, f"{place}/normalised"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, without menus, adverts, comments and other surroundings."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extraction.extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
