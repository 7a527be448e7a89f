"""Turn a folder of tables into packed training sequences, stage by stage.

Every stage takes the session, the documents that the stage before kept, and the folder with the
other tables. The stages in order: drop documents of low quality, keep one document of each group
of near-duplicates, cut passages that occur more than once, drop documents with benchmark items,
and pack what is left into sequences. All but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.llm import contamination, near, packing, ranking, suffixes
from vellum.llm.queries import tokenizer_file
from vellum.session import materialize, scratch_location
from vellum.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the ranking places above the quantile that divides labelled ones."""
    model = ranking.learn_ranking(docs, read_table(spark, folder, "labels"), label="quality")
    return ranking.rank_documents(docs, model).where("quality_score >= 0.5").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of every near-duplicate group, on five-word shingles: the one with the smallest id.

    Rows are told apart by a number of their own, as they may repeat and ids may be NULL or shared.
    A row with a NULL id is kept only if no row of its group has an id.
    """
    number = "row_id"
    while number in docs.columns:
        number += "_"
    rows = materialize(docs.withColumn(number, F.monotonically_increasing_id()), "rows")
    found = near.near_duplicates(rows, key=number, size=5, percent=80).select(number, "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", number)
    first = rows.select(number, "doc_id").join(found, number).groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select(f"first.{number}").hint("shuffle_hash"), number, "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the text that repeated 200-byte passages cover."""
    cut = suffixes.without_repeats(docs, length=200)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in cut.columns else cut


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return contamination.without_items(docs, read_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A row for each piece of a document in its training sequence, with its token ids."""
    return packing.pack(docs, tokenizer_file(), end_id=1, max_tokens=2048)


STAGES = [
    ("quality_ranking", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is stored before the next stage."""
    docs, place = read_table(spark, folder, "documents"), scratch_location(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{place}/{name}")
        docs = spark.read.parquet(f"{place}/{name}")
    return docs
