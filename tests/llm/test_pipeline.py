"""The stages of the corpus pipeline one after the other, on made-up documents."""

import random

import corpus_pipeline


def test_one_whole_text_of_each_group_stays_until_packing(spark, scratch):
    draw = random.Random(4)
    repeated, copied, alone, left, right, other = (" ".join(str(draw.random()) for _ in range(60)) for _ in range(6))
    rows = [(8, repeated), (8, repeated), (None, copied), (None, copied), (7, copied), (None, alone), (None, alone)]
    rows += [(1, left), (1, right), (2, left + " end"), (3, other), (5, other + " end"), (5, "few words"), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
    want = [(8, repeated), (7, copied), (None, alone), (1, left), (1, right), (3, other), (5, "few words"), (6, "")]
    assert sorted(map(tuple, docs.collect()), key=str) == sorted(want, key=str)
