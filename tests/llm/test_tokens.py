"""Encoding, sequence packing and token files."""

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from vellum.llm import packing, token_files
from vellum.llm.text import groups
from vellum.llm.tokens import encoder

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made-up texts with white space and marks in unusual places.
TEXTS = ["", "a", " a", "a  b", "a \n b\n\n\nc", "it's we'll  \t\n", "<|endoftext|> x", "日本語 テスト 🎉  x", "a \n b", "x\x1c y", " ", "Ünïcode, 12 34!!" * 9]


TOKENIZER = Tokenizer.from_file(FILE)


def direct(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


def rows(spark):
    table = [(i, text, "x") for i, text in enumerate([*TEXTS, None, "long text with many words " * 900, "a", "a"])]
    return spark.createDataFrame(table, "doc_id long, text string, ids string").repartition(3)


def test_encoder_equals_the_tokenizer():
    draw = np.random.default_rng(1)
    pieces = [" ", "\n", "a", "the", "'s", "é", "1", "!", "\t", " ", "　", "\x1d"]
    texts = TEXTS + ["".join(draw.choice(pieces, draw.integers(0, 12))) for _ in range(1500)]
    plain = [t for t in texts if "<|" not in t]
    for part in (texts, plain):
        for found in groups(pa.array([*part, None]), 5_000):
            ids, offsets = encoder(FILE).encode(found)
            for i in range(len(found)):
                assert ids[offsets[i] : offsets[i + 1]].tolist() == direct([*part, None][found.first + i])


@pytest.mark.parametrize(("segments", "loss"), [(128, None), (2, 40)])
def test_every_id_is_packed_once_within_all_limits(spark, segments, loss):
    docs = rows(spark)
    packed = packing.pack(docs, FILE, max_tokens=64, max_segments=segments, max_loss=loss).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    by_doc, by_sequence = {}, {}
    for r in packed:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for key, text in texts.items():
        pieces = sorted(by_doc[key], key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert ids == direct(text) + [1] and {r.doc_tokens for r in pieces} == {len(ids)}
        assert [r.start for r in pieces] == np.cumsum([0] + [r.length for r in pieces])[:-1].tolist()
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        total = sum(r.length for r in pieces)
        assert [r.offset for r in pieces] == np.cumsum([0] + [r.length for r in pieces])[:-1].tolist()
        assert total <= 64 and total & (total - 1) == 0
        assert len(pieces) <= segments and sum(r.loss_tokens for r in pieces) <= (loss or 64)


def test_prompts_bear_no_loss(spark):
    talk = spark.createDataFrame([(1, "What is it", "A small boat"), (2, None, "Yes"), (3, "Why", None)], "doc_id long, ask string, text string")
    packed = packing.pack(talk, FILE, prompt="ask").collect()
    loss = {k: sum(r.loss_tokens for r in packed if r.doc_id == k) for k in (1, 2, 3)}
    assert loss == {1: len(direct("A small boat")) + 1, 2: len(direct("Yes")) + 1, 3: 1}


@pytest.mark.parametrize("kind", ["byte", "bit"])
def test_planes_round_trip(kind):
    ids = np.random.default_rng(2).integers(0, 2**32, 1003, dtype=np.uint32)
    assert (token_files.from_planes(token_files.to_planes(ids, kind), kind, len(ids)) == ids).all()


def test_token_files_round_trip(spark, scratch):
    docs = rows(spark)
    manifest = token_files.write_token_files(docs, scratch, FILE, planes="bit")
    got = sorted(token_files.read_token_files(spark, manifest).collect())
    start = 0
    for row, (key, text) in zip(got, sorted((r.doc_id, r.text) for r in docs.collect()), strict=True):
        ids = direct(text) + [0]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (key, start, ids)
        start += len(ids)
    path = manifest[-1]["path"].removeprefix("file://")
    with pa.OSFile(path) as file:
        reader = token_files.Reader(file)
        last = np.concatenate([reader.chunk(i) for i in range(len(reader.index["chunks"]))])
        assert (reader.ids(3, 40) == last[3:40]).all()


def test_rows_without_a_key_come_first_in_token_files(spark, scratch):
    texts = {None: ["one", "two words", None, *map(str, range(40))], -5: ["three"], 0: ["four"], 7: ["five", "five"]}
    docs = spark.createDataFrame([(key, text) for key, found in texts.items() for text in found], "doc_id long, text string").repartition(3)
    manifest = token_files.write_token_files(docs, scratch, FILE)
    got = sorted(token_files.read_token_files(spark, manifest).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None] * 43 + [-5, 0, 7, 7]
    assert [r.start for r in got] == np.cumsum([0] + [len(r.ids) // 4 for r in got])[:-1].tolist()
    for key, found in texts.items():
        assert sorted(np.frombuffer(r.ids, "<u4").tolist() for r in got if r.doc_id == key) == sorted(direct(text) + [0] for text in found)
    assert sum(f["n_docs"] for f in manifest) == len(got) and len(manifest) > 4


def test_rows_that_share_a_key_have_one_order(spark, scratch):
    docs = spark.createDataFrame([(i % 2, f"text {i}") for i in range(60)], "doc_id long, text string")
    found = []
    for parts in (1, 7):
        manifest = token_files.write_token_files(docs.repartition(parts), f"{scratch}/{parts}", FILE)
        found.append(sorted(map(tuple, token_files.read_token_files(spark, manifest).collect()), key=lambda r: r[1]))
    assert found[0] == found[1] and [r[0] for r in found[0]] == [0] * 30 + [1] * 30


def test_empty_tables(spark, scratch):
    none = rows(spark).limit(0)
    assert packing.pack(none, FILE).count() == 0
    assert token_files.read_token_files(spark, token_files.write_token_files(none, scratch, FILE)).count() == 0
