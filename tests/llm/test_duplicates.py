"""Repeated passages, near-duplicate groups, components and benchmark items, against brute force."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from vellum.llm import contamination, near, suffixes
from vellum.llm.components import connected_components


def words(draw, count):
    return " ".join("".join(draw.choices("abcdefgh é", k=draw.randint(1, 8))) for _ in range(count))


def passages():
    """Made-up texts that share whole and partial passages, some periodic, empty or NULL."""
    draw = random.Random(3)
    shared, line = [words(draw, 60) for _ in range(5)], words(draw, 25)
    texts = [None, "", "a" * 500, "ab" * 300, "short"]
    for _ in range(60):
        text = words(draw, draw.randint(0, 80))
        for _ in range(draw.randint(0, 2)):
            part = draw.choice(shared)
            start = draw.randint(0, len(part) // 2)
            text += draw.choice("\n ") + part[start : draw.randint(start, len(part))] + words(draw, 9)
        texts.append(text + line + words(draw, 4) if draw.random() < 0.4 else text)
    return texts + texts[9:15]


def covered(texts, length):
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if counts[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        yield d, gone


@pytest.mark.parametrize(("length", "crowded"), [(200, 5000), (200, 2), (64, 3)])
def test_repeated_spans_equal_brute_force(spark, length, crowded):
    texts = passages()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string").repartition(4)
    got = {r.doc_id: r.spans for r in suffixes.repeated_spans(docs, length=length, crowded=crowded).collect()}
    for i, (_, gone) in enumerate(covered(texts, length)):
        edges = [0, *gone, 0]
        starts = [k for k in range(len(gone)) if edges[k + 1] > edges[k]]
        ends = [k for k in range(1, len(gone) + 1) if edges[k] > edges[k + 1]]
        assert [(s.start, s.end) for s in got[i]] == list(zip(starts, ends)), i


@pytest.mark.parametrize(("letters", "length"), [(1, 64), (2, 41), (20, 200)])
def test_suffixes_stand_in_the_order_of_their_texts(letters, length):
    data = np.random.default_rng(letters).integers(255 - letters, 255, 1500).astype(np.uint8)
    data[900:] = data[:600]
    at = np.random.default_rng(1).permutation(len(data) - length + 1)
    order, same = suffixes.sorted_suffixes(data, at, length)
    texts = [data[i : i + length].tobytes() for i in at]
    found = [texts[i] for i in order]
    assert found == sorted(texts)
    assert same.tolist() == [False] + [a == b for a, b in zip(found, found[1:])]


def test_equal_fingerprints_of_different_passages_remove_nothing(monkeypatch):
    # Every fingerprint is made equal for the test, as if all of them collided.
    monkeypatch.setattr(suffixes, "span_hashes", lambda data, starts, ends: np.zeros(len(starts), np.uint64))
    data = np.frombuffer(words(random.Random(2), 400).encode(), np.uint8)
    context = np.array([(1, 0, 50, 1), (2, 0, 50, 1)], suffixes.CONTEXT)
    payload = (2).to_bytes(4, "little") + context.tobytes() + data[:498].tobytes()
    rows = pa.RecordBatch.from_pydict({"bucket": [0], "kind": [suffixes.CONTEXTS], "payload": [zstandard.compress(payload)]})
    assert [len(b) for b in suffixes._sort_passages(200)(iter([rows]))] == [0]


def test_cut_texts_keep_rows_columns_and_letters(spark):
    texts = passages()
    docs = spark.createDataFrame([(None if i == 9 else i % 50, t, i) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    clean = suffixes.without_repeats(docs)
    assert clean.columns == docs.columns
    got = {r.row: r.text for r in clean.collect()}
    assert len(got) == len(texts)
    for i, (data, gone) in enumerate(covered(texts, 200)):
        if not any(gone):
            assert got[i] == data.decode()
        assert len(got[i].encode()) <= len(data) - sum(gone)
    cut = {(r.n_bytes, r.n_removed, bytes(r.kept)) for r in suffixes.cut_repeats(docs).collect()}
    assert cut == {(len(d), sum(g), bytes(b for b, x in zip(d, g) if not x)) for d, g in covered(texts, 200)}
    assert suffixes.cut_repeats(docs.limit(0)).count() == 0


def shingles(text, size):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + size]) for i in range(len(found) - size + 1)} or ({tuple(found)} if found else set())


def roots(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in pairs:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {n: find(n) for n in nodes}


def test_components_equal_union_find(spark):
    draw = random.Random(5)
    pairs = [(draw.randint(0, 300), draw.randint(0, 300)) for _ in range(160)] + [(i, i + 1) for i in range(400, 440)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "u long, v long")).collect()}
    nodes = {n for pair in pairs for n in pair if pair[0] != pair[1]}
    assert got == roots([p for p in pairs if p[0] != p[1]], nodes)


@pytest.mark.parametrize("block", [2000, 4])
def test_near_duplicates_equal_brute_force(spark, block):
    draw = random.Random(8)
    texts = [None, "", " \n", "One", "one", "two words", "Two  WORDS"]
    for _ in range(12):
        base = words(draw, draw.randint(5, 90)).split()
        for _ in range(draw.randint(1, 7)):
            copy = list(base)
            for _ in range(draw.randint(0, 1 + len(base) // 12)):
                copy[draw.randrange(len(copy))] = "new" + str(draw.random())
            texts.append(" ".join(copy))
    rows = [(i * 3, t, "x") for i, t in enumerate(texts)] + [(None, "two words", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string").repartition(3)
    got = near.near_duplicates(docs, size=2, block=block).collect()
    sets = {i: shingles(t, 2) for i, t, _ in rows if i is not None}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = roots(links, sets)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got if r.doc_id is not None} == {i: (len(s), want[i], want[i] == i) for i, s in sets.items()}
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)]
    assert near.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block", [2_000_000, 30])
def test_contained_items_equal_brute_force(spark, block):
    draw = random.Random(9)
    items = [(i, words(draw, draw.randint(1, 40))) for i in range(30)] + [(30, None), (31, ""), (32, "One two"), (None, "x y z")]
    texts = [None, "", "one TWO", "one two three"]
    for _ in range(50):
        part = (draw.choice(items[:30])[1]).split()
        for _ in range(draw.randint(0, 2)):
            part[draw.randrange(len(part))] = "changed"
        texts.append(" ".join([words(draw, draw.randint(0, 300)), *part, words(draw, 30)]))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, item_id int")
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.n_shared, r.n_item) for r in contamination.contained_items(docs, table, block=block).collect()}
    want = set()
    for i, text in enumerate(texts):
        for key, item in items:
            own, wanted = shingles(text, 5), shingles(item, 5)
            if key is not None and wanted and 100 * len(own & wanted) >= 80 * len(wanted):
                want.add((i, key, len(own & wanted), len(wanted)))
    assert got == want and len(want) > 10
    clean = contamination.without_items(docs, table, block=block)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {i for i, *_ in want}
    assert contamination.contained_items(docs, table.limit(0)).count() == 0
