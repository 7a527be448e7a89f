"""Remove long passages that occur more than once, found with a distributed suffix array.

A passage is a string of `length` bytes. Two passages are equal exactly when their suffixes
agree in the first `length` bytes, so equal passages are neighbours in a sorted suffix array.
Only suffixes that can have an equal partner are worth sorting, and they are found like this:

1. Each passage is represented by its anchor, the 40-byte window with the smallest fingerprint.
   Equal passages have equal anchors at the same distance. Neighbouring passages mostly share
   an anchor and form a run, so a text has about one run for 80 bytes.
2. The suffixes at the anchors are range-partitioned by their text, with splitters sampled from
   the texts, and every bucket sorts its own by multikey quicksort. Runs whose whole surroundings
   occur twice are repeated; an anchor that occurs once settles its run as unique. What remains
   are runs at the edges of repeated text.
3. For those, the bucket of their anchor gets the text around it, sorts the suffixes at every
   passage start, and compares neighbours byte by byte.

Splitters compare an anchor's whole text. Equal anchors, and with them equal passages, therefore
never lie on two sides of a bucket boundary, and neighbours across one always differ. A task sends
at most two copies of equal surroundings and settles the others itself, so text that fills a large
part of the corpus burdens no bucket.

Surroundings count as equal in step 2 if their anchors agree in all 40 bytes and two independent
64-bit fingerprints agree as well. Passages of an anchor with very many different surroundings are
spread over all buckets; these are compared by their first and last eight bytes and a fingerprint.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vellum.llm.memory import releasing
from vellum.llm.text import Texts, groups, mix, span_hashes

ANCHOR = 40
#: Passage starts handled at once; positions inside such a slice fit in 24 bits.
SLICE = 1 << 19
#: An anchor with more different surroundings than this has its passages spread over all buckets.
CROWDED = 5_000

#: The anchor's text as numbers that sort like it, and two fingerprints of the surroundings.
RUN = np.dtype([("text", "<u8", ANCHOR // 8), ("around", "<u8", 2), ("row", "<i8"), ("start", "<u4"), ("count", "<u2")])
PASSAGE = np.dtype([("print", "<u8", 3), ("row", "<i8"), ("start", "<u4"), ("open", "u1")])
CONTEXT = np.dtype([("row", "<i8"), ("start", "<u4"), ("count", "<u2"), ("open", "u1")])
SPAN = np.dtype([("row", "<i8"), ("start", "<u4"), ("end", "<u4")])

#: What a bucket decides about a run.
REPEATED, OPEN, SUPPLY = 1, 2, 4
RUNS, CONTEXTS, PASSAGES, SPANS = range(4)


def multikey_order(size: int, depth: int, word: Callable[[int, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sort `size` strings of `depth` words by multikey quicksort.

    `word(k, rows)` gives word k of some strings. One word is looked at at a time, and only for
    strings that are equal so far. Returns the order and, for each place in it, how many leading
    words the string shares with the one before (`depth` if they are equal).
    """
    first = word(0, np.arange(size))
    order = np.argsort(first)
    first = first[order]
    shared = np.where(np.r_[True, first[1:] != first[:-1]][:size], 0, depth)
    for k in range(1, depth):
        equal = shared == depth
        tied = np.flatnonzero(equal | np.r_[equal[1:], False][:size])
        if not len(tied):
            break
        value, group = word(k, order[tied]), np.cumsum(~equal[tied])
        falls = (group[1:] == group[:-1]) & (value[1:] < value[:-1])
        if falls.any():
            unsorted = np.zeros(group[-1] + 1, bool)
            unsorted[group[1:][falls]] = True
            some = np.flatnonzero(unsorted[group])
            inner = some[np.lexsort((value[some], group[some]))]
            order[tied[some]], value[some] = order[tied[inner]], value[inner]
        differs = np.flatnonzero((group[1:] == group[:-1]) & (value[1:] != value[:-1])) + 1
        shared[tied[differs]] = k
    return order, shared


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """At each position, the next eight bytes as a number that sorts like the text."""
    return np.ndarray((max(0, len(data) - 7),), ">u8", data, 0, (1,))


def sorted_runs(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    texts = ANCHOR // 8
    return multikey_order(
        len(records), texts + 2, lambda k, at: records["text"][at, k] if k < texts else records["around"][at, k - texts]
    )


def sorted_suffixes(data: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of the suffixes at the given positions by their first `length` bytes, and whether
    each equals the one before in all of them."""
    text, steps = eight_bytes(data), [*range(0, length - 8, 8), length - 8]
    order, shared = multikey_order(len(at), len(steps), lambda k, some: text[at[some] + steps[k]].astype(np.uint64))
    return order, shared == len(steps)


def runs(texts: Texts, length: int, rows: np.ndarray) -> np.ndarray:
    """The runs of passages that share an anchor, in all texts."""
    data, offsets = texts.data, texts.offsets
    reach = length - ANCHOR + 1
    long = np.diff(offsets) >= length
    starts, stops = offsets[:-1][long], offsets[1:][long] - length + 1
    found = []
    for begin in range(0, max(0, len(data) - length + 1), SLICE):
        end = min(begin + SLICE, len(data) - length + 1)
        steps = np.zeros(end - begin + 1, np.int32)
        np.add.at(steps, np.clip(starts, begin, end) - begin, 1)
        np.add.at(steps, np.clip(stops, begin, end) - begin, -1)
        valid = np.cumsum(steps[:-1]) > 0
        if not valid.any():
            continue
        piece = np.zeros(end - begin + length + 7, np.uint8)
        piece[: end - begin + length - 1] = data[begin : end + length - 1]
        eight = mix(np.ndarray((len(piece) - 7,), "<u8", piece, 0, (1,)))
        twice = eight[:-8] * np.uint64(0x165667B19E3779F9) + eight[8:]
        wide = twice[:-16] * np.uint64(0xC2B2AE3D27D4EB4F) + twice[16:]
        anchors = mix(wide[: len(eight) - 32] * np.uint64(0x9E3779B97F4A7C15) + eight[32 : 32 + len(wide)])
        least = anchors & ~np.uint64(0xFFFFFF) | np.arange(len(anchors), dtype=np.uint64)
        step = 1
        while step * 2 <= reach:
            least = np.minimum(least[:-step], least[step:])
            step *= 2
        if reach > step:
            least = np.minimum(least[: step - reach], least[reach - step :])
        anchor = (least[: end - begin] & np.uint64(0xFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (valid[1:] != valid[:-1])])
        last = np.r_[first[1:], end - begin]
        first, last = first[valid[first]], last[valid[first]]
        at = anchor[first]
        record = np.empty(len(first), RUN)
        around = (last - first).astype(np.uint64) << np.uint64(32) | (at - first).astype(np.uint64)
        other = np.zeros(len(first), np.uint64)
        for k in range(0, length + reach, 32):
            around = mix(around + wide[np.minimum(first + k, last + length - 1 - 32)])
        for k in range(0, length + reach, 8):
            other = other * np.uint64(0x9FB21C651E98DF25) + eight[np.minimum(first + k, last + length - 1 - 8)]
        owner = np.searchsorted(offsets, first + begin, side="right") - 1
        record["text"] = eight_bytes(piece)[at[:, None] + np.arange(0, ANCHOR, 8)]
        record["around"] = np.stack([around, other], axis=1)
        record["row"], record["start"], record["count"] = rows[owner], first + begin - offsets[owner], last - first
        found.append(record)
    return np.concatenate([np.zeros(0, RUN), *found])


def _anchor_texts(words: np.ndarray) -> np.ndarray:
    return words.astype(">u8", order="C").view(f"S{ANCHOR}").ravel()


def _buckets(words: np.ndarray, splitters: np.ndarray) -> np.ndarray:
    """The bucket of each of some sorted anchors: how many splitters are not above it."""
    cuts = np.searchsorted(_anchor_texts(words), splitters)
    return np.searchsorted(cuts, np.arange(len(words)), side="right")


def _packed(records: np.ndarray) -> bytes:
    """Records compressed byte column by byte column, as text and fingerprints pack apart."""
    table = np.frombuffer(records.tobytes(), np.uint8).reshape(-1, records.itemsize)
    return zstandard.compress(table.T.tobytes(), level=1)


def _unpacked(payload: bytes, kind: np.dtype) -> np.ndarray:
    table = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(kind.itemsize, -1)
    return np.ascontiguousarray(table.T).view(kind).ravel()


def _sent(kind: int, buckets: np.ndarray, records: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
    """The records of each bucket as one row: bucket, kind and packed bytes."""
    order = np.argsort(buckets, kind="stable")
    buckets, records = buckets[order], records[order]
    cuts = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1], True][: len(buckets) + 1]) if len(buckets) else []
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield int(buckets[a]), kind, _packed(records[a:b])


def _batch(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    bucket, kind, payload = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(bucket, pa.int32()), pa.array(kind, pa.int32()), pa.array(payload, pa.binary())], names=["bucket", "kind", "payload"])


def _settled(shared: np.ndarray, depth: int) -> np.ndarray:
    """In sorted order: the third and later equal records of a task, repeated for certain."""
    places = np.arange(len(shared))
    return places - np.maximum.accumulate(np.where(shared < depth, places, 0)) >= 2


def _spans(row: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Merge overlapping and touching ranges of the same row."""
    order = np.lexsort((start, row))
    row, start, end = row[order], start[order].astype(np.int64), end[order].astype(np.int64)
    if not len(row):
        return np.zeros(0, SPAN)
    number = np.cumsum(np.r_[0, row[1:] != row[:-1]])
    wide = int(end.max()) + 1
    reach = np.maximum.accumulate(end + number * wide)
    new = np.flatnonzero(np.r_[True, start[1:] + number[1:] * wide > reach[:-1]])
    merged = np.empty(len(new), SPAN)
    merged["row"], merged["start"] = row[new], start[new]
    merged["end"] = (reach - number * wide)[np.r_[new[1:] - 1, len(row) - 1]]
    return merged


def _send_runs(length: int, splitters: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(records: np.ndarray) -> Iterator[pa.RecordBatch]:
            order, shared = sorted_runs(records)
            records, more = records[order], _settled(shared, ANCHOR // 8 + 2)
            known = records[more]
            spans = _spans(known["row"], known["start"], known["start"] + known["count"] + np.uint32(length - 1))
            rest = records[~more]
            rows = [*_sent(RUNS, _buckets(rest["text"], splitters), rest)]
            rows += _sent(SPANS, spans["row"] % (len(splitters) + 1), spans)
            if rows:
                yield _batch(rows)

        held, size = [], 0
        for batch in batches:
            rows = batch.column(0).to_numpy(zero_copy_only=False)
            for texts in groups(batch.column(1)):
                held.append(runs(texts, length, rows[texts.first :]))
                size += len(held[-1])
                if size > 400_000:
                    yield from flush(np.concatenate(held))
                    held, size = [], 0
        if size:
            yield from flush(np.concatenate(held))

    return run


def _received(batches: Iterator[pa.RecordBatch]) -> dict[int, dict[int, list[bytes]]]:
    """For each kind, the packed records of each bucket, so that one bucket is opened at a time."""
    held: dict[int, dict[int, list[bytes]]] = defaultdict(lambda: defaultdict(list))
    for batch in batches:
        for bucket, kind, payload in zip(*(column.to_pylist() for column in batch.columns)):
            held[kind][bucket].append(payload)
    return held


def _opened(buckets: dict[int, list[bytes]], kind: np.dtype) -> Iterator[tuple[int, np.ndarray]]:
    for bucket in [*buckets]:
        yield bucket, np.concatenate([_unpacked(payload, kind) for payload in buckets.pop(bucket)])


def _marks(row: np.ndarray, start: np.ndarray, end: np.ndarray, flag: np.ndarray, bucket: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(row, pa.int64()), pa.array(start, pa.int64()), pa.array(end, pa.int64()), pa.array(flag, pa.int32()), pa.array(bucket, pa.int32())]
    return pa.RecordBatch.from_arrays(columns, names=["row", "start", "end", "flag", "bucket"])


MARKS = "row long, start long, end long, flag int, bucket int"


def _sort_runs(length: int, crowded: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        received = _received(batches)
        for _, spans in _opened(received[SPANS], SPAN):
            yield _marks(spans["row"], spans["start"], spans["end"], np.full(len(spans), REPEATED), np.zeros(len(spans)))
        for bucket, records in _opened(received[RUNS], RUN):
            order, shared = sorted_runs(records)
            records = records[order]
            new_anchor, new_around = shared < ANCHOR // 8, shared < ANCHOR // 8 + 2
            anchor, around = np.cumsum(new_anchor) - 1, np.cumsum(new_around) - 1
            variants = np.bincount(anchor[new_around])[anchor]
            copies = np.bincount(around)[around]
            flag = np.where(copies > 1, REPEATED, np.where(variants > 1, OPEN, 0))
            flag |= np.where(new_around & (copies > 1) & (variants > 1), SUPPLY, 0)
            whole, rest = flag == REPEATED, flag & (OPEN | SUPPLY) > 0
            spans = _spans(records["row"][whole], records["start"][whole], records["start"][whole] + records["count"][whole] + np.uint32(length - 1))
            yield _marks(spans["row"], spans["start"], spans["end"], np.full(len(spans), REPEATED), np.zeros(len(spans)))
            place = np.where(variants > crowded, -1, bucket)[rest]
            records = records[rest]
            yield _marks(records["row"], records["start"], records["start"] + records["count"] + np.uint32(length - 1), flag[rest], place)

    return run


def _send_passages(length: int, count: int):
    """For texts with marks: the surroundings of undecided runs, and what is already known."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column(0).to_numpy(zero_copy_only=False)
            marks = batch.column(2)
            owner = np.repeat(np.arange(len(batch)), np.diff(marks.offsets.to_numpy()))
            fields = marks.flatten()
            start, end, flag, bucket = (fields.field(k).to_numpy(zero_copy_only=False) for k in range(4))
            known = flag & REPEATED > 0
            spans = _spans(row[owner[known]], start[known], end[known])
            rows = [*_sent(SPANS, spans["row"] % count, spans)]
            rest = np.flatnonzero(flag & (OPEN | SUPPLY) > 0)
            rest = rest[np.argsort(owner[rest], kind="stable")]
            for texts in groups(batch.column(1)):
                a, b = np.searchsorted(owner[rest], [texts.first, texts.first + len(texts)])
                own = rest[a:b]
                if not len(own):
                    continue
                begin = texts.offsets[owner[own] - texts.first] + start[own]
                size = end[own] - start[own]
                context = np.empty(len(own), CONTEXT)
                context["row"], context["start"], context["count"] = row[owner[own]], start[own], size - length + 1
                context["open"] = flag[own] == OPEN
                crowd = bucket[own] < 0
                order = np.flatnonzero(~crowd)[np.argsort(bucket[own][~crowd], kind="stable")]
                places = bucket[own][order]
                cuts = np.flatnonzero(np.r_[True, places[1:] != places[:-1], True]) if len(order) else []
                for p, q in zip(cuts[:-1], cuts[1:]):
                    some = order[p:q]
                    spread = np.repeat(begin[some] - np.cumsum(size[some]) + size[some], size[some]) + np.arange(size[some].sum())
                    payload = len(some).to_bytes(4, "little") + context[some].tobytes() + texts.data[spread].tobytes()
                    rows.append((int(places[p]), CONTEXTS, zstandard.compress(payload, level=1)))
                if crowd.any():
                    passages = _passages(texts.data, begin[crowd], context[crowd], length)
                    order, shared = sorted_prints(passages)
                    passages, more = passages[order], _settled(shared, 3)
                    extra = passages[more & (passages["open"] > 0)]
                    spans = _spans(extra["row"], extra["start"], extra["start"] + np.uint32(length))
                    rows += _sent(SPANS, spans["row"] % count, spans)
                    passages = passages[~more]
                    rows += _sent(PASSAGES, passages["print"][:, 2] % np.uint64(count), passages)
            if rows:
                yield _batch(rows)

    return run


def _starts(begin: np.ndarray, context: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every passage of the given runs, whose texts stand at `begin`: its position in the data, its
    run, and its place in that run."""
    count = context["count"].astype(np.int64)
    run = np.repeat(np.arange(len(context), dtype=np.int32), count)
    step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return begin[run] + step, run, step


def _passages(data: np.ndarray, begin: np.ndarray, context: np.ndarray, length: int) -> np.ndarray:
    at, run, step = _starts(begin, context)
    found, text = np.empty(len(at), PASSAGE), eight_bytes(data)
    found["print"] = np.stack([text[at], text[at + length - 8], span_hashes(data, at, at + length)], axis=1)
    found["row"], found["open"], found["start"] = context["row"][run], context["open"][run], context["start"][run] + step
    return found


def sorted_prints(passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return multikey_order(len(passages), 3, lambda k, at: passages["print"][at, k])


def _with_equal(same: np.ndarray) -> np.ndarray:
    """In sorted order: whether a record equals the one before or the one after."""
    return same | np.r_[same[1:], False][: len(same)]


def _sort_passages(length: int):
    def found(row: np.ndarray, start: np.ndarray) -> pa.RecordBatch:
        return _places(_spans(row, start, start + np.uint32(length)))

    def _places(spans: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(spans[name].astype(np.int64)) for name in ("row", "start", "end")], names=["row", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        received = _received(batches)
        for _, spans in _opened(received[SPANS], SPAN):
            yield _places(spans)
        for _, passages in _opened(received[PASSAGES], PASSAGE):
            order, shared = sorted_prints(passages)
            hit = passages[order[_with_equal(shared == 3) & (passages["open"][order] > 0)]]
            yield found(hit["row"], hit["start"])
        contexts = received[CONTEXTS]
        for bucket in [*contexts]:
            heads, texts = [], []
            for payload in map(zstandard.decompress, contexts.pop(bucket)):
                end = 4 + int.from_bytes(payload[:4], "little") * CONTEXT.itemsize
                heads.append(payload[4:end])
                texts.append(payload[end:])
            context, data = np.frombuffer(b"".join(heads), CONTEXT), np.frombuffer(b"".join(texts), np.uint8)
            size = context["count"].astype(np.int64) + length - 1
            at, run_of, step = _starts(np.cumsum(size) - size, context)
            order, same = sorted_suffixes(data, at, length)
            hit = order[_with_equal(same)]
            hit = hit[context["open"][run_of[hit]] > 0]
            yield found(context["row"][run_of[hit]], (context["start"][run_of[hit]] + step[hit]).astype(np.uint32))

    return run


def _sampled_splitters(texts: DataFrame, length: int, buckets: int, share: float) -> np.ndarray:
    """Bucket bounds: quantiles of the anchors in a sample of texts. They affect balance only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = [np.zeros(0, f"S{ANCHOR}")]
        for batch in batches:
            for part in groups(batch.column(1)):
                found = runs(part, length, np.zeros(len(batch), np.int64))["text"]
                keys.append(_anchor_texts(found[:: 1 + len(found) // 500]))
        keys = np.sort(np.concatenate(keys))
        yield pa.RecordBatch.from_pydict({"key": pa.array(keys[:: 1 + len(keys) // 100].tolist(), pa.binary())})

    sample = [bytes(row.key) for row in texts.sample(share, seed=7).mapInArrow(releasing(run), "key binary").collect()]
    # A small table may have no sample; the letters then part its texts.
    keys = np.sort(np.array(sample + [bytes([letter]) for letter in b"abcdefghijklmnopqrstuvwxyz"], f"S{ANCHOR}"))
    return np.unique(keys[np.linspace(0, len(keys) - 1, buckets + 1).astype(int)[1:-1]])


def repeated_spans(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", length: int = 200, crowded: int = CROWDED, sample: float = 0.01
) -> DataFrame:
    """The texts with the byte ranges that are covered by passages occurring more than once.

    A passage is any string of `length` bytes within one text; it is repeated if it also starts
    at another place of this or another text. Returns all columns of every input row and `spans`,
    an array of (`start`, `end`) byte offsets, sorted and disjoint.

    A NULL text counts as empty and has no spans. Rows may repeat, and keys may be NULL or shared.
    A column that is already called `spans` is replaced.
    """
    if not ANCHOR + 1 <= length <= 1000:
        raise ValueError(f"length must be from {ANCHOR + 1} to 1000 bytes")
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    others = [name for name in docs.columns if name not in (text, "spans")]
    texts = docs.select(F.xxhash64(F.col(key), F.col(text)).alias("row"), F.col(text).alias("text"), F.struct(*others).alias("rest"))
    splitters = _sampled_splitters(texts.select("row", "text"), length, 4 * parts, sample)
    packed = "bucket int, kind int, payload binary"

    marks = (
        texts.select("row", "text")
        .mapInArrow(releasing(_send_runs(length, splitters)), packed)
        .repartition(parts, "bucket")
        .mapInArrow(releasing(_sort_runs(length, crowded)), MARKS)
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", "end", "flag", "bucket")).alias("marks"))
    )
    spans = (
        texts.select("row", "text")
        .join(marks.hint("shuffle_hash"), "row")
        .mapInArrow(releasing(_send_passages(length, 4 * parts)), packed)
        .repartition(parts, "bucket")
        .mapInArrow(releasing(_sort_passages(length)), "row long, start long, end long")
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )
    joined = texts.join(spans.hint("shuffle_hash"), "row", "left").select("rest", "text", "spans")
    pairs = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    merged = joined.mapInArrow(releasing(_merge_spans(joined.columns)), T.StructType([*joined.schema.fields[:2], T.StructField("spans", pairs)]))
    order = [F.col("text").alias(name) if name == text else F.col("rest").getField(name).alias(name) for name in docs.columns if name != "spans"]
    return merged.select(*order, "spans")


def _merge_spans(names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column(2).fill_null([]) if batch.column(2).null_count else batch.column(2)
            owner = np.repeat(np.arange(len(batch)), np.diff(spans.offsets.to_numpy()))
            fields = spans.flatten()
            merged = _spans(owner, fields.field(0).to_numpy(zero_copy_only=False), fields.field(1).to_numpy(zero_copy_only=False))
            offsets = pa.array(np.searchsorted(merged["row"], np.arange(len(batch) + 1)), pa.int32())
            pairs = pa.StructArray.from_arrays([pa.array(merged[k].astype(np.int64)) for k in ("start", "end")], names=["start", "end"])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.ListArray.from_arrays(offsets, pairs)], names=names)

    return run


def remaining_bytes(texts: Texts, owner: np.ndarray, start: np.ndarray, end: np.ndarray, *, whole_letters: bool) -> tuple[np.ndarray, np.ndarray]:
    """The bytes outside the spans and their offsets; with `whole_letters`, a character that a
    span touches goes as a whole, so that the rest stays valid UTF-8."""
    steps = np.zeros(len(texts.data) + 1, np.int32)
    np.add.at(steps, texts.offsets[owner] + start, 1)
    np.add.at(steps, texts.offsets[owner] + end, -1)
    gone = np.cumsum(steps[:-1]) > 0
    if whole_letters and len(gone):
        letter = np.cumsum((texts.data & 0xC0) != 0x80)
        gone = np.bincount(letter, gone)[letter] > 0
    return texts.data[~gone], np.concatenate([[0], np.cumsum(~gone)])[texts.offsets]


def cut_repeats(docs: DataFrame, *, key: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """Each text without its repeated passages: the key, `n_bytes`, `n_removed`, `n_spans` and
    `kept`, the remaining bytes (which may begin or end within a character)."""
    schema = T.StructType([
        T.StructField(key, docs.schema[key].dataType),
        T.StructField("n_bytes", T.LongType()),
        T.StructField("n_removed", T.LongType()),
        T.StructField("n_spans", T.LongType()),
        T.StructField("kept", T.BinaryType()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts, spans in _with_spans(batches, 1, 2):
            data, offsets = remaining_bytes(texts, *spans, whole_letters=False)
            size, kept = np.diff(texts.offsets), np.diff(offsets)
            column = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
            count = np.bincount(spans[0], minlength=len(texts))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(size), pa.array(size - kept), pa.array(count), column], names=schema.names)

    return repeated_spans(docs.select(key, text), key=key, text=text, length=length).select(key, text, "spans").mapInArrow(releasing(run), schema)


def without_repeats(docs: DataFrame, *, key: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """All rows and columns of the input, with repeated passages cut out of the texts.

    A character that a passage touches goes as a whole. A text that consists of repeated passages
    becomes empty; a NULL text becomes empty too.
    """
    marked = repeated_spans(docs, key=key, text=text, length=length)
    schema = T.StructType([T.StructField(f.name, T.StringType()) if f.name == text else f for f in marked.schema.fields[:-1]])
    place = schema.names.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts, spans in _with_spans(batches, place, len(schema)):
            data, offsets = remaining_bytes(texts, *spans, whole_letters=True)
            columns = part.columns[:-1]
            columns[place] = pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return marked.mapInArrow(releasing(run), schema)


def _with_spans(batches: Iterator[pa.RecordBatch], text: int, spans: int) -> Iterator[tuple]:
    """Groups of rows, their texts, and their spans as (text, start, end)."""
    for batch in batches:
        for texts in groups(batch.column(text)):
            part = batch.slice(texts.first, len(texts))
            lists = pa.concat_arrays([part.column(spans)])
            pairs = lists.flatten()
            owner = np.repeat(np.arange(len(texts)), lists.value_lengths().to_numpy(zero_copy_only=False))
            yield part, texts, (owner, pairs.field(0).to_numpy(zero_copy_only=False), pairs.field(1).to_numpy(zero_copy_only=False))
