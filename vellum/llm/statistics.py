"""Counts that describe the form of a text: words, lines, symbols and what repeats in it."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.llm.text import Texts, mix, span_hashes, words

WINDOW = 8
#: Columns of `form_features`.
FORM_FEATURES = 11


def _class(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_SYMBOLS = _class("#*$%&|<>")
_SPACES = _class(" \t\n\v\f\r")
_CAPITALS = _class("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGITS = _class("0123456789")
_MARKS = _class("!?")
_STOPS = _class(".,;:")


def _earlier(owner: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry: whether an equal one of the same text stands before it, and whether one
    stands anywhere else in the text."""
    key = mix(value + mix(owner.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    before, other = np.zeros(len(key), bool), np.zeros(len(key), bool)
    before[order[1:]] = same
    other[order[1:]] = same
    other[order[:-1]] |= same
    return before, other


def text_statistics(texts: Texts) -> dict[str, np.ndarray]:
    """Counts for every text.

    `n_words`; `word_chars` (code points in words); `n_symbols` (of # * $ % & | < >);
    `n_lines` (lines with a word) and `n_dup_lines` (those equal to an earlier one);
    `n_repeat_words` (words inside an eight-word window that occurs twice or more in the text);
    `n_capitals`, `n_digits`, `n_marks` (! and ?), `n_stops` (. , ; :), `n_distinct` words.
    """
    data, offsets = texts.data, texts.offsets
    found = words(texts)
    hashes = span_hashes(data, found.starts, found.ends)

    def tally(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

    breaks = np.zeros(len(data) + 1, bool)
    breaks[offsets] = True
    breaks[1:] |= data == 10
    starts = np.flatnonzero(breaks[:-1])
    ends = np.append(starts[1:], len(data)) if len(starts) else starts
    ends = ends - (data[ends - 1] == 10) if len(starts) else ends
    full = np.searchsorted(found.starts, ends) > np.searchsorted(found.starts, starts)
    starts, ends = starts[full], ends[full]
    line_owner = texts.owners(starts)
    again, _ = _earlier(line_owner, span_hashes(data, starts, ends))

    total = max(0, len(hashes) - WINDOW + 1)
    window = np.zeros(total, np.uint64)
    for k in range(WINDOW):
        window = window * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + total]
    inside = np.flatnonzero(found.owner[:total] == found.owner[WINDOW - 1 :]) if total else np.zeros(0, np.int64)
    _, repeated = _earlier(found.owner[inside], window[inside])
    steps = np.zeros(len(hashes) + 1, np.int64)
    steps[inside[repeated]] += 1
    steps[inside[repeated] + WINDOW] -= 1
    covered = np.cumsum(steps[:-1]) > 0
    seen, _ = _earlier(found.owner, hashes)
    count = len(texts)
    n_words = np.diff(found.bounds)
    return {
        "n_words": n_words,
        "word_chars": np.diff(offsets) - tally((data & 0xC0) == 0x80) - tally(_SPACES[data]),
        "n_symbols": tally(_SYMBOLS[data]),
        "n_dup_lines": np.bincount(line_owner[again], minlength=count),
        "n_repeat_words": np.bincount(found.owner[covered], minlength=count),
        "n_lines": np.bincount(line_owner, minlength=count),
        "n_capitals": tally(_CAPITALS[data]),
        "n_digits": tally(_DIGITS[data]),
        "n_marks": tally(_MARKS[data]),
        "n_stops": tally(_STOPS[data]),
        "n_distinct": n_words - np.bincount(found.owner[seen], minlength=count),
    }


def form_features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """A row of comparable numbers for each text: lengths on a log scale, the rest as shares."""
    of = {name: value.astype(np.float64) for name, value in counts.items()}
    n_words, chars, lines = np.maximum(of["n_words"], 1), np.maximum(of["word_chars"], 1), np.maximum(of["n_lines"], 1)
    return np.stack(
        [
            np.log1p(of["n_words"]),
            of["word_chars"] / n_words,
            of["n_symbols"] / chars,
            of["n_dup_lines"] / lines,
            of["n_repeat_words"] / n_words,
            of["n_capitals"] / chars,
            of["n_digits"] / chars,
            of["n_marks"] / n_words,
            of["n_stops"] / n_words,
            of["n_distinct"] / n_words,
            np.log1p(n_words / lines),
        ],
        axis=1,
    )


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, limit: int, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The texts of at most `limit` labelled rows with their `label` (0 or 1).

    Which rows are taken depends only on a hash of their key. Rows without a key, a label or a
    matching text are left out.
    """
    chosen = labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("key"), "key", "label").limit(limit)
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key").select("key", "text", "label")
