"""Token ids of many texts at once, for byte-level BPE tokenizer files.

A byte-level BPE encodes every stretch that begins with white space after a visible character
on its own. The encoder therefore cuts texts at such places, encodes each different stretch
once with the tokenizer's own model, remembers it, and assembles the ids with numpy. Files of
another kind are encoded text by text. Ids always equal `Tokenizer.encode` of the whole text.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import regex

from vellum.llm.text import Texts, span_hashes

#: Different stretches remembered per Python worker; beyond it the memory starts afresh.
REMEMBERED = 700_000

#: The split pattern of byte-level BPE tokenizers that leave it to the library's default.
_PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


def _after_odd_space(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character before each position is white space outside the usual six."""
    one = data[at - 1].astype(np.int64)
    two = np.where(at > 1, data[at - 2], 0).astype(np.int64) << 8 | one
    three = np.where(at > 2, data[at - 3], 0).astype(np.int64) << 16 | two
    odd = (one >= 0x1C) & (one <= 0x1F)
    odd |= (two == 0xC285) | (two == 0xC2A0)
    odd |= (three == 0xE19A80) | (three == 0xE2819F) | (three == 0xE38080)
    return odd | ((three >= 0xE28080) & (three <= 0xE2808A)) | np.isin(three, [0xE280A8, 0xE280A9, 0xE280AF])


class _Lists:
    """Many short lists of ids, stored end to end and read by their numbers."""

    def __init__(self):
        self.count = self.used = 0
        self.begins, self.sizes = np.zeros(1 << 14, np.int64), np.zeros(1 << 14, np.int64)
        self.ids = np.zeros(1 << 16, np.uint32)

    def append(self, sizes: np.ndarray, ids: np.ndarray) -> None:
        count, used = self.count + len(sizes), self.used + len(ids)
        while count > len(self.sizes):
            self.begins, self.sizes = np.tile(self.begins, 2), np.tile(self.sizes, 2)
        while used > len(self.ids):
            self.ids = np.tile(self.ids, 2)
        self.ids[self.used : used] = ids
        self.sizes[self.count : count] = sizes
        self.begins[self.count : count] = self.used + np.cumsum(sizes) - sizes
        self.count, self.used = count, used

    def read(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the numbered lists end to end, and the offset of each list."""
        sizes = self.sizes[numbers]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[np.repeat(self.begins[numbers] - offsets[:-1], sizes) + np.arange(offsets[-1])], offsets


class _Numbers:
    """Numbers of 64-bit keys in the order in which they were added, in sorted arrays."""

    def __init__(self):
        self.keys, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.numbers[at], -1)

    def add(self, keys: np.ndarray) -> np.ndarray:
        """Number sorted keys that are not known yet."""
        numbers = np.arange(len(self.keys), len(self.keys) + len(keys))
        at = np.searchsorted(self.keys, keys)
        self.keys, self.numbers = np.insert(self.keys, at, keys), np.insert(self.numbers, at, numbers)
        return numbers


class Encoder:
    """Encodes groups of texts; keeps what it has learnt for later groups of the same worker."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split = spec.get("pre_tokenizer") or {}
        self.by_stretch = (
            split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
            and spec.get("normalizer") is None
            and spec["model"].get("type") == "BPE"
            and not spec["model"].get("continuing_subword_prefix")
        )
        self.bare = Tokenizer(self.tokenizer.model)
        self.added = [t["content"].encode() for t in spec.get("added_tokens", [])]
        self.letters = _byte_letters()
        self.forget()

    def forget(self) -> None:
        """Free what was learnt. Tasks do this at their end, as workers outlive them."""
        self.stretches, self.pieces = _Numbers(), _Numbers()
        self.of_stretch, self.of_piece = _Lists(), _Lists()

    def _split(self, stretches: list[str]) -> tuple[list[str], np.ndarray]:
        """The pieces of all stretches, and the stretch of each piece.

        Stretches that begin with a space and end with a visible character keep their pieces
        when they stand side by side, so one search covers them all.
        """
        joint = [i for i, s in enumerate(stretches) if s[0] in " \n" and not s[-1].isspace()]
        pieces = _PIECES.findall("".join([stretches[i] for i in joint]))
        ends = np.cumsum(np.fromiter((len(stretches[i]) for i in joint), np.int64, len(joint)))
        reach = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        owner = [np.array(joint, np.int64)[np.searchsorted(ends, reach)]] if joint else []
        for i in sorted({*range(len(stretches))} - {*joint}):
            found = _PIECES.findall(stretches[i])
            pieces += found
            owner.append(np.full(len(found), i))
        owner = np.concatenate([np.zeros(0, np.int64), *owner])
        order = np.argsort(owner, kind="stable")
        return [pieces[i] for i in order.tolist()], owner[order]

    def _learn(self, keys: np.ndarray, stretches: list[str]) -> np.ndarray:
        pieces, owner = self._split(stretches)
        hashes = np.fromiter(map(hash, pieces), np.int64, len(pieces)).view(np.uint64)
        different, where, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        numbers = self.pieces.find(different)
        new = np.flatnonzero(numbers < 0)
        if len(new):
            letters = [pieces[i].encode().decode("latin-1").translate(self.letters) for i in where[new].tolist()]
            coded = self.bare.encode_batch([letters], is_pretokenized=True, add_special_tokens=False)[0]
            self.of_piece.append(np.bincount(coded.word_ids, minlength=len(new)), np.array(coded.ids, np.uint32))
            numbers[new] = self.pieces.add(different[new])
        ids, offsets = self.of_piece.read(numbers[inverse])
        self.of_stretch.append(np.diff(offsets[np.searchsorted(owner, np.arange(len(keys) + 1))]), ids)
        return self.stretches.add(keys)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end (unsigned 32-bit) and the offset of each text's first id."""
        raw = texts.data.tobytes()
        if not self.by_stretch or any(token in raw for token in self.added):
            each = [np.array(self.tokenizer.encode(texts.text(i).decode("utf-8", "replace"), add_special_tokens=False).ids, np.uint32) for i in range(len(texts))]
            return np.concatenate([np.zeros(0, np.uint32), *each]), np.cumsum([0, *map(len, each)])
        data = texts.data
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        space = _SPACE[data]
        cuts = np.flatnonzero(space[1:] & ~space[:-1]) + 1
        begins = np.zeros(len(data) + 1, bool)
        begins[cuts[~_after_odd_space(data, cuts)]] = True
        begins[texts.offsets] = True
        starts = np.flatnonzero(begins[:-1])
        ends = np.append(starts[1:], len(data))
        keys, where, inverse = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.stretches.keys) + len(keys) > REMEMBERED:
            self.forget()
        numbers = self.stretches.find(keys)
        new = np.flatnonzero(numbers < 0)
        if len(new):
            spans = zip(starts[where[new]].tolist(), ends[where[new]].tolist())
            numbers[new] = self._learn(keys[new], [raw[a:b].decode("utf-8", "replace") for a, b in spans])
        ids, offsets = self.of_stretch.read(numbers[inverse])
        return ids, offsets[np.searchsorted(starts, texts.offsets)]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file, loaded once."""
    return Encoder(path)
