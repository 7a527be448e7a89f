"""A priority queue of numbers sent to later rows of an ordered pass, which spills to disk."""

from __future__ import annotations

import os
import tempfile

import numpy as np

#: Values that are added up for each receiver.
FIELDS = ("children", "members", "leaves", "saved")
MESSAGE = np.dtype([("key", "S24"), ("values", "<i8", (len(FIELDS),))])


def combined(messages: np.ndarray) -> np.ndarray:
    """Sorted by key, with the values of equal keys added up."""
    if not len(messages):
        return messages
    messages = messages[np.argsort(messages["key"], kind="stable")]
    first = np.flatnonzero(np.r_[True, messages["key"][1:] != messages["key"][:-1]])
    found = messages[first]
    found["values"] = np.add.reduceat(messages["values"], first, axis=0)
    return found


class _Run:
    """Sorted messages on disk, of which one block is in memory."""

    def __init__(self, messages: np.ndarray, block: int):
        # The folders that Spark gives its workers for spilled data. The file has no name and goes with the task.
        folder = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
        self.file, self.block = tempfile.TemporaryFile(dir=folder), block
        messages.tofile(self.file)
        self.file.seek(0)
        self.held = np.fromfile(self.file, MESSAGE, block)

    def upto(self, key: bytes) -> list[np.ndarray]:
        parts = []
        while len(self.held):
            count = int(np.searchsorted(self.held["key"], key, side="right"))
            parts.append(self.held[:count])
            self.held = self.held[count:]
            if len(self.held):
                break
            self.held = np.fromfile(self.file, MESSAGE, self.block)
        return parts


class MessageQueue:
    """Messages leave in order of their keys. At most about `limit` of them are held in memory."""

    def __init__(self, limit: int = 1_000_000, block: int = 20_000):
        self.limit, self.block = limit, block
        self.runs: list[_Run] = []
        self.recent: list[np.ndarray] = []

    def push(self, messages: np.ndarray) -> None:
        self.recent.append(combined(messages))
        if len(self.recent) > 16 or sum(map(len, self.recent)) > self.limit:
            self.recent = [combined(np.concatenate(self.recent))]
            if len(self.recent[0]) > self.limit:
                self.runs.append(_Run(self.recent.pop(), self.block))

    def pop(self, key: bytes | None = None) -> np.ndarray:
        """All messages up to the key, or all; one for each receiver."""
        key = b"\xff" * 24 if key is None else key
        parts = [np.zeros(0, MESSAGE)]
        for run in self.runs:
            parts += run.upto(key)
        self.runs = [run for run in self.runs if len(run.held)]
        for i, messages in enumerate(self.recent):
            count = int(np.searchsorted(messages["key"], key, side="right"))
            parts.append(messages[:count])
            self.recent[i] = messages[count:]
        self.recent = [messages for messages in self.recent if len(messages)]
        return combined(np.concatenate(parts))
