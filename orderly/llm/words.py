"""Words of whole texts as arrays: helpers for functions that run on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled at once inside a task. A longer single text is a slice of its own.
SLICE_BYTES = 2 << 20

_MIX = np.uint64(0x9E3779B97F4A7C15)


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold at most ``max_bytes`` together, so that a task's memory
    depends on the longest text and not on the batch. Memory that they no longer use is
    given back after the last."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield start, stop
        start = stop
    release_memory()


def release_memory() -> None:
    """Give freed memory back to the machine. A Python worker lives on between tasks, and the
    allocators of Arrow and of the C library would keep it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


# What this Python worker keeps from task to task.
_kept: dict[Hashable, Any] = {}


def kept_in_worker(key: Hashable, build: Callable[[], Any]) -> Any:
    """What ``build`` made when this Python worker first asked for ``key``. A worker keeps one
    such thing at a time, so what earlier steps of a job needed takes no memory in later ones."""
    if key not in _kept:
        _kept.clear()
        _kept[key] = build()
    return _kept[key]


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Words between ASCII white space: ``offsets`` (one more than rows) into ``words``.

    A null text has no words.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = lists.flatten()
    offsets = lists.offsets.to_numpy().astype(np.int64)
    offsets = offsets - offsets[0]
    filled = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    if not filled.all():  # white space at either end of a text gives empty pieces
        offsets = np.concatenate([[0], np.cumsum(filled)])[offsets]
        words = words.filter(pa.array(filled))
    return offsets, words


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, equal in every process."""
    coded = words.dictionary_encode()
    hashes = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    return hashes[coded.indices.to_numpy()] if len(words) else np.empty(0, np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection, so unequal values stay unequal)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive words, by its first word's position."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = mix(out + _MIX) + hashes[k:k + n]
    return mix(out)


def ragged_take(values: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the runs ``values[offsets[r]:offsets[r + 1]]`` of ``rows``; also returns the
    offsets of the runs in the result."""
    lengths = (offsets[1:] - offsets[:-1])[rows]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    index = np.arange(ends[-1]) + np.repeat(offsets[:-1][rows] - ends[:-1], lengths)
    return values[index], ends
