"""Words and word windows of whole texts, cut and hashed with numpy inside Spark tasks.

A batch of texts becomes one flat array with a value per word, so that windows
of every text in the batch are hashed together.  Long batches are cut into
chunks by size, which bounds a task's memory however long the texts are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Bytes of text handled at a time; a single longer text is a chunk of its own.
CHUNK_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones((2, 1), np.uint64)


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of an Arrow text array that hold about ``limit`` bytes each."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for start, end in zip(edges, edges[1:], strict=False):
        if end > start:
            yield texts.slice(start, end - start)


def split_words(texts: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """All words of the texts in order, and where each text's words start (one more entry than texts).

    Words are runs of bytes other than space, tab, line feed, vertical tab,
    form feed and carriage return.  A null text has no words.
    """
    words: list[bytes] = []
    starts = [0]
    for text in texts.cast(pa.binary()).to_pylist():
        if text:
            words += text.split()
        starts.append(len(words))
    return words, np.array(starts, np.int64)


def hash_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash per word, equal on every machine."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def window_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` consecutive values, in order.

    Differences of a running polynomial sum, so the cost does not depend on
    the length.  Runs across the end of a text are hashed too; see
    ``inside_one_text``.
    """
    global _powers
    count = len(values) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    if _powers.shape[1] < len(values):
        size = 1 << int(len(values)).bit_length()
        _powers = np.ones((2, size), np.uint64)
        _powers[0, 1:] = _BASE
        _powers[1, 1:] = _INVERSE
        np.multiply.accumulate(_powers, axis=1, out=_powers)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers[0, : len(values)], out=sums[1:])
    return mix((sums[length:] - sums[:count]) * _powers[1, :count])


def inside_one_text(starts: np.ndarray, length: int) -> np.ndarray:
    """For each run of ``length`` words of the flat array, whether it lies in one text."""
    count = int(starts[-1]) - length + 1
    if count <= 0:
        return np.zeros(0, bool)
    text_of = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    return text_of[:count] == text_of[length - 1 :]


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in one of the ranges ``[start, end)``."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(steps[:size]) > 0


def list_array(values: pa.Array, counts: np.ndarray) -> pa.ListArray:
    """A list column whose rows take ``counts`` consecutive values each."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), values)
