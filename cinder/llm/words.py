"""Words of whole text columns as 64-bit numbers, many texts at a time.

Python functions of this package run on Arrow batches.  A batch is cut into slices of
a few megabytes of text, so memory follows the longest single text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 8 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def byte_table(breaks: bytes, lower: bool) -> np.ndarray:
    """What each byte of a text becomes before it is cut at spaces."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[ord("A"): ord("Z") + 1] += 32
    table[list(breaks)] = ord(" ")
    return table


_SPACES = b"\t\n\v\f\r "
SPACED = byte_table(_SPACES, lower=False)
SPACED_LOWER = byte_table(_SPACES, lower=True)
# Letters, digits and everything beyond ASCII form words; other ASCII bytes separate them.
ALPHANUMERIC_LOWER = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()), lower=True)


@dataclass
class Words:
    """``starts[i]:starts[i + 1]`` are the words of text ``i``."""

    starts: np.ndarray
    codes: np.ndarray
    values: pa.Array

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word; each distinct word is hashed once."""
        distinct = np.fromiter(map(xxhash.xxh3_64_intdigest, self.values.cast(pa.binary()).to_pylist()),
                               np.uint64, len(self.values))
        return distinct[self.codes]

    def row_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in order, in pieces of about ``SLICE_BYTES``; a null is an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + SLICE_BYTES, "right")))
        yield texts.slice(first, last - first)
        first = last


def split(texts: pa.Array, table: np.ndarray) -> Words:
    """Cut large_string texts without nulls into words, after mapping their bytes."""
    n = len(texts)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + n + 1]
    mapped = table[np.frombuffer(data or b"", np.uint8)[bounds[0]: bounds[-1]]]
    clean = pa.LargeStringArray.from_buffers(n, pa.py_buffer(bounds - bounds[0]), pa.py_buffer(mapped))
    parts = pc.ascii_split_whitespace(clean)
    words = parts.flatten()
    full = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False))])
    coded = words.filter(full).dictionary_encode()
    return Words(before[ends], coded.indices.to_numpy(zero_copy_only=False), coded.dictionary)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive words, by combining runs of doubled length."""
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    run, width, factor = hashes, 1, _FACTOR
    done, covered = None, 0
    with np.errstate(over="ignore"):
        while True:
            if length & width:
                if done is None:
                    done = run
                else:
                    n = len(hashes) - covered - width + 1
                    done = done[:n] * factor + run[covered: covered + n]
                covered += width
            if covered == length:
                return mix(done + np.uint64(length))
            run = run[:-width] * factor + run[width:]
            factor, width = factor * factor, width * 2
