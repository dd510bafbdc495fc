"""Hashed words of Arrow text columns, the first step of the text operators.

Words are found and hashed for a whole batch at once with array operations on
the UTF-8 bytes, so no Python code runs per word.  The separator classes used
here hold ASCII characters only, which in UTF-8 never occur inside another
character; splitting bytes therefore equals splitting characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidemark.llm.tokens import release_encoders

WHITE_SPACE = bytes([*range(0x09, 0x0E), 0x20])
NOT_ALPHANUMERIC = bytes(b for b in range(0x80) if not chr(b).isalnum())

_rng = np.random.default_rng(20240601)
_BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z count as a-z
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


class Words(NamedTuple):
    """Hashes of consecutive words, with the bytes at which each one starts."""

    hashes: np.ndarray
    starts: np.ndarray
    text_words: np.ndarray  #: words before each text; one entry more than texts
    data: np.ndarray
    text_bytes: np.ndarray  #: bytes before each text; one entry more than texts


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int, base: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.ones(n, dtype=np.uint64)
    done = 1
    while done < n:
        take = min(done, n - done)
        out[done:done + take] = out[:take] * np.uint64(pow(base, done, 2**64))
        done += take
    return out


_power_tables: dict[str, np.ndarray] = {}


def _power_table(n: int, base: int) -> np.ndarray:
    table = _power_tables.get(base)
    if table is None or len(table) < n:
        table = _powers(max(n, 1 << 20), base)
        if n <= 1 << 23:
            _power_tables[base] = table
    return table[:n]


def text_slices(batch: pa.RecordBatch, column: str = "text", max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of each part hold about ``max_bytes``; a longer text stands alone.

    A Python worker that has encoded texts before keeps hundreds of megabytes of known
    token ids, which these operators do not need; they are freed first.
    """
    release_encoders()
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def hash_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Words of each text (null: none), compared without regard to the case of A-Z."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    text_bytes = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    first, last = (int(text_bytes[0]), int(text_bytes[-1])) if len(texts) else (0, 0)
    raw = np.frombuffer(data, dtype=np.uint8)[first:last] if last > first else np.zeros(0, np.uint8)
    text_bytes = text_bytes - first
    in_word = np.ones(256, dtype=bool)
    in_word[list(separators)] = False
    inside = in_word[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = text_bytes[:-1]
    edges = edges[edges < len(raw)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    if len(starts):
        values = _BYTE_VALUES.copy()
        values[list(separators)] = 0
        sums = np.add.reduceat(values[raw] * _power_table(len(raw), _BASE), starts)
        hashes = mix(sums * _power_table(len(raw), _BASE_INVERSE)[starts])
    else:
        hashes = np.zeros(0, dtype=np.uint64)
    return Words(hashes, starts, np.searchsorted(starts, text_bytes), raw, text_bytes)


def shingle_sets(hashes: np.ndarray, sequences: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``width`` words for each word sequence.

    ``sequences`` gives the words before each sequence, with one entry more than
    sequences.  A sequence with fewer words is one shingle as a whole, one
    without words has none.  Returns 52-bit shingle hashes, ascending within a
    sequence, and the shingles before each sequence.
    """
    counts = np.diff(sequences)
    whole = hashes.copy()
    for k in range(1, width):
        whole[:-k] = mix(whole[:-k] * np.uint64(_BASE) + hashes[k:]) if k < len(hashes) else whole[:-k]
    sets, sizes = [], []
    for low in range(0, len(counts), 4096):
        n = counts[low:low + 4096]
        first, last = sequences[low], sequences[min(low + 4096, len(counts))]
        owner = np.repeat(np.arange(len(n), dtype=np.uint64), n)
        left = np.repeat(sequences[low + 1:low + 1 + len(n)], n) - np.arange(first, last)
        full = left >= width
        part, who = whole[first:last][full], owner[full]
        short = np.flatnonzero((n > 0) & (n < width))
        if len(short):
            extra = np.array([_whole(hashes[sequences[low + i]:sequences[low + i + 1]]) for i in short], dtype=np.uint64)
            part, who = np.concatenate([part, extra]), np.concatenate([who, short.astype(np.uint64)])
        keys = np.sort((who << np.uint64(52)) | (part >> np.uint64(12)))
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
        sets.append(keys & np.uint64(2**52 - 1))
        sizes.append(np.bincount((keys >> np.uint64(52)).astype(np.int64), minlength=len(n)))
    joined = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    sizes = np.concatenate(sizes) if sizes else np.zeros(0, np.int64)
    return joined, np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def _whole(words: np.ndarray) -> int:
    value = len(words)
    for word in words.tolist():
        value = (value * _BASE + word) % 2**64
        value = ((value ^ (value >> 29)) * 0xBF58476D1CE4E5B9) % 2**64
    return value


def set_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive offsets, modulo 2**64; 0 where there are none."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def list_array(values: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.int64()) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.astype(kind.to_pandas_dtype())))
