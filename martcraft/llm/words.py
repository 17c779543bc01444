"""Words of whole batches of texts as hash arrays, computed in Arrow and numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_CHARS = 4_000_000


def _word_table() -> bytes:
    """Byte map: A-Z to lower case; digits, letters and non-ASCII bytes stay; the rest become spaces."""
    keep = bytearray(b" " * 128 + bytes(range(128, 256)))
    for c in b"0123456789abcdefghijklmnopqrstuvwxyz":
        keep[c] = c
    for c in b"ABCDEFGHIJKLMNOPQRSTUVWXYZ":
        keep[c] = c + 32
    return bytes(keep)


WORD_BYTES = _word_table()


def split_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters, in UTF-8."""
    return text.encode("utf-8", "replace").translate(WORD_BYTES).split() if text else []


def slices(batch: pa.RecordBatch, column: str, most_chars: int = SLICE_CHARS) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part has about ``most_chars`` bytes of text (one row at least)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes) // most_chars
    starts = np.flatnonzero(np.diff(part, prepend=-1)) if len(part) else np.array([], int)
    for a, b in zip(starts, [*starts[1:], len(part)]):
        yield batch.slice(int(a), int(b - a))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of the texts, and the offset of each text's first word.

    The offsets have one entry more than the texts; a null text has no words.
    Each distinct word of the batch is hashed once.
    """
    cleaned = pa.array([b"" if t is None else t.encode("utf-8", "replace").translate(WORD_BYTES)
                        for t in texts.to_pylist()], pa.large_binary()).cast(pa.large_string())
    lists = pc.ascii_split_whitespace(cleaned)
    flat = lists.flatten().dictionary_encode()
    codes = flat.indices.to_numpy(zero_copy_only=False)
    distinct = flat.dictionary.to_numpy(zero_copy_only=False).astype(object)
    hashes = pd.util.hash_array(distinct, categorize=False) if len(distinct) else np.empty(0, np.uint64)
    real = np.array([w != "" for w in distinct], bool)
    keep = real[codes] if len(codes) else np.empty(0, bool)
    counts = np.concatenate([[0], np.cumsum(keep)])
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
    return hashes[codes[keep]] if len(codes) else np.empty(0, np.uint64), counts[ends.astype(int)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words of each text, with offsets.

    A text of fewer words, but not none, has one shingle: all its words.
    """
    lengths = np.diff(offsets)
    n = np.where(lengths == 0, 0, np.maximum(lengths - size + 1, 1))
    out = np.concatenate([[0], np.cumsum(n)])
    start = np.repeat(offsets[:-1] - out[:-1], n) + np.arange(out[-1])
    stop = np.repeat(offsets[1:], n)
    total = np.zeros(out[-1], np.uint64)
    for k in range(size):
        at = start + k
        inside = at < stop
        word = np.where(inside, words[np.minimum(at, max(len(words) - 1, 0))], np.uint64(0)) if len(words) else total
        total = total * np.uint64(0x9E3779B97F4A7C15) + word + np.uint64(1)
    return mix(total), out
