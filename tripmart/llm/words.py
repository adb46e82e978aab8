"""Texts as arrays of word codes, for operators that work once per distinct word.

Texts are cut at ASCII white space by Arrow; each distinct word of a batch is
handled once and its result spread over all its occurrences.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8_000_000

#: Bytes hashed at a time, so that the arrays stay in the processor's cache.
BLOCK = 1 << 16
BASE = 0x9E3779B97F4A7C15
#: A random number for each byte; A-Z have those of a-z.
LETTERS = np.random.default_rng(5).integers(1, 2**64, 256, dtype=np.uint64)
LETTERS[65:91] = LETTERS[97:123]
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``limit`` bytes of text; a longer text stays whole."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    group = np.cumsum(sizes) // limit
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]]) if len(sizes) else []
    for start, end in zip(starts, [*starts[1:], len(sizes)]):
        yield batch.slice(start, end - start)
    release_memory()


def release_memory() -> None:
    """Give memory back to the machine; workers live on between tasks and would keep what their largest texts took."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def coded_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Row offsets, the code of each word, and the distinct words; null texts hold no word."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    flat = lists.flatten()
    filled = pc.not_equal(flat, "")
    kept = np.r_[0, np.cumsum(filled.to_numpy(zero_copy_only=False))]
    offsets = kept[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
    words = flat.filter(filled).dictionary_encode()
    return offsets, words.indices.to_numpy(zero_copy_only=False), words.dictionary


def joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of bytes, and each text's offset; null counts as empty."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    return np.frombuffer(b"".join(t.as_buffer() for t in texts if t.is_valid), np.uint8), np.r_[0, np.cumsum(sizes)]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row offsets and a hash of each word with A-Z lower-cased; null texts hold no word.

    Words are runs of bytes other than ASCII white space.  The hash is a polynomial over
    the word's bytes, taken from sums that run over many words at once.
    """
    text, bounds = joined_bytes(texts)
    inside = ~SPACES[text]
    cut = np.zeros(len(text) + 1, bool)
    cut[bounds] = True
    starts = np.flatnonzero(inside & (cut[:-1] | ~np.r_[False, inside[:-1]]))
    ends = np.flatnonzero(inside & (cut[1:] | ~np.r_[inside[1:], False])) + 1
    hashes = np.empty(len(starts), np.uint64)
    first, powers, inverses = 0, powers_of(BASE, BLOCK), powers_of(pow(BASE, -1, 2**64), BLOCK)
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + BLOCK, "right")))
        begin, end = starts[first], ends[last - 1]
        if end - begin > len(powers):  # one word longer than a block starts at power 0
            powers = powers_of(BASE, int(end - begin))
        sums = np.r_[np.uint64(0), np.cumsum(LETTERS[text[begin:end]] * powers[:end - begin])]
        own = starts[first:last] - begin
        hashes[first:last] = (sums[ends[first:last] - begin] - sums[own]) * inverses[own]
        first = last
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return np.searchsorted(starts, bounds), hashes ^ hashes >> np.uint64(32)


def powers_of(base: int, count: int) -> np.ndarray:
    """1, base, base squared and so on, modulo 2 to the 64th."""
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(count - 1, base, np.uint64)])


def spread(lengths: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Indices of consecutive runs: for each run ``start, start + 1, ...``, all runs joined."""
    total = int(lengths.sum())
    first = np.cumsum(lengths) - lengths
    return np.arange(total) - np.repeat(first - starts, lengths)


def joined(parts: pa.Array, offsets: np.ndarray, separator: str = "") -> pa.Array:
    """The texts between each pair of neighbouring offsets as one text."""
    lists = pa.LargeListArray.from_arrays(pa.array(offsets.astype(np.int64)), parts)
    return pc.binary_join(lists, pa.scalar(separator.encode() if pa.types.is_large_binary(parts.type) else separator, parts.type))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the values between each pair of neighbouring offsets, along the first axis."""
    sums = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def word_grams(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Letter n-grams of lower-cased words as integers, and each word's offset among them.

    Each letter and the end of the word gives one n-gram that ends with it; the
    word's start is padded.  Other characters count as word ends.  A character
    takes twelve bits, the last one the lowest; characters beyond the first 4,096 share codes.
    """
    joined = " ".join(["", *(w.lower() for w in words.to_pylist()), ""])
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    distinct, place = np.unique(points, return_inverse=True)
    codes = np.array([(c if c < 4096 else 2048 + c % 2048) if chr(c).isalpha() else 0 for c in distinct.tolist()], np.uint64)[place]
    ends = np.flatnonzero(points == 32)
    within = np.arange(len(points)) - np.repeat(np.r_[ends, len(points)][:-1], np.diff(np.r_[ends, len(points)]))
    grams = codes.copy()
    for back in range(1, order):
        grams[back:] |= np.where(within[back:] > back, codes[:-back], 0).astype(np.uint64) << np.uint64(12 * back)
    grams = grams[1:]
    return grams, ends
