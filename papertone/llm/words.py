"""Vectorized 64-bit word hashing for batches of texts. Words are delimited by ASCII whitespace."""

from dataclasses import dataclass

import numpy as np

from papertone.llm.arrays import Ragged, mix64, lengths_to_offsets, concat_ranges

# 2^64 divided by the golden ratio: an odd multiplier that spreads small numbers over all bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Bit masks that select the lowest 0 to 8 bytes of an integer.
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (space, or tab through carriage return)."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each offset as a little-endian integer, zero-padded past the end of the data."""
    return np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the full contents of each span in 8-byte blocks."""
    windows = sliding_uint64(data)
    lengths = ends - starts
    hashes = (
        mix64(windows[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * HASH_MULTIPLIER
    )
    if len(long_spans := np.flatnonzero(lengths > 8)):
        n_extra = (lengths[long_spans] - 1) // 8
        offsets = 8 * concat_ranges(np.ones_like(long_spans), n_extra)
        remaining = np.repeat(lengths[long_spans], n_extra) - offsets
        blocks = (
            windows[np.repeat(starts[long_spans], n_extra) + offsets]
            & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(mix64(blocks) + offsets.view(np.uint64)),
            lengths_to_offsets(n_extra)[:-1],
        )
    return mix64(hashes)


@dataclass(frozen=True)
class Spans:
    """Byte spans in a slice of texts: start offsets, end offsets, and hashes grouped by text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: Ragged


def find_runs(texts: Ragged, mask: np.ndarray) -> Spans:
    """Find the maximal runs of bytes within each text where `mask` is true."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[texts.offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
    return Spans(
        starts,
        ends,
        Ragged(
            hash_spans(texts.values, starts, ends),
            np.searchsorted(starts, texts.offsets),
        ),
    )


def find_words(texts: Ragged) -> Spans:
    """Find the word spans in each text."""
    return find_runs(texts, is_word_byte(texts.values))


def ascii_lower(texts: Ragged) -> Ragged:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_upper = (texts.values >= ord("A")) & (texts.values <= ord("Z"))
    return Ragged(
        texts.values | (is_upper.view(np.uint8) * np.uint8(0x20)), texts.offsets
    )


def hash_ngrams(items: Ragged, width: int) -> Ragged:
    """Hash every n-gram of `width` items in each row. Shorter rows produce no hashes."""
    n_starts = max(len(items.values) - width + 1, 0)
    rolling_hashes = np.zeros(n_starts, np.uint64)
    for offset in range(width):
        rolling_hashes *= HASH_MULTIPLIER
        rolling_hashes += items.values[offset : offset + n_starts]
    counts = np.maximum(items.lengths - width + 1, 0)
    return Ragged(
        mix64(rolling_hashes[concat_ranges(items.offsets[:-1], counts)]),
        lengths_to_offsets(counts),
    )


def find_duplicate_pairs(items: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs linking duplicate hashes within each row. `n` equal items form a chain of `n - 1` pairs."""
    keys = items.values + items.owners.view(np.uint64) * HASH_MULTIPLIER
    order = np.argsort(keys)
    sorted_keys = keys[order]
    duplicate_indices = np.flatnonzero(sorted_keys[1:] == sorted_keys[:-1])
    return order[duplicate_indices], order[duplicate_indices + 1]


def repeated_ngram_mask(words: Ragged, width: int) -> np.ndarray:
    """Return a mask of the words covered by a `width`-word n-gram that occurs more than once in the same text."""
    ngrams = hash_ngrams(words, width)
    repeat_starts = concat_ranges(words.offsets[:-1], ngrams.lengths)[
        np.concatenate(find_duplicate_pairs(ngrams))
    ]
    mask = np.zeros(len(words.values), bool)
    for offset in range(width):
        mask[repeat_starts + offset] = True
    return mask


def shingle_sets(texts: Ragged, width: int) -> Ragged:
    """Return the sorted, distinct hashes of each text's `width`-word shingles, ignoring ASCII case.

    A text with fewer than `width` words produces a single shingle of all its words. A text with no words produces none.
    """
    words = find_words(ascii_lower(texts)).hashes
    pad_lengths = np.where(words.lengths > 0, np.maximum(width - words.lengths, 0), 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_lengths), 0)
    shingles = hash_ngrams(
        Ragged(padded, lengths_to_offsets(words.lengths + pad_lengths)), width
    )
    for row in range(len(shingles)):
        shingles[row].sort()
    is_first_occurrence = np.ones(len(shingles.values) + 1, bool)
    is_first_occurrence[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first_occurrence[shingles.offsets] = True
    return shingles.where(is_first_occurrence[:-1])
