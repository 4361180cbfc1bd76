"""Vectorised whitespace tokenization into byte offsets, with word hashes and rolling hashes over word windows."""

import numpy as np
import pyarrow as pa

from touchline.llm.batches import sizes_to_offsets, flatten_bytes

# Matches a word delimited by ASCII whitespace. The syntax is portable across Java, RE2 and Python.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Odd multipliers with well-distributed bits: the golden ratio and the two SplitMix64 finaliser constants.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
MIX_MULTIPLIER_1 = 0xBF58476D1CE4E5B9
MIX_MULTIPLIER_2 = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every output bit depends on all input bits."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, MIX_MULTIPLIER_1), (27, MIX_MULTIPLIER_2)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def rolling_hashes(
    symbols: np.ndarray, width: int, base: int = GOLDEN_RATIO_64
) -> np.ndarray:
    """Compute the Rabin-Karp hash, modulo 2**64, of every window of ``width`` symbols. The base must be odd.

    Symbol i is weighted by base**-i, so each window's hash is a rescaled difference of two prefix sums.
    """
    if len(symbols) < width:
        return np.empty(0, np.uint64)
    powers = np.cumprod(np.full(len(symbols), base, np.uint64))
    inverse_powers = np.cumprod(np.full(len(symbols), pow(base, -1, 2**64), np.uint64))
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * inverse_powers, out=prefix_sums[1:])
    return (prefix_sums[width:] - prefix_sums[:-width]) * powers[width - 1 :]


class Words:
    """The words in a batch of texts, indexed consecutively across the batch. A null text has no words.

    Word i is ``data[starts[i]:ends[i]]`` and belongs to text ``owners[i]``. Text t has ``counts[t]`` words and
    starts at word index ``bounds[t]`` and byte offset ``byte_bounds[t]``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.byte_bounds = flatten_bytes(texts)
        is_word_byte = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(is_word_byte) + 1, dtype=bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.byte_bounds] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word: the sum of its mixed eight-byte chunks, each salted by its position."""
        if not len(self.starts):
            return np.empty(0, np.uint64)
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        chunk_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        n_chunks = (self.ends - self.starts + 7) >> 3
        chunk_offsets = sizes_to_offsets(n_chunks)
        positions = np.repeat(
            self.starts - 8 * chunk_offsets[:-1], n_chunks
        ) + np.arange(0, 8 * chunk_offsets[-1], 8)
        remaining_bytes = (np.repeat(self.ends, n_chunks) - positions).view(np.uint64)
        chunks = chunk_view[positions] << (64 - 8 * np.minimum(remaining_bytes, 8))
        return np.add.reduceat(
            mix64(chunks + remaining_bytes * np.uint64(GOLDEN_RATIO_64)),
            chunk_offsets[:-1],
        )

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within a single text."""
        end_rows = self.owners[width - 1 :]
        return np.flatnonzero(self.owners[: len(end_rows)] == end_rows)

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the words that fall in any of the given half-open ranges of word indices."""
        size = len(self.starts) + 1
        return (
            np.cumsum(
                np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
            )[:-1]
            > 0
        )
