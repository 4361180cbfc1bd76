"""Pre-tokenization: find the fragment boundaries at which text is split before BPE merges.

Boundaries are a boolean mask of length ``n_bytes + 1``, true at the start of each fragment and at the end of the data.
"""

import re
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from touchline.llm.batches import code_points, flatten_bytes, map_characters

LETTER, NUMBER, OTHER, SPACE = range(4)

# English contraction suffixes that tokenizers keep attached to the preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def unmergeable_byte_pairs(tokens: pa.BinaryArray) -> np.ndarray:
    """Return a mask of the byte pairs that occur in no token, indexed by each pair's little-endian value.

    Every merge produces a vocabulary token, so no merge can span such a pair, regardless of context.
    """
    data, offsets = flatten_bytes(tokens)
    token_boundaries = _boundary_mask(offsets, len(data))
    unmergeable = np.ones(2**16, dtype=bool)
    unmergeable[_pairs(data)[~token_boundaries[1:-1]]] = False
    return unmergeable


def find_forced_boundaries(data: np.ndarray, unmergeable: np.ndarray) -> np.ndarray:
    """Return a mask of the boundaries between adjacent bytes that cannot be merged."""
    boundaries = np.ones(len(data) + 1, dtype=bool)
    boundaries[1:-1] = unmergeable.take(_pairs(data))
    return boundaries


def classify_characters(data: np.ndarray) -> np.ndarray:
    """Label each byte of UTF-8 text with the class of the character it belongs to.

    Classes are inferred from the tokenizers library's pre-tokenizer, so both use the same Unicode version.
    """
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def classify(character: str) -> int:
        samples = {LETTER: "a", NUMBER: "1", OTHER: "!"}
        return next(
            (
                char_class
                for char_class, sample in samples.items()
                if len(pre_tokenize(sample + character)) == 1
            ),
            SPACE,
        )

    char_classes = np.array(
        [classify(chr(byte)) for byte in range(0x80)] + [OTHER] * 0x80, np.uint8
    ).take(data)
    non_ascii = np.flatnonzero(data >= 0x80)
    char_classes[non_ascii] = map_characters(
        code_points(data[non_ascii]), classify, np.uint8
    )[np.cumsum(data[non_ascii] >= 0xC0) - 1]
    return char_classes


def find_byte_level_boundaries(
    data: np.ndarray, offsets: np.ndarray, special_tokens: Sequence[bytes]
) -> np.ndarray:
    """Return a byte-level tokenizer's boundary mask for the texts delimited by ``offsets``.

    Special tokens, contractions and runs of one character class form separate fragments. If text follows a whitespace
    run, the run's last character is split off, and is prepended to that text if it is a plain space.
    """
    special_pattern = re.compile(
        b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        or b"(?!)"
    )
    special_spans = [
        match.span()
        for start, end in pairwise(offsets.tolist())
        for match in special_pattern.finditer(data, start, end)
    ]
    hard_boundaries = _boundary_mask(
        np.append(offsets, np.array(special_spans, np.int64)), len(data)
    )

    char_classes = classify_characters(data)
    boundaries = hard_boundaries.copy()
    boundaries[1:-1] |= char_classes[1:] != char_classes[:-1]
    last_spaces = np.flatnonzero(
        (char_classes[:-1] == SPACE)
        & (char_classes[1:] != SPACE)
        & ~hard_boundaries[1:-1]
    )
    boundaries[last_spaces + 1] = data[last_spaces] != ord(" ")
    while (is_continuation := data[last_spaces] >> 6 == 0b10).any():
        last_spaces -= is_continuation
    boundaries[last_spaces] = True
    _preserve_contractions(data, boundaries, hard_boundaries)
    for start, end in special_spans:
        boundaries[start + 1 : end] = False
    return boundaries


def find_word_level_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the boundary mask for a tokenizer that uses end-of-word markers.

    Contractions, runs of one character class and individual digits form separate fragments.
    """
    hard_boundaries = _boundary_mask(offsets, len(data))
    char_classes = classify_characters(data)
    boundaries = hard_boundaries.copy()
    boundaries[1:-1] |= char_classes[1:] != char_classes[:-1]
    boundaries[:-1] |= (char_classes == NUMBER) & (data >> 6 != 0b10)
    _preserve_contractions(data, boundaries, hard_boundaries)
    return boundaries


def _preserve_contractions(
    data: np.ndarray, boundaries: np.ndarray, hard_boundaries: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & boundaries[:-1])
    for suffix in CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            positions = positions[~hard_boundaries[positions + offset]]
            positions = positions[data[positions + offset] == letter]
        boundaries[positions + 1] = False
        boundaries[positions + 1 + len(suffix)] = True


def _boundary_mask(offsets: np.ndarray, n_bytes: int) -> np.ndarray:
    boundaries = np.zeros(n_bytes + 1, dtype=bool)
    boundaries[offsets] = True
    return boundaries


def _pairs(data: np.ndarray) -> np.ndarray:
    return data[1:].astype(np.uint16) << 8 | data[:-1]
