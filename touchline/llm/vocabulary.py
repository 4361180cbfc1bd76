"""Load a byte-pair encoding (BPE) vocabulary from a ``tokenizer.json`` file and apply its merges.

Token ids are packed into binary values as little-endian unsigned 32-bit integers. This is the layout that training
jobs memory-map, and it can be read with ``numpy.frombuffer(value, "<u4")``.
"""

import heapq
import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from touchline.llm.batches import binary_array, sizes_to_offsets, flatten_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")

# Tokenizer files store printable bytes as is and map the rest to code points starting at U+0100.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
UNPRINTABLE = sorted(set(range(256)) - set(PRINTABLE))
TO_LATIN_1 = {0x100 + i: byte for i, byte in enumerate(UNPRINTABLE)}

LONG_FRAGMENT = 64
MAX_CACHE_BYTES = 24 * 2**20


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def concat_by_offsets(values: pa.BinaryArray, offsets: np.ndarray) -> pa.BinaryArray:
    """Concatenate the values between each pair of consecutive offsets."""
    data, byte_offsets = flatten_bytes(values)
    return binary_array(data, byte_offsets[offsets])


class Vocabulary:
    """BPE tokens and merge rules. The file is read on the driver, and its contents are shipped to the executors."""

    def __init__(self, path: str | Path):
        self.settings = json.loads(Path(path).read_text(encoding="utf-8"))
        model = self.settings.pop("model")
        if model["type"] != "BPE" or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ):
            raise ValueError(f"{path} does not hold a plain byte-pair model.")
        ids = model["vocab"]
        self.word_end = model.get("end_of_word_suffix") or ""
        specials = {
            token["content"].encode(): token["id"]
            for token in self.settings["added_tokens"]
        }
        self.specials = list(specials)
        self._special_ids = binary_array(
            np.array([*specials.values()], TOKEN_ID_DTYPE), np.arange(len(specials) + 1)
        )

        base_vocab = {
            token.translate(TO_LATIN_1).encode("latin-1"): token_id
            for token, token_id in ids.items()
        }
        id_to_token = {
            token_id: token for token, token_id in (base_vocab | specials).items()
        }
        self.tokens = pa.array(
            [
                id_to_token.get(token_id, b"")
                for token_id in range(max(id_to_token) + 2)
            ],
            pa.binary(),
        )
        self.blank = len(self.tokens) - 1

        self._inner = np.array([base_vocab[bytes([byte])] for byte in range(256)])
        self._final = np.array(
            [base_vocab[bytes([byte]) + self.word_end.encode()] for byte in range(256)]
        )
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._pairs = pd.Index(
            [ids[left] * len(self.tokens) + ids[right] for left, right in merges],
            dtype=np.int64,
        )
        self._results = np.array(
            [ids[left + right] for left, right in merges], np.int64
        )

    def encode(self, fragments: pa.BinaryArray) -> pa.BinaryArray:
        """Encode each non-empty fragment independently, merging its lowest-ranked pair until no merge applies."""
        is_long = pc.greater(pc.binary_length(fragments), LONG_FRAGMENT)
        encoded = self._merge_together(pc.if_else(is_long, b" ", fragments))
        long_ids = [
            self._merge_alone(fragment)
            for fragment in fragments.filter(is_long).to_pylist()
        ]
        return (
            pc.replace_with_mask(encoded, is_long, pa.array(long_ids, pa.binary()))
            if long_ids
            else encoded
        )

    def with_specials(
        self, fragments: pa.BinaryArray, encoded: pa.BinaryArray
    ) -> pa.BinaryArray:
        """Replace the encoding of each fragment that exactly matches a special token with that token's id."""
        indices = pc.index_in(fragments, pa.array(self.specials, pa.binary()))
        return pc.coalesce(self._special_ids.take(indices), encoded)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left * len(self.tokens) + right)
        return np.where(ranks < 0, len(self._pairs), ranks)

    def _merge_together(self, fragments: pa.BinaryArray) -> pa.BinaryArray:
        """Run vectorised BPE, one merge per active fragment per step. An unmergeable sentinel ends each fragment."""
        data, offsets = flatten_bytes(fragments)
        tokens = self._inner[data]
        tokens[offsets[1:] - 1] = self._final[data[offsets[1:] - 1]]
        tokens = np.insert(tokens, offsets[1:], self.blank)
        positions = np.arange(len(tokens))
        ranks = self._ranks(tokens, np.roll(tokens, -1))
        sizes = np.diff(offsets) + 1
        while len(sizes):
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), sizes_to_offsets(sizes)[:-1]
            )
            is_active = best >> 32 < len(self._pairs)
            merge_idx = best[is_active] & 0xFFFFFFFF
            merged = self._results[ranks[merge_idx]]
            tokens[positions[merge_idx]], tokens[positions[merge_idx + 1]] = (
                merged,
                self.blank,
            )
            ranks[merge_idx - 1] = self._ranks(tokens[positions[merge_idx - 1]], merged)
            ranks[merge_idx] = self._ranks(merged, tokens[positions[merge_idx + 2]])
            keep_mask = np.repeat(is_active, sizes)
            keep_mask[merge_idx + 1] = False
            positions = positions[keep_mask]
            ranks = ranks[keep_mask]
            sizes = sizes[is_active] - 1
        idx = np.flatnonzero(tokens != self.blank)
        return binary_array(
            tokens[idx].astype(TOKEN_ID_DTYPE),
            np.searchsorted(idx, offsets + np.arange(len(offsets))),
        )

    def _merge_alone(self, fragment: bytes) -> bytes:
        """Run BPE on a single fragment, using a heap to avoid quadratic time on very long fragments."""
        tokens = [
            *self._inner[list(fragment[:-1])].tolist(),
            int(self._final[fragment[-1]]),
            self.blank,
        ]
        prev_pos = list(range(-1, len(fragment)))
        next_pos = [*range(1, len(tokens)), 0]

        def rank_at(pos: int) -> int:
            pair = tokens[pos] * len(self.tokens) + tokens[next_pos[pos]]
            return (
                self._pairs.get_loc(pair) if pair in self._pairs else len(self._pairs)
            )

        heap = sorted((rank_at(pos), pos) for pos in range(len(fragment)))
        while heap[0][0] < len(self._pairs):
            rank, pos = heapq.heappop(heap)
            if rank == rank_at(pos):
                tokens[pos], tokens[next_pos[pos]] = (
                    int(self._results[rank]),
                    self.blank,
                )
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                heapq.heappush(heap, (rank_at(prev_pos[pos]), prev_pos[pos]))
                heapq.heappush(heap, (rank_at(pos), pos))
        return np.array(
            [token for token in tokens if token != self.blank], TOKEN_ID_DTYPE
        ).tobytes()


class BoundedCache:
    """Memoises a vectorised function of binary values. The cache is cleared once it exceeds ``MAX_CACHE_BYTES``."""

    def __init__(self, function: Callable[[pa.BinaryArray], pa.BinaryArray]):
        self._function = function
        self._keys = self._values = pa.array([], pa.binary())

    def __call__(self, keys: pa.BinaryArray) -> pa.BinaryArray:
        if self._keys.nbytes + self._values.nbytes > MAX_CACHE_BYTES:
            self._keys = self._values = pa.array([], pa.binary())
        encoded = keys.dictionary_encode()
        cache_idx = np.full(len(encoded.dictionary), -1)
        dictionary_idx = (
            pc.index_in(self._keys, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_idx[dictionary_idx[dictionary_idx >= 0]] = np.flatnonzero(
            dictionary_idx >= 0
        )
        missing_keys = encoded.dictionary.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._keys) + np.arange(len(missing_keys))
        self._keys = pa.concat_arrays([self._keys, missing_keys])
        self._values = pa.concat_arrays([self._values, self._function(missing_keys)])
        return self._values.take(cache_idx).take(encoded.indices)
