"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its frequent n-grams. The filters share hash functions and are stored transposed,
with one bit per language in each cell, so a few lookups return a bitmask of all languages that contain an n-gram.
A text's matches are counted per language and corrected for each filter's false positive rate. The language with the
highest match rate is the prediction.
"""

import unicodedata
from collections import defaultdict
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.batches import (
    Batches,
    sizes_to_offsets,
    code_points,
    flatten_bytes,
    map_batches,
    map_characters,
    slice_batches,
    sanitise_text,
    with_computed_columns,
)
from touchline.llm.words import mix64
from touchline.runtime import broadcast_if_small, materialize_to_parquet

UNDETERMINED = "und"

NGRAM_HASH_BASE = np.uint32(0x9E3779B1)
BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)
TEXT_SLICE_BYTES = 2**18
MAX_BUFFERED_COUNTS = 2**20


@dataclass(frozen=True)
class LanguageFilter:
    """Bit-sliced Bloom filters, one per language, in descending order of training data size.

    Bit b of ``cells[p, c]`` is cell c of the filter for language 8 * p + b.
    """

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    n_hashes: int
    cells: np.ndarray

    def probes(self, ngrams: np.ndarray) -> list[np.ndarray]:
        """Return the cell indices of each n-gram, using multiply-shift hashing."""
        multipliers = mix64(np.arange(1, self.n_hashes + 1)).astype(np.uint32) | 1
        return [
            ngrams * multiplier >> 33 - self.cells.shape[1].bit_length()
            for multiplier in multipliers
        ]

    def masks(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a bitmask of the filters that match each n-gram, with one byte per group of eight languages."""
        return np.bitwise_and.reduce(
            [self.cells.take(probe, axis=1) for probe in self.probes(ngrams)]
        )

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false positive rate of each language's filter from its fill ratio."""
        fill_ratios = [
            np.mean(self.cells[lang_index // 8] >> lang_index % 8 & 1)
            for lang_index in range(len(self.languages))
        ]
        return np.array(fill_ratios) ** self.n_hashes


def train_language_filter(
    docs: DataFrame,
    orders: tuple[int, ...] = (3, 4),
    min_share: float = 1e-5,
    cell_bits: int = 19,
    n_hashes: int = 2,
) -> LanguageFilter:
    """Count the n-grams in ``text`` per ``lang`` and build Bloom filters with ``2**cell_bits`` cells each.

    A filter includes n-grams with a relative frequency of at least ``min_share`` in its language, which caps it at
    1 / min_share entries regardless of corpus size. Rows with a null text or language are ignored. Duplicate rows are
    counted each time.
    """
    labelled = docs.dropna(subset=["lang", "text"]).select(
        F.col("lang").cast("string").alias("lang"), sanitise_text()
    )
    partial_counts = map_batches(
        labelled, partial(_count_ngrams, orders), "lang string, gram int, n long"
    )
    counts = materialize_to_parquet(
        partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    totals = materialize_to_parquet(
        counts.groupBy("lang").agg(F.sum("n").alias("total"))
    )
    languages = tuple(
        row.lang
        for row in sorted(totals.collect(), key=lambda row: (-row.total, row.lang))
    )
    frequent_ngrams = counts.join(
        broadcast_if_small(totals, len(languages)), "lang"
    ).filter(f"n >= {min_share} * total")
    frequent_ngrams = frequent_ngrams.select("lang", "gram").toArrow()

    cells = np.zeros((-(-len(languages) // 8), 2**cell_bits), np.uint8)
    model = LanguageFilter(languages, orders, n_hashes, cells)
    lang_indices = pc.index_in(
        frequent_ngrams["lang"], pa.array(languages, frequent_ngrams["lang"].type)
    ).to_numpy()
    for probe in model.probes(frequent_ngrams["gram"].to_numpy().view(np.uint32)):
        np.bitwise_or.at(
            cells, (lang_indices // 8, probe), (1 << lang_indices % 8).astype(np.uint8)
        )
    return model


def identify_languages(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the estimated fraction of the full text's n-grams that match that language.

    Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
    Ties go to the language with more training text.
    """
    identify = partial(_identify_batches, model, model.false_positive_rates())
    return with_computed_columns(
        docs, identify, "lang_pred string, score double", text=sanitise_text()
    )


def _normalise_character(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else ord(" ")
    )


def _hash_ngrams(
    texts: pa.Array, orders: tuple[int, ...]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the n-gram hashes and the number of n-grams per text, for each order.

    Texts are lowercased and padded with a space at both ends. Each run of non-letters is collapsed to a single space.
    """
    padded = pc.binary_join_element_wise(
        " ", texts.cast(pa.string()).fill_null(""), " ", ""
    )
    characters = map_characters(
        code_points(flatten_bytes(padded)[0]), _normalise_character, np.uint32
    )
    offsets = sizes_to_offsets(pc.utf8_length(padded).to_numpy())
    is_space = characters == ord(" ")
    is_extra_space = np.append(False, is_space[1:] & is_space[:-1])
    is_extra_space[offsets[:-1]] = False
    characters = characters[~is_extra_space]
    offsets = offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets)

    results = []
    hashes = np.zeros_like(characters)
    is_complete = np.ones(len(characters), dtype=bool)
    for order in range(1, max(orders) + 1):
        next_characters = characters[order - 1 :]
        hashes[: len(next_characters)] += next_characters
        hashes *= NGRAM_HASH_BASE
        hashes ^= hashes >> 15
        if order in orders:
            results.append(
                (hashes[is_complete], np.maximum(np.diff(offsets) - order + 1, 0))
            )
        is_complete[np.maximum(offsets[1:] - order, offsets[:-1])] = False
    return results


def _count_ngrams(orders: tuple[int, ...], batches: Batches) -> Batches:
    """Count n-grams per slice and pre-aggregate the counts in a bounded buffer before returning them to Spark."""
    counts, n_buffered = defaultdict(list), 0
    for batch in batches:
        for language in batch["lang"].unique():
            for texts in slice_batches(
                [batch.filter(pc.equal(batch["lang"], language))]
            ):
                for ngrams, _ in _hash_ngrams(texts["text"], orders):
                    counts[language.as_py()].append(
                        slice_counts := np.unique(ngrams, return_counts=True)
                    )
                    n_buffered += len(slice_counts[0])
        if n_buffered >= MAX_BUFFERED_COUNTS:
            yield from _merge_counts(counts)
            counts, n_buffered = defaultdict(list), 0
    yield from _merge_counts(counts)


def _merge_counts(counts: dict[str, list[tuple[np.ndarray, np.ndarray]]]) -> Batches:
    for language, partial_counts in counts.items():
        all_ngrams, all_counts = map(np.concatenate, zip(*partial_counts))
        ngrams, inverse_indices = np.unique(all_ngrams, return_inverse=True)
        totals = np.bincount(inverse_indices, all_counts).astype(np.int64)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(ngrams)),
                "gram": ngrams.view(np.int32),
                "n": totals,
            }
        )


def _identify_batches(
    model: LanguageFilter, false_positive_rates: np.ndarray, batches: Batches
) -> Batches:
    labels = pa.array([*model.languages, UNDETERMINED])
    for batch in slice_batches(batches, max_bytes=TEXT_SLICE_BYTES):
        hits = np.zeros((len(batch), len(model.cells), 8))
        ngram_totals = np.zeros((len(batch), 1))
        for ngrams, sizes in _hash_ngrams(batch["text"], model.orders):
            row_offsets = np.repeat(256 * np.arange(len(batch)), sizes)
            ngram_totals[:, 0] += sizes
            for plane, masks in enumerate(model.masks(ngrams)):
                hits[:, plane] += (
                    np.bincount(
                        row_offsets + masks, minlength=256 * len(batch)
                    ).reshape(-1, 256)
                    @ BITS_OF_BYTE
                )
        match_rates = hits.reshape(len(batch), -1)[
            :, : len(false_positive_rates)
        ] / np.maximum(ngram_totals, 1)
        corrected_rates = np.clip(
            (match_rates - false_positive_rates)
            / np.maximum(1 - false_positive_rates, 1e-9),
            0,
            1,
        )
        has_letter = (
            pc.match_substring_regex(batch["text"], r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        best_indices = np.column_stack(
            [corrected_rates, np.where(has_letter, -np.inf, np.inf)]
        ).argmax(axis=1)
        scores = corrected_rates.max(axis=1, initial=0) * has_letter
        yield pa.record_batch({"lang_pred": labels.take(best_indices), "score": scores})
