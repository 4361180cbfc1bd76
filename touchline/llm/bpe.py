"""Byte-pair encoding (BPE) and decoding of a text column, producing the same ids as the tokenizers library.

Text is split by the tokenizer's pre-tokenization rules, and between any two bytes that are never adjacent within a
vocabulary token. No merge can cross such a forced boundary, so fragments are encoded independently and their ids are
concatenated. Fragments are short and repeat often, so a task can encode each distinct one once. No shuffle is needed.
"""

from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from touchline.llm.batches import (
    Batches,
    binary_array,
    flatten_bytes,
    slice_batches,
    sanitise_text,
    with_computed_columns,
)
from touchline.llm.fragments import (
    find_byte_level_boundaries,
    find_forced_boundaries,
    unmergeable_byte_pairs,
    find_word_level_boundaries,
)
from touchline.llm.vocabulary import (
    TOKEN_ID_DTYPE,
    BoundedCache,
    Vocabulary,
    concat_by_offsets,
)


def make_text_encoder(tokenizer: str | Path) -> Callable[[pa.Array], pa.BinaryArray]:
    """Build an executor-side function that encodes texts as packed token ids. Null and empty texts yield no ids.

    The tokenizer must either be byte-level, or use end-of-word markers, lowercase its input and discard whitespace.
    No special tokens are added, but any that appear literally in the text are mapped to their ids.
    """
    vocabulary = Vocabulary(tokenizer)
    if _is_byte_level(vocabulary):
        cached_encode = BoundedCache(partial(_encode_distinct_fragments, vocabulary))
        return partial(
            _encode_bytes,
            vocabulary.specials,
            unmergeable_byte_pairs(vocabulary.tokens),
            cached_encode,
        )
    return partial(
        _encode_words,
        vocabulary.specials,
        BoundedCache(partial(_encode_distinct_words, vocabulary)),
    )


def encode_texts(docs: DataFrame, tokenizer: str | Path) -> DataFrame:
    """Add packed ``token_ids`` by encoding each full ``text`` with ``make_text_encoder``. All rows are preserved."""
    return with_computed_columns(
        docs,
        partial(_encode_batches, make_text_encoder(tokenizer)),
        "token_ids binary",
        text=sanitise_text(),
    )


def decode_tokens(df: DataFrame, tokenizer: str | Path) -> DataFrame:
    """Decode the packed ``token_ids`` of a byte-level tokenizer into a ``decoded`` text column.

    Null is treated as an empty sequence. Unknown ids and trailing bytes after the last complete id are skipped, and
    invalid UTF-8 is replaced with U+FFFD.
    """
    vocabulary = Vocabulary(tokenizer)
    if not _is_byte_level(vocabulary):
        raise ValueError(
            "Only a byte-level tokenizer keeps enough of a text to decode it."
        )
    complete_ids = F.expr(
        f"substring(token_ids, 1, length(token_ids) - length(token_ids) % {TOKEN_ID_DTYPE.itemsize})"
    )
    return with_computed_columns(
        df,
        partial(_decode_batches, vocabulary.tokens),
        "decoded string",
        token_ids=complete_ids,
    )


def _is_byte_level(vocabulary: Vocabulary) -> bool:
    normalizer, pre_tokenizer = (
        vocabulary.settings[key] or {} for key in ("normalizer", "pre_tokenizer")
    )
    steps = [step["type"] for step in normalizer.get("normalizers", [])]
    if vocabulary.word_end and steps == ["NFC", "Replace", "Lowercase"]:
        return False
    is_standard = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    if is_standard and not normalizer and not vocabulary.word_end:
        return True
    raise ValueError(
        "This tokenizer normalises or splits text in a way that is not supported."
    )


def _encode_batches(
    encode: Callable[[pa.Array], pa.BinaryArray], batches: Batches
) -> Batches:
    for batch in slice_batches(batches):
        yield pa.record_batch({"token_ids": encode(batch["text"])})


def _encode_bytes(
    special_tokens: list[bytes],
    unmergeable: np.ndarray,
    encode: BoundedCache,
    texts: pa.Array,
) -> pa.BinaryArray:
    data, offsets = flatten_bytes(texts)
    boundaries = np.flatnonzero(
        find_byte_level_boundaries(data, offsets, special_tokens)
        | find_forced_boundaries(data, unmergeable)
    )
    return concat_by_offsets(
        encode(binary_array(data, boundaries)), np.searchsorted(boundaries, offsets)
    )


def _encode_distinct_fragments(
    vocabulary: Vocabulary, fragments: pa.BinaryArray
) -> pa.BinaryArray:
    return vocabulary.with_specials(fragments, vocabulary.encode(fragments))


def _encode_words(
    special_tokens: list[bytes], encode: BoundedCache, texts: pa.Array
) -> pa.BinaryArray:
    """Encode texts word by word. These tokens never contain whitespace, so only distinct words need normalising."""
    texts = texts.cast(pa.string()).fill_null("")
    raw_bytes = flatten_bytes(texts)[0].tobytes()
    for token in special_tokens:
        if token in raw_bytes:
            texts = pc.replace_substring(texts, token, b" " + token + b" ")
    words = pc.ascii_split_whitespace(texts)
    return concat_by_offsets(
        encode(words.flatten().view(pa.binary())), words.offsets.to_numpy()
    )


def _encode_distinct_words(
    vocabulary: Vocabulary, words: pa.BinaryArray
) -> pa.BinaryArray:
    steps = [
        normalizers.NFC(),
        normalizers.Replace(Regex(r"\s+"), " "),
        normalizers.Lowercase(),
    ]
    texts = words.view(pa.string())
    is_non_ascii = pc.invert(pc.string_is_ascii(texts))
    normalised = map(
        normalizers.Sequence(steps).normalize_str,
        texts.filter(is_non_ascii).to_pylist(),
    )
    data, offsets = flatten_bytes(
        pc.replace_with_mask(
            pc.ascii_lower(texts), is_non_ascii, pa.array(normalised, pa.string())
        )
    )
    boundaries = np.flatnonzero(find_word_level_boundaries(data, offsets))
    is_non_space = data[boundaries[:-1]] != ord(" ")
    fragments = binary_array(data, boundaries).filter(is_non_space).dictionary_encode()
    encoded = vocabulary.encode(fragments.dictionary).take(fragments.indices)
    return vocabulary.with_specials(
        words,
        concat_by_offsets(
            encoded, np.searchsorted(boundaries[:-1][is_non_space], offsets)
        ),
    )


def _decode_batches(tokens: pa.BinaryArray, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "token_ids"):
        data, offsets = flatten_bytes(batch["token_ids"])
        raw_bytes = concat_by_offsets(
            tokens.take(np.minimum(data.view(TOKEN_ID_DTYPE), len(tokens) - 1)),
            offsets // TOKEN_ID_DTYPE.itemsize,
        )
        yield pa.record_batch(
            {
                "decoded": [
                    value.decode(errors="replace") for value in raw_bytes.to_pylist()
                ]
            }
        )
