"""Document quality filtering on text statistics: two fixed rules, then a decision list learned from labels.

The rules are applied in a single pass with no shuffle, and each rejected row records the rule that rejected it.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.batches import (
    Batches,
    sizes_to_offsets,
    slice_batches,
    with_computed_columns,
)
from touchline.llm.decision_lists import DecisionList, learn_decision_list
from touchline.llm.words import WORD_PATTERN, Words, mix64, rolling_hashes
from touchline.operators.sampling import bounded_sample

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

CHARACTER_COUNTS = {
    "n_symbols": SYMBOLS,
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_punctuation": string.punctuation,
}
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_echo_words",
    *CHARACTER_COUNTS,
)

# Features available to the rule learner, as SQL expressions.
STATISTICS = {
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "punctuation_share": "n_punctuation / greatest(word_chars, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_word_share": "n_repeat_words / greatest(n_words, 1)",
    "echo_word_share": "n_echo_words / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
}

BASE_RULES = ("n_words < 20", "100 * n_repeat_words > 30 * n_words")


def add_text_statistics(docs: DataFrame) -> DataFrame:
    """Add ``COUNT_COLUMNS``, ``STATISTICS`` and ``base_failed`` for the full ``text``. Null text is treated as empty.

    Only lines containing a word are counted, and a line is a duplicate if it equals an earlier one. ``n_repeat_words``
    counts words covered by an 8-gram that occurs more than once in the text, and ``n_echo_words`` counts words equal
    to the previous word. Words are compared by 64-bit hash. Uppercase, digit and punctuation counts are ASCII-only.
    """
    with_counts = with_computed_columns(
        docs,
        _compute_counts,
        ", ".join(f"{name} long" for name in COUNT_COLUMNS),
        text=F.col("text"),
    )
    derived_columns = STATISTICS | {"base_failed": " OR ".join(BASE_RULES)}
    return with_counts.withColumns(
        {name: F.expr(expression) for name, expression in derived_columns.items()}
    )


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> DecisionList:
    """Learn rules to reject documents that pass the base rules but have a ``quality`` of 0 in ``labels``.

    Training uses at most ``max_examples`` labelled documents, sampled by a hash of their ids. Null labels and ids are
    ignored. Rows with the same id are merged into one example, using the minimum label and the maximum of each
    statistic. If there are no examples, the decision list is empty.
    """
    deduplicated_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    sampled_labels = F.broadcast(
        bounded_sample(deduplicated_labels, max_examples, "doc_id")
    )
    features = add_text_statistics(
        docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    ).where("NOT base_failed")
    examples = features.groupBy("doc_id", "quality").agg(
        *(F.max(name).alias(name) for name in STATISTICS)
    )
    examples = examples.toArrow().sort_by("doc_id").to_pandas()
    return learn_decision_list(
        examples[list(STATISTICS)], examples["quality"].to_numpy() == 0
    )


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the ``add_text_statistics`` columns, ``rejected_by`` (the first matching base or learned rule) and ``kept``.

    Each row is evaluated independently. Null and empty texts fail the minimum word count.
    """
    base_checks = [F.when(F.expr(rule), rule) for rule in BASE_RULES]
    evaluated = add_text_statistics(docs).withColumn(
        "rejected_by", F.coalesce(*base_checks, rules.first_rule())
    )
    return evaluated.withColumn("kept", F.col("rejected_by").isNull())


def _compute_counts(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        words = Words(batch["text"])
        counts = (
            {"n_words": words.counts} | _count_characters(words) | _count_repeats(words)
        )
        yield pa.record_batch(counts | _count_lines(batch["text"])).select(
            COUNT_COLUMNS
        )


def _count_characters(words: Words) -> dict[str, np.ndarray]:
    """Count each text's characters by class.

    Lowercase ASCII letters and spaces make up most text but belong to no counted class, so they are filtered out first.
    """
    n_texts = len(words.counts)
    positions = np.flatnonzero(
        ((words.data < ord("a")) | (words.data > ord("z"))) & (words.data != ord(" "))
    )
    row_offsets = np.repeat(
        256 * np.arange(n_texts), np.diff(np.searchsorted(positions, words.byte_bounds))
    )
    byte_counts = np.bincount(
        row_offsets + words.data[positions], minlength=256 * n_texts
    ).reshape(n_texts, 256)
    counts = {
        name: byte_counts[:, list(chars.encode())].sum(axis=1)
        for name, chars in CHARACTER_COUNTS.items()
    }
    word_bytes = np.diff(sizes_to_offsets(words.ends - words.starts)[words.bounds])
    return counts | {"word_chars": word_bytes - byte_counts[:, 0x80:0xC0].sum(axis=1)}


def _count_repeats(words: Words) -> dict[str, np.ndarray]:
    """Count repeated words. Hashes are salted per text, so one sort finds the repeated n-grams of every text."""
    n_texts = len(words.counts)
    word_hashes = words.hashes() + mix64(np.arange(n_texts))[words.owners]
    starts = words.window_starts(REPEAT_WINDOW)
    window_hashes = rolling_hashes(word_hashes, REPEAT_WINDOW)[starts]
    sorted_hashes = np.sort(window_hashes)
    is_repeated = pc.is_in(
        window_hashes,
        pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]),
    )
    starts = starts[is_repeated.to_numpy(zero_copy_only=False)]
    return {
        "n_repeat_words": np.bincount(
            words.owners[words.covered(starts, starts + REPEAT_WINDOW)],
            minlength=n_texts,
        ),
        "n_echo_words": np.bincount(
            words.owners[1:][word_hashes[1:] == word_hashes[:-1]], minlength=n_texts
        ),
    }


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines.flatten(), WORD_PATTERN)
    doc_indices = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    line_codes = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    n_lines = np.bincount(doc_indices, minlength=len(texts))
    n_distinct = np.bincount(
        np.unique(doc_indices << 32 | line_codes) >> 32, minlength=len(texts)
    )
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}
