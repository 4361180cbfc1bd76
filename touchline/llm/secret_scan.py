"""Detect credentials in text: high-recall regexes find candidates, and a random forest filters out false positives.

The features are a candidate's length, character transitions and dictionary word coverage, plus the log-odds of its
path and context words, learned from labelled findings. Scanning, scoring and redaction run in a single pass with no
shuffle.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.llm.batches import (
    Batches,
    map_batches,
    slice_batches,
    sanitise_text,
    with_computed_columns,
)
from touchline.llm.forest import RandomForest, fit_forest
from touchline.operators.sampling import bounded_sample

REDACTED = "[REDACTED]"

CANDIDATE_PATTERN = re.compile(
    r"""
      -----BEGIN[A-Z ]{1,30}PRIVATE[ ]KEY-----\s*+ (?P<key> [\w+/=]++ (?: \r?\n [\w+/=]++ )*+ )
    | ://[^\s:/@]{1,64}: (?P<password> [^\s/@]{4,128} ) @
    | [=:][ ]{0,3}["'] (?![a-z+]{2,16}://) (?P<quoted> [^\s"']{8,}+ )
    | [=:][ ]{0,3} (?!//|[a-z+]{2,16}://) (?P<assigned> [^\s"',;&<>]{8,}+ )
    | (?<!\w) (?P<bare> \w[\w+/-]{15,}+ (?: \.[\w-]{8,}+ )*+ (?: ={1,2}+ (?![^\s,;]) )? )
    """,
    re.VERBOSE | re.ASCII,
)
# A "bare" match must contain a digit or a mid-word uppercase letter. Other matches need one of those, ":" or "=".
NON_WORD_PATTERN = re.compile("[0-9]|[A-Za-z][A-Z]")
CANDIDATE_PREFILTER_PATTERN = f"[=:]|{NON_WORD_PATTERN.pattern}"

NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
CONTEXT_CHARS = 48
WORD_LENGTHS = range(12, 3, -1)
SCORING_BATCH_SIZE = 2**12

FINDING_COLUMNS = ("value", "before", "after", "path")
CANDIDATES_SCHEMA = (
    "doc_id long, start int, value string, before string, after string, path string"
)
REDACTION_SCHEMA = "text string, n_candidates long, secrets array<struct<start: int, end: int, score: double>>"


class Finding(NamedTuple):
    """A candidate secret with the context before and after it on its line, and its document's path."""

    value: str
    before: str
    after: str
    path: str

    def clues(self) -> dict[str, list[str]]:
        """Return the lowercased words around the candidate and in its path, keyed by context type."""
        before, after, path = (
            [word.lower() for word in NAME_PART_PATTERN.findall(text)]
            for text in self[1:]
        )
        return {"name": before[-1:], "near": before[-3:] + after[:2], "path": path}


@dataclass(frozen=True)
class FeatureExtractor:
    """Extracts features from findings. ``clue_odds`` maps (context type, word) to the learned log-odds of a secret."""

    dictionary: frozenset[str]
    clue_odds: dict[tuple[str, str], float]

    def features(self, finding: Finding) -> list[float]:
        """Return the length, character statistics, dictionary coverage, and min and max log-odds per context type."""
        features = [
            len(finding.value),
            *_character_features(finding.value),
            self.coverage(finding.value),
        ]
        for context_type, words in finding.clues().items():
            log_odds = [self.clue_odds.get((context_type, word), 0.0) for word in words]
            features += [min(log_odds, default=0.0), max(log_odds, default=0.0)]
        return features

    def coverage(self, value: str) -> float:
        """Return the fraction of ``value`` covered by dictionary words of four or more letters, longest match first."""
        value, position, covered = value.lower(), 0, 0
        while position < len(value):
            word = next(
                (
                    value[position : position + n]
                    for n in WORD_LENGTHS
                    if value[position : position + n] in self.dictionary
                ),
                "",
            )
            length = len(word) if len(word) in WORD_LENGTHS else 0
            position, covered = position + max(length, 1), covered + length
        return covered / len(value)


@dataclass(frozen=True)
class SecretModel:
    """A random forest and the feature extractor it was trained with."""

    describer: FeatureExtractor
    forest: RandomForest

    def scores(self, findings: list[Finding]) -> Iterator[float]:
        """Yield the estimated probability that each finding is a real credential."""
        for start in range(0, len(findings), SCORING_BATCH_SIZE):
            features = [
                self.describer.features(finding)
                for finding in findings[start : start + SCORING_BATCH_SIZE]
            ]
            yield from self.forest.probabilities(np.array(features)).tolist()


def find_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """Return one row per candidate to label, with ``doc_id``, character offset ``start`` and the ``Finding`` fields."""
    texts = docs.select(
        F.expr("bigint(doc_id) AS doc_id"),
        sanitise_text(),
        F.col(path).cast("string").alias("path"),
    )
    return map_batches(
        texts,
        partial(
            _list_candidates, to_arrow_schema(StructType.fromDDL(CANDIDATES_SCHEMA))
        ),
        CANDIDATES_SCHEMA,
    )


def train_secret_model(
    findings: DataFrame,
    dictionary: Iterable[str],
    max_examples: int = 20_000,
    min_term_count: int = 8,
) -> SecretModel:
    """Train a random forest on at most ``max_examples`` findings with a boolean ``is_secret`` label, sampled by hash.

    Findings without a value or label are ignored, and a null context or path is treated as empty. Both classes must
    be present. Log-odds are learned for (context type, word) terms seen in at least ``min_term_count`` findings.
    """
    labelled = (
        findings.where("value != '' AND is_secret IS NOT NULL")
        .select(*FINDING_COLUMNS, "is_secret")
        .fillna("")
    )
    rows = bounded_sample(labelled, max_examples, *labelled.columns).collect()
    examples = [Finding(*row[:-1]) for row in rows]
    labels = np.array([row.is_secret for row in rows], dtype=bool)
    if labels.all() or not labels.any():
        raise ValueError("Training needs both real secrets and false positives.")

    term_counts, secret_counts = Counter(), Counter()
    for example, label in zip(examples, labels):
        terms = {
            (context_type, word)
            for context_type, words in example.clues().items()
            for word in words
        }
        term_counts.update(terms)
        secret_counts.update(terms if label else ())
    prior = math.log(labels.sum() / (~labels).sum())
    frequent_terms = {
        term: count for term, count in term_counts.items() if count >= min_term_count
    }
    log_odds = {
        term: math.log((secret_counts[term] + 1) / (count - secret_counts[term] + 1))
        - prior
        for term, count in frequent_terms.items()
    }
    extractor = FeatureExtractor(frozenset(dictionary), log_odds)
    return SecretModel(
        extractor,
        fit_forest(
            np.array([extractor.features(finding) for finding in examples]), labels
        ),
    )


def redact_secrets(
    docs: DataFrame, model: SecretModel, path: str = "source", threshold: float = 0.5
) -> DataFrame:
    """Redact candidates in ``text`` that score at least ``threshold``, and add ``n_candidates`` and ``secrets``.

    Each secret has a ``score`` and ``start`` and ``end`` character offsets into the original text. All rows are
    preserved and ids are not used. Null text stays null and, like empty text, has no candidates. A null path is
    treated as empty.
    """
    redact = partial(
        _redact_batches,
        model,
        threshold,
        to_arrow_schema(StructType.fromDDL(REDACTION_SCHEMA)),
    )
    return with_computed_columns(
        docs,
        redact,
        REDACTION_SCHEMA,
        text=sanitise_text(),
        path=F.col(path).cast("string"),
    )


def scan_text(text: str, path: str) -> Iterator[tuple[int, Finding]]:
    """Yield ``(offset, finding)`` for each candidate in ``text``. Candidates never overlap."""
    for match in CANDIDATE_PATTERN.finditer(text):
        value, (start, end) = match[match.lastgroup], match.span(match.lastgroup)
        if match.lastgroup != "bare" or NON_WORD_PATTERN.search(value):
            before = (
                text[max(start - CONTEXT_CHARS, 0) : start].rstrip().rpartition("\n")[2]
            )
            yield start, Finding(
                value, before, text[end : end + CONTEXT_CHARS].partition("\n")[0], path
            )


def _character_features(value: str) -> list[float]:
    """Return length-normalised character features.

    These cover character class transitions, repeated or sequential characters, vowel transitions, Shannon entropy,
    hex digits and the count of each character class.
    """
    char_classes = [
        (
            "a"
            if char.islower()
            else "A" if char.isupper() else "0" if char.isdigit() else "."
        )
        for char in value
    ]
    class_transitions = sum(left != right for left, right in pairwise(char_classes))
    sequential_pairs = sum(
        ord(right) - ord(left) in (0, 1) for left, right in pairwise(value)
    )
    vowel_transitions = sum(
        (left in "aeiou") != (right in "aeiou")
        for left, right in pairwise(value.lower())
    )
    total_entropy = sum(
        count * math.log2(len(value) / count) for count in Counter(value).values()
    )
    n_hex_digits = sum(char in "0123456789abcdefABCDEF" for char in value)
    totals = (
        class_transitions,
        sequential_pairs,
        vowel_transitions,
        total_entropy,
        n_hex_digits,
        *map(char_classes.count, "aA0."),
    )
    return [total / len(value) for total in totals]


def _scan_batch(batch: pa.RecordBatch) -> Iterator[tuple[int, int, Finding]]:
    for row in pc.indices_nonzero(
        pc.match_substring_regex(batch["text"], CANDIDATE_PREFILTER_PATTERN)
    ).to_pylist():
        for start, finding in scan_text(
            batch["text"][row].as_py(), batch["path"][row].as_py() or ""
        ):
            yield row, start, finding


def _list_candidates(schema: pa.Schema, batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        doc_ids = batch["doc_id"].to_pylist()
        rows = [
            {"doc_id": doc_ids[row], "start": start, **finding._asdict()}
            for row, start, finding in _scan_batch(batch)
        ]
        yield pa.RecordBatch.from_pylist(rows, schema)


def _redact_batches(
    model: SecretModel, threshold: float, schema: pa.Schema, batches: Batches
) -> Batches:
    for batch in slice_batches(batches):
        candidates = list(_scan_batch(batch))
        counts, secrets = [0] * len(batch), [[] for _ in range(len(batch))]
        for (row, start, finding), score in zip(
            candidates, model.scores([finding for _, _, finding in candidates])
        ):
            counts[row] += 1
            if score >= threshold:
                secrets[row].append((start, start + len(finding.value), score))
        texts = [
            _redact_text(batch["text"][row].as_py(), spans) if spans else None
            for row, spans in enumerate(secrets)
        ]
        texts = pc.coalesce(
            pa.array(texts, pa.string()), batch["text"].cast(pa.string())
        )
        yield pa.record_batch([texts, counts, secrets], schema=schema)


def _redact_text(text: str, secrets: list[tuple[int, int, float]]) -> str:
    offsets = [
        0,
        *(offset for start, end, _ in secrets for offset in (start, end)),
        len(text),
    ]
    return REDACTED.join(
        text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
    )
