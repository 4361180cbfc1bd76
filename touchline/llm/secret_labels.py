"""Training data to bootstrap a secret detection model until a team has triaged findings of its own.

There are two sources: corpus candidates that can be labelled heuristically, and synthetic credentials and hard
negatives generated in their typical contexts. No generated value is a real credential.
"""

import string
import uuid
from collections.abc import Iterator, Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.secret_scan import (
    FINDING_COLUMNS,
    Finding,
    SecretModel,
    find_candidates,
    scan_text,
    train_secret_model,
)
from touchline.llm.vocabulary import Vocabulary
from touchline.operators.sampling import bounded_sample
from touchline.runtime import materialize_to_parquet

HEX = "0123456789abcdef"
BASE36 = string.ascii_uppercase + string.digits
BASE62 = string.ascii_letters + string.digits

# Publicly known API key formats: the prefix, then the alphabet and length of the random part.
KEY_FORMATS = (
    ("AKIA", BASE36, 16),
    ("AIza", BASE62 + "-_", 35),
    ("ghp_", BASE62, 36),
    ("glpat-", BASE62, 20),
    ("sk_live_", BASE62, 24),
    ("xoxb-", BASE62, 32),
)

# Typical variable names for credentials and for non-secret values.
SECRET_NAMES = (
    "token",
    "secret",
    "password",
    "passwd",
    "api_key",
    "apikey",
    "access_key",
    "auth_token",
    "credential",
)
NON_SECRET_NAMES = (
    "sha256",
    "checksum",
    "commit",
    "digest",
    "etag",
    "hash",
    "id",
    "integrity",
    "revision",
    "request_id",
)

ASSIGNMENT_TEMPLATES = ('{} = "{}"', "{}='{}'", "{}={}", "{}: {}", '"{}": "{}",')
PLACEHOLDERS = (
    "YOUR_{}_HERE",
    "${{{}}}",
    "changeme_{}",
    "settings.{}",
    "xxxxxxxxxxxxxxxx",
    "1234567890abcdef",
)
EXPRESSION_TEMPLATES = (
    "{}",
    "{}_{}",
    "{}.{}",
    "{}({})",
    "{}(",
    "{}.{}({})",
    "{}[{}:{number}]",
    "{}({}[{number}])",
    "{}/{}/{}",
)
NAME_SUFFIXES = ("", "", "", "", "2", "8", "16", "32")
FOLDERS = ("", "src", "config", "deploy", "scripts", "notes")
SAMPLE_FOLDERS = ("tests", "examples", "fixtures")


def load_dictionary_words(tokenizer_path: str | Path) -> list[str]:
    """Load the whole words of four or more ASCII letters from a tokenizer vocabulary with end-of-word markers."""
    vocabulary = Vocabulary(tokenizer_path)
    suffix = vocabulary.word_end.encode()
    words = (
        token.removesuffix(suffix)
        for token in vocabulary.tokens.to_pylist()
        if token.endswith(suffix)
    )
    return [
        word.decode().lower() for word in words if len(word) >= 4 and word.isalpha()
    ]


def label_obvious_findings(candidates: DataFrame) -> DataFrame:
    """Return the candidates that can be labelled heuristically, with an ``is_secret`` column.

    A long value that often alternates between letters and digits and is assigned to a credential name is a secret.
    A plain number or word outside an assignment is not.
    """
    has_secret_name = F.col("before").rlike(
        rf"(?i)({'|'.join(SECRET_NAMES)})\W*[=:]\W*$"
    )
    looks_random = (F.length("value") >= 20) & (
        F.regexp_count("value", F.lit("[A-Za-z][0-9]")) >= 4
    )
    is_benign = F.col("value").rlike(r"^([^A-Za-z]++|[A-Z]{0,2}[a-z]++)$") & ~F.col(
        "before"
    ).rlike(r"[=:]\W*$")
    return candidates.filter(has_secret_name & looks_random | is_benign).withColumn(
        "is_secret", ~is_benign
    )


def generate_synthetic_findings(
    words: Sequence[str], n_lines: int, seed: int = 0
) -> Iterator[tuple[Finding, bool]]:
    """Generate ``n_lines`` synthetic lines and yield ``(finding, is_secret)`` for each finding in them."""
    rng = Random(seed)
    for _ in range(n_lines):
        is_secret = rng.random() < 0.5
        folder = rng.choice(FOLDERS)
        snippet = (
            _generate_secret(rng) if is_secret else _generate_hard_negative(rng, words)
        )
        if rng.random() < 0.06:
            is_secret = False
            folder = rng.choice(SAMPLE_FOLDERS)
        before, after = (rng.choices(words, k=rng.randrange(4)) for _ in range(2))
        path = "/".join([folder, *rng.choices(words, k=rng.randrange(3))])
        for _, finding in scan_text(" ".join([*before, snippet, *after]), path):
            yield finding, is_secret


def train_baseline_model(
    docs: DataFrame,
    words: Sequence[str],
    path_column: str = "source",
    n_examples: int = 4_000,
) -> SecretModel:
    """Train a model on at most ``n_examples`` heuristically labelled findings and about as many synthetic ones."""
    labelled = materialize_to_parquet(
        label_obvious_findings(find_candidates(docs, path_column)).select(
            *FINDING_COLUMNS, "is_secret"
        )
    )
    rows = [
        finding._asdict() | {"is_secret": label}
        for finding, label in generate_synthetic_findings(words, n_examples)
    ]
    synthetic = docs.sparkSession.createDataFrame(pa.Table.from_pylist(rows))
    return train_secret_model(
        synthetic.union(
            bounded_sample(labelled.distinct(), n_examples, *FINDING_COLUMNS)
        ),
        words,
    )


def _random_string(rng: Random, alphabet: str, *lengths: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.choice(lengths)))


def _generate_assignment(rng: Random, names: Sequence[str], value: str) -> str:
    name = rng.choice(names)
    return rng.choice(ASSIGNMENT_TEMPLATES).format(
        rng.choice([name, name.upper()]), value
    )


def _generate_secret(rng: Random) -> str:
    prefix, alphabet, length = rng.choice(KEY_FORMATS)
    service_key = prefix + _random_string(rng, alphabet, length)
    jwt = ".".join(
        f"eyJ{_random_string(rng, BASE62 + '-_', 33, 60, 120)}" for _ in range(3)
    )
    password = _random_string(rng, BASE62 + "!#%*-_", 10, 12, 16, 20)
    pem_body = "\n".join(
        _random_string(rng, BASE62 + "+/", 64) for _ in range(rng.randint(1, 4))
    )
    values = [
        _random_string(rng, rng.choice([HEX, HEX, HEX.upper()]), 32, 40, 64),
        _random_string(rng, BASE62 + rng.choice(["", "+/", "-_"]), 20, 24, 32, 40, 48),
        service_key,
        password,
    ]
    standalone = [
        f"Bearer {jwt}",
        f"postgres://app:{password}@db/main",
        f"-----BEGIN {rng.choice(['', 'RSA ', 'EC '])}PRIVATE KEY-----\n{pem_body}\n",
    ]
    assignments = [_generate_assignment(rng, SECRET_NAMES, value) for value in values]
    return rng.choice([*assignments, service_key, rng.choice(standalone)])


def _generate_code(rng: Random, words: Sequence[str]) -> str:
    """Generate a realistic identifier, call or subscript expression, with abbreviations and numbers."""

    def generate_identifier() -> str:
        parts = [
            word[: rng.choice([2, 3, 4, 12])]
            for word in rng.choices(words, k=rng.randint(1, 3))
        ]
        identifier = rng.choice(["_", "_", ""]).join(
            part + rng.choice(NAME_SUFFIXES) for part in parts
        )
        return rng.choice([str.lower, str.upper, str.title])(identifier)

    return rng.choice(EXPRESSION_TEMPLATES).format(
        generate_identifier(),
        generate_identifier(),
        generate_identifier(),
        number=rng.randrange(100),
    )


def _generate_hard_negative(rng: Random, words: Sequence[str]) -> str:
    parts = rng.choices(words, k=rng.randint(2, 5))
    digest = _random_string(rng, rng.choice([HEX, HEX, HEX.upper()]), 32, 40, 64)
    identifier = rng.choice(
        [
            "".join(part.title() for part in parts),
            "_".join(parts).upper(),
            ".".join(parts),
        ]
    )
    standalone = [
        digest,
        identifier,
        _generate_code(rng, words),
        str(uuid.UUID(int=rng.getrandbits(128))),
        rng.choice("/-_").join([*parts, str(rng.randrange(2030))]),
        rng.choice(["", "-"]).join(
            _random_string(rng, string.digits, 4, 5) for _ in range(4)
        ),
        "".join(word[: rng.randint(2, 3)] for word in rng.choices(words, k=8)).upper(),
    ]
    placeholder = rng.choice(PLACEHOLDERS).format(rng.choice(SECRET_NAMES).upper())
    assignments = [
        _generate_assignment(
            rng,
            SECRET_NAMES,
            rng.choice(
                [placeholder, placeholder, identifier, f"{identifier}({parts[0]})"]
            ),
        ),
        _generate_assignment(rng, NON_SECRET_NAMES, digest),
        _generate_assignment(
            rng, NON_SECRET_NAMES, _random_string(rng, BASE62, 11, 22, 43)
        ),
        _generate_assignment(rng, words, rng.choice([*standalone, *parts])),
        *(
            _generate_assignment(rng, words, _generate_code(rng, words))
            for _ in range(3)
        ),
    ]
    return rng.choice(standalone + assignments)
