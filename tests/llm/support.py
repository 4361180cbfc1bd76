"""Synthetic documents and helpers for the corpus tests."""

import re
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.words import WORD_PATTERN

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "  padded\twith\r\nall\x0bkinds\x0cof   space \n",
    "no\u00a0break\u2003and\x85other\x1cwide\u3000spaces",
    "ÉCOLE İstanbul ΟΔΟΣ Straße e\u0301 \u212a 日本語のテキスト 👩‍👩‍👧 \ufffd",
    "nul\x00byte \x00",
    "12345 ,.;",
    "x" * 5000,
]

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "words",
    "at",
    "h",
    "key",
    "mask",
    "count",
    "place",
    "marked_id",
    "span_owner",
    "text_key",
    "line_numbers",
    "rest",
    "lines",
    "above",
    "shard",
    "original",
    "first",
    "digest",
    "payload",
    "id",
    "vector",
    "odd.`name",
)


def words_of(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def generate_text(
    seed: int, n_words: int, syllables: str = "ba ko mi tu ren sal dor pe li gan os vu"
) -> str:
    rng, parts = Random(seed), syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def documents(
    spark, texts: list, ids: list | None = None, langs: list | None = None
) -> DataFrame:
    """Create a documents DataFrame with three partitions. IDs are sequential from 0 unless ``ids`` is given."""
    columns = [
        list(range(len(texts))) if ids is None else ids,
        texts,
        langs or [None] * len(texts),
        [None] * len(texts),
        [None if text is None else len(text) for text in texts],
    ]
    return spark.createDataFrame(
        pa.table(columns, schema=DOCUMENTS_SCHEMA)
    ).repartition(3)


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("mine").alias(name)
            for name in (*INTERNAL_COLUMN_NAMES, *output_columns)
        ),
    )


def conflicting_columns_preserved(rows: list) -> bool:
    return all(row[name] == "mine" for row in rows for name in INTERNAL_COLUMN_NAMES)


def sort_by_id(df: DataFrame) -> list:
    """Collect the rows and sort them by ``doc_id``, nulls first."""
    return sorted(df.collect(), key=lambda row: (row.doc_id is not None, row.doc_id))


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
