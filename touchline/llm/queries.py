"""Queries that run each corpus operator on a full table in a data directory. Each takes ``(spark, data_dir)``.

Results that would be as large as the corpus are reported as digests.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import (
    bpe,
    language,
    line_templates,
    neighbours,
    packing,
    quality,
    simhash,
    substrings,
    warc,
)
from touchline.llm.secret_labels import load_dictionary_words, train_baseline_model
from touchline.llm.secret_scan import redact_secrets
from touchline.llm.vocabulary import TOKEN_ID_DTYPE, resolve_tokenizer_path
from touchline.runtime import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

# DuckDB statements that cross-check the queries of the same names.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), referring AS (
    SELECT *,
        if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id), NULL) AS first_id
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(first_id IS NULL, 'response', 'revisit') AS record_type,
    first_id AS refers_to
FROM referring
"""
REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
    FROM words
), judged AS (
    SELECT *, place + 19 <= n_words AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeats
    FROM windows
), covered AS (
    SELECT doc_id, place, word, bool_or(repeats) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    groups = simhash.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle=3, radius=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each embedding whose id is a multiple of 50, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 50 = 0"), k=5
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.selectExpr(
        "doc_id", "text", "lang", "crc32(CAST(doc_id AS string)) % 3 <=> 1 AS held_out"
    )
    model = language.train_language_filter(docs.filter("NOT held_out"))
    return language.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    encoded = bpe.encode_texts(read_table(spark, data_dir, "documents"), tokenizer_path)
    return bpe.decode_tokens(encoded, tokenizer_path).selectExpr(
        "doc_id",
        f"length(token_ids) DIV {TOKEN_ID_DTYPE.itemsize} AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in the shared scratch directory, then read back each record's metadata."""
    archive_dir = new_scratch_path(spark)
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = warc.read_archives(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the sequence and offset of each piece."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), with_tokens=False
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main text counts, whether it passes the quality filter, and any rule that rejected it."""
    docs = read_table(spark, data_dir, "documents")
    evaluated = quality.apply_quality_rules(
        docs, quality.learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing lines whose template recurs across documents."""
    cleaned = line_templates.drop_recurring_lines(
        read_table(spark, data_dir, "documents")
    )
    return cleaned.select("doc_id", "n_dropped_lines", "text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen earlier, returning each document's total and removed word counts and a digest of the rest."""
    cleaned = substrings.remove_repeated_spans(
        read_table(spark, data_dir, "documents"), window=20
    )
    normalised_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def redacted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's redacted text and the positions of the detected secrets."""
    docs = read_table(spark, data_dir, "documents")
    redacted = redact_secrets(
        docs,
        train_baseline_model(
            docs, load_dictionary_words(resolve_tokenizer_path(WORD_TOKENIZER))
        ),
    )
    return redacted.selectExpr(
        "doc_id",
        "n_candidates",
        "bigint(size(secrets)) AS n_secrets",
        "secrets",
        "text",
    )
