"""Operator robustness tests: join inputs too large to broadcast, skewed keys, and invalid UTF-8."""

from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tests.llm.support import documents, generate_text
from touchline.llm.bpe import decode_tokens, encode_texts
from touchline.llm.language import identify_languages, train_language_filter
from touchline.llm.line_templates import drop_recurring_lines
from touchline.llm.packing import pack_documents
from touchline.llm.quality import add_text_statistics
from touchline.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from touchline.llm.secret_scan import find_candidates
from touchline.llm.simhash import drop_near_duplicates
from touchline.llm.substrings import remove_repeated_spans
from touchline.llm.vocabulary import resolve_tokenizer_path
from touchline.llm.warc import build_warc_records


def archive_records(docs):
    pages = docs.selectExpr("doc_id AS page_id", "source AS url", "text AS html")
    return build_warc_records(pages, datetime(2030, 1, 1, tzinfo=UTC))


@pytest.mark.parametrize(
    ("operator", "joins_on_content"),
    [
        (drop_near_duplicates, False),
        (remove_repeated_spans, False),
        (drop_recurring_lines, True),
        (archive_records, True),
    ],
)
def test_handles_skewed_keys_with_broadcast_disabled(
    spark, configure, monkeypatch, operator, joins_on_content
):
    docs = documents(
        spark,
        [f"{generate_text(i * (i % 3 == 0), 40)}\nShare this page" for i in range(900)],
    )
    expected = Counter(map(repr, operator(docs).collect()))
    monkeypatch.setattr("touchline.runtime.MAX_BROADCAST_BYTES", -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1000)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1000)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "1.1")
    result_df = operator(docs)
    assert Counter(map(repr, result_df.collect())) == expected
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan and ("skew=true" in plan or not joins_on_content)


def test_handles_invalid_utf8(spark):
    # The text is deliberately invalid UTF-8.
    invalid_text = F.lit(b"caf\xe9 key=\xff\xfeabcdefgh").cast("string")
    docs = documents(spark, [""], langs=["xx"]).withColumn("text", invalid_text)
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    decoded_df = decode_tokens(encode_texts(docs, path), path).select("decoded")
    assert decoded_df.first()[0] == "caf� key=��abcdefgh"
    assert (
        identify_languages(docs, train_language_filter(docs)).first().lang_pred == "xx"
    )
    assert (
        add_text_statistics(docs).first().n_words
        == remove_repeated_spans(docs).first().n_words
        == 2
    )
    assert (
        find_candidates(docs).count()
        == pack_documents(docs, resolve_tokenizer_path(WORD_TOKENIZER)).count()
        == 1
    )
