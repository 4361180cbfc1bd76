import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from touchline.llm.queries import WORD_TOKENIZER
from touchline.llm.secret_scan import REDACTED
from touchline.llm.vocabulary import TOKEN_ID_DTYPE, resolve_tokenizer_path
from touchline.runtime import materialize_to_parquet

LABELS_SCHEMA = "doc_id long, quality int"


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    # The low-quality texts, footer and credential are synthetic test data.
    secret = "5be1c07d93a4f8261e0b7c49d2a6f3851c9e47a0"
    clean = {i: generate_text(i, 80) for i in range(20)} | {
        None: generate_text(50, 80),
        60: generate_text(60, 30_000),
    }
    low_quality = {i: generate_text(i, 80).replace(" ", "$$$ ") for i in range(20, 26)}
    near_duplicates = {
        i: generate_text(30, 200).replace(" ", "  ", i) for i in range(30, 45)
    }
    with_secret = {46: f'{generate_text(46, 40)} token = "{secret}"'}
    with_footer = {
        i: f"{text}\nPrinted on day {len(text)} by the archive"
        for i, text in clean.items()
    }
    texts = (
        with_footer
        | low_quality
        | near_duplicates
        | with_secret
        | dict(enumerate(EDGE_CASE_TEXTS, 100))
    )
    labels = [(i, int(i < 20)) for i in range(25)]
    spark.createDataFrame(labels, LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )

    docs = documents(spark, [*texts.values(), texts[3]], ids=[*texts, 3])
    docs = with_conflicting_columns(
        docs, "kept", "n_words", "secrets", "n_dropped_lines"
    )
    final = clean | {
        30: near_duplicates[30],
        46: with_secret[46].replace(secret, REDACTED),
    }
    emptied = dict.fromkeys(range(31, 45), "")
    expected_by_stage = [
        with_footer | near_duplicates | with_secret,
        final | emptied | with_secret,
        final | {31: ""} | with_secret,
        final | {31: ""},
    ]
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES[:-1], expected_by_stage, strict=True
    ):
        input_docs = docs
        docs = materialize_to_parquet(stage(spark, docs, str(tmp_path)))
        rows = docs.collect()
        assert docs.dtypes == input_docs.dtypes and conflicting_columns_preserved(rows)
        assert {row.doc_id: row.text for row in rows} == expected
        assert all(row.n_chars == len(row.text) and row.kept == "mine" for row in rows)

    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(WORD_TOKENIZER)))
    chunks = corpus_pipeline.pack(spark, docs, str(tmp_path)).collect()
    for doc_id, text in final.items():
        token_bytes = b"".join(
            row.token_ids
            for row in sorted(row for row in chunks if row.doc_id == doc_id)
        )
        assert np.frombuffer(token_bytes, TOKEN_ID_DTYPE).tolist() == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            0,
        ]


def test_removes_boilerplate_even_when_it_dominates_the_text(spark, tmp_path):
    boilerplate = generate_text(99, 60)
    bodies = [generate_text(seed, 8 if seed < 3 else 80) for seed in range(12)]
    docs = documents(spark, [f"{body}\n{boilerplate}" for body in bodies])
    actual = corpus_pipeline.drop_boilerplate(spark, docs, str(tmp_path)).collect()
    assert {row.doc_id: row.text for row in actual} == dict(enumerate(bodies))


def test_pipeline_retains_most_documents(spark, small_dir):
    packed_df = corpus_pipeline.run(spark, small_dir)
    assert 0.75 < packed_df.select("doc_id").distinct().count() / 200 < 0.9


def test_interrupted_job_resumes_at_first_incomplete_stage(
    spark, small_dir, tmp_path, monkeypatch, capsys
):
    def interrupt(spark, docs, sf_dir):
        raise InterruptedError

    stages = corpus_pipeline.STAGES
    failing_stages = [(name, interrupt) for name, _ in stages]
    argv = ["--data", small_dir, "--warehouse", str(tmp_path)]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:3] + failing_stages[3:])
    with pytest.raises(InterruptedError):
        corpus_pipeline.main(argv)
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:3] + stages[3:])
    corpus_pipeline.main(argv)
    n_filtered, n_trimmed, n_deduplicated, n_redacted, n_chunks, n_sequences = map(
        int, capsys.readouterr().out.split()[1::3]
    )
    assert 200 > n_filtered == n_trimmed > n_deduplicated == n_redacted > 150
    assert n_chunks >= n_redacted > n_sequences > 0


def test_empty_input_produces_empty_output(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
